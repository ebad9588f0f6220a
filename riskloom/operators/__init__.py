"""DataFrame transformations and the fitted state that some of them use."""
