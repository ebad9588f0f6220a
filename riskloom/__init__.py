"""Credit-risk analytics for loan books, built on Spark DataFrames and MLlib."""

__version__ = "0.1.0"
