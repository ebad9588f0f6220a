"""Models for probability of default (PD), loss given default (LGD) and exposure at default (EAD)."""
