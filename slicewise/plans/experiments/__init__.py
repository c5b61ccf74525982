"""Analysis of recorded trials, validation curves and tracked runs."""
