"""DataFrame-in, DataFrame-out operators.  None collects or changes session settings."""
