"""Column-level functions: labels, missing-value handling, device levels, UTC time."""
