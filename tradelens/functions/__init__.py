"""Column expressions for business rules shared across jobs, using only Spark's built-in functions."""
