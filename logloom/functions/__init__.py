"""Column expressions for log text and wall-clock time, using only Spark built-in functions."""
