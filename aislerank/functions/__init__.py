"""Column expressions based on Spark built-in functions, and conversion helpers for the NumPy code."""
