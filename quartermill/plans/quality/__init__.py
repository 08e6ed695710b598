"""Data quality checks and profiling for the input data."""
