"""Data quality checks and profiling for the raw feed."""
