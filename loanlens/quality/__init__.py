"""Data quality checks, feed profiling and reconciliations."""
