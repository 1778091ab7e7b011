"""Output storage: Parquet tables with atomic commits, CSV exports and scratch space."""
