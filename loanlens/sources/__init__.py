"""Readers for a lender's raw feeds, from Parquet tables and source CSV files."""
