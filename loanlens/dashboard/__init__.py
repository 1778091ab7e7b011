"""Datasets for the portfolio dashboard."""
