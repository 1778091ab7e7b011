"""Predictive models of account behaviour and their validation metrics."""
