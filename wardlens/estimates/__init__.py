"""Estimates computed over all rows, for metrics where an exact result is far more expensive or does not exist."""
