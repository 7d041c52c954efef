"""Transformations from raw feeds to warehouse rows. Each takes DataFrames and returns a DataFrame."""
