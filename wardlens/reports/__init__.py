"""Warehouse reports. Each takes `Tables` and returns a lazy DataFrame.

Reports over a trailing period take an `as_of` date instead of using the current date, so results
are reproducible. The `sql` directory contains an equivalent DuckDB query for each report.
"""
