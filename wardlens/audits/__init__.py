"""Data quality checks for constraints that the warehouse does not enforce."""
