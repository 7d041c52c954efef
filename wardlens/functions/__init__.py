"""Column expressions shared by reports and load jobs, implemented entirely with built-in Spark functions."""
