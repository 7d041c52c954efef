"""Table readers and writers for Parquet folders, the warehouse, CSV files and JDBC databases."""
