"""I/O on any Spark-supported file system: CSV and JSON for import and export, Parquet for intermediate data."""
