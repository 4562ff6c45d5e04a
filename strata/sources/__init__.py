"""Reading tables and CSV text, and writing Parquet layers."""
