"""Data source readers for Parquet, zip archives, CSV and TSV."""
