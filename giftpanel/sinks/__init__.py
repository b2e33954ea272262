"""Output sinks: Parquet tables, tab-separated files, plain files and relational databases."""
