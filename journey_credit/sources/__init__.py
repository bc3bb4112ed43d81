"""Readers and writers: Parquet tables, headed CSV, the Spark catalog and table layout."""
