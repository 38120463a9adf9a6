"""Readers and writers: Parquet tables, CSV files, SQL databases and stored results."""
