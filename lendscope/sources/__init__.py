"""Readers and writers: parquet tables, CSV files, raw CSV lines, catalog tables."""
