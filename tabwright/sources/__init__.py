"""Readers and writers for Parquet tables, CSV files, raw CSV lines and submission files."""
