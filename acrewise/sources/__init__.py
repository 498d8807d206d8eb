"""Readers and writers for Parquet tables, text files, CSV files and document collections."""
