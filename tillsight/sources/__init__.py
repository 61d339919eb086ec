"""Readers and writers for CSV, Parquet and tables that are updated in place."""
