"""Readers and writers for CSV files, JSON records, Parquet tables and versioned output folders."""
