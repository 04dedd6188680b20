"""Readers and writers for landed CSV files, Parquet tables, versioned tables and run metadata."""
