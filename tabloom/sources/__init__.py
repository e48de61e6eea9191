"""Readers and writers: Parquet tables, CSV files, JSON payloads, databases and catalog zones."""
