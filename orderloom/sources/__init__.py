"""Readers and writers: CSV exports, Parquet tables, JSON lines and the order store."""
