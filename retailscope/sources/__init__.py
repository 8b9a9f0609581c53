"""Readers and writers: Parquet tables, CSV files and exports, broker messages,
result collections."""
