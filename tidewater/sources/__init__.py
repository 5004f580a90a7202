"""Readers and writers: Parquet tables, CSV, JDBC, snapshots."""
