"""Readers and writers: stored tables, profile payloads, landed CSV, Parquet snapshots, JDBC, file moves."""
