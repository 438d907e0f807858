"""Readers and writers: Parquet folders, the table store, SQL dumps, snapshots and JDBC."""
