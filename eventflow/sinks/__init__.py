"""Sinks: partitioned Parquet folders, SQL tables over JDBC, key-based merges."""
