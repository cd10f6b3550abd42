"""Output sinks: fully replaced Parquet folders, batch-appended tables and scratch storage."""
