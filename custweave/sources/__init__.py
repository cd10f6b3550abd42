"""Source readers for Parquet folders, raw CSV and JSON files, a warehouse, a web service and storage events."""
