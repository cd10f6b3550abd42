"""Data quality reports on the sources and on what the master join drops or double-counts."""
