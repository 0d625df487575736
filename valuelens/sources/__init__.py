"""Readers and writers: Parquet tables, CSV extracts and exports, catalog tables."""
