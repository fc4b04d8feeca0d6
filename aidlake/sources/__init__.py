"""Readers and writers: Parquet tables, lenient CSV ingest, CSV export."""
