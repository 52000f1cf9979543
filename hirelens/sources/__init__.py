"""Readers and writers: Parquet tables, CSV snapshots, Markdown notes."""
