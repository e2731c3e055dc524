"""Readers and writers: Parquet tables, delivered text lines, text sinks."""
