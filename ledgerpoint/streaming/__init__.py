"""Structured Streaming versions of the profile report and the file ingest."""
