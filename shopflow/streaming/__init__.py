"""Structured Streaming versions of ingest, bucket counting and request scoring."""
