"""Typed table reading, sinks and ingestion."""
