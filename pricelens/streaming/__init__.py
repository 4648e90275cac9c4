"""Structured Streaming ingest of landed quote files."""
