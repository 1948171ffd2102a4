"""Structured Streaming versions of ingest, labeling and the running reports."""
