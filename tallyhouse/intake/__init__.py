"""Validate and ingest order files submitted by shops. Each input row contains a whole CSV document."""
