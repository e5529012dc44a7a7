"""Continuous ingestion and incrementally maintained tables (Structured Streaming)."""
