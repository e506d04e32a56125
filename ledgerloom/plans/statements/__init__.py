"""Ingest quarterly financial statements from two vendors: track due and landed data, and build the cleaned tables."""
