"""Structured Streaming jobs: ingestion, stateful aggregation and incremental learning."""
