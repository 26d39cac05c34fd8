"""Structured Streaming jobs: incremental ingest, running counts, store merges and scoring."""
