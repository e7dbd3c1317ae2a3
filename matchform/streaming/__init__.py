"""Structured Streaming jobs: current-version stores, incremental form, odds and ingest."""
