"""Structured Streaming jobs: lake ingest, raw archive, monitors and stateful operators."""
