"""Structured Streaming jobs: the scorer, running aggregates and the backfill replay."""
