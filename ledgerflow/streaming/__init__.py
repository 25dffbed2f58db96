"""Structured Streaming jobs: change feeds applied exactly once and ledger aggregates kept current."""
