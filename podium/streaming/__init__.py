"""Structured Streaming jobs: per-batch enrichment and statistics, delivery, state and audits."""
