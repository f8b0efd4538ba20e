"""Structured Streaming jobs: keyed state by hash slot, global state with per-batch
carries, and upsert logs for keyed tables."""
