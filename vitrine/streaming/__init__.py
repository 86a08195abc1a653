"""Structured Streaming jobs: incremental carts, cart unit counts and order
status upserts, each restartable from its checkpoint."""
