"""Structured Streaming jobs that merge micro-batches into persisted tables with exactly-once semantics."""
