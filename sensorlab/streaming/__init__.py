"""Structured Streaming jobs: file streams in, checkpointed and idempotent tables out."""
