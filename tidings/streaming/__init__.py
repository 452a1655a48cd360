"""Structured Streaming jobs built from the batch operators, with checkpoints and idempotent sinks."""
