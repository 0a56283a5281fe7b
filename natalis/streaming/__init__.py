"""Structured Streaming jobs that restart from their checkpoints."""
