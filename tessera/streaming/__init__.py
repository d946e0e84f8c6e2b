"""Structured Streaming jobs over a message topic with checkpointed state."""
