"""Structured Streaming jobs with checkpointed progress."""
