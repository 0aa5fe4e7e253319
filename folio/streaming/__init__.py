"""Structured Streaming jobs over landing folders, with checkpointed changelog tables."""
