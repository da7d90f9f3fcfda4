"""Restartable Structured Streaming jobs over files as they land."""
