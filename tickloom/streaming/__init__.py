"""Restartable Structured Streaming jobs. Each takes input and output locations and returns its running query."""
