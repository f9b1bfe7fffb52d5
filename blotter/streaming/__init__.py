"""Restartable Structured Streaming jobs over the incident message feed."""
