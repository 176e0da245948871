"""Structured Streaming jobs for incoming reviews, updates and requests."""
