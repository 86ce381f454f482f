"""Structured Streaming jobs over the activity event feed."""
