"""Continuous jobs on Structured Streaming and their keyed state."""
