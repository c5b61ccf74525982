"""Structured Streaming jobs over file sources, each safe to stop and restart."""
