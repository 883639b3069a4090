"""Structured Streaming jobs: the daily air-quality table maintained as
readings land, and comparison requests scored as they arrive."""
