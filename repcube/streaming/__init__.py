"""Structured Streaming jobs: drop lines and the dump listing read from a landing folder."""
