"""Structured Streaming jobs that keep journey, credit and report tables current."""
