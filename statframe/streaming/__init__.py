"""Structured Streaming jobs over catalogue submissions and upload files."""
