"""Structured Streaming jobs over a folder of arriving log files."""
