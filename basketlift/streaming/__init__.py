"""Structured Streaming jobs that incrementally update tables from the click and sales feeds."""
