"""Incremental loads of delivered files with Structured Streaming."""
