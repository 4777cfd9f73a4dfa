"""Incremental (Structured Streaming) versions of the cleaning and ranking flows."""
