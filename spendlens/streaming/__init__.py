"""Structured Streaming jobs that update results incrementally as transactions arrive."""
