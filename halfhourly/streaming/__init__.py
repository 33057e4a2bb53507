"""Structured Streaming jobs that incrementally update tables as snapshots land."""
