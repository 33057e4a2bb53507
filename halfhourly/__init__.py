"""Spark pipelines for Great Britain's half-hourly electricity data, from ingestion to analytics."""

__version__ = "0.1.0"
