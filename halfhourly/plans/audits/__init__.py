"""Data quality reports on ingestion volume, timeliness and completeness."""
