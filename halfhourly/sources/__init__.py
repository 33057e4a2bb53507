"""Data sources: stored tables, the snapshot log, text files and remote services."""
