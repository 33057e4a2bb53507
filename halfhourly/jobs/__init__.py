"""Batch jobs that execute plans and write their results."""
