"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write data use a new directory in the shared scratch space, so they can run at any
time without affecting anything else. To persist the tables, call the underlying job with your own
output path.
"""
