"""Storage layer: shared scratch space and atomically published Parquet tables."""
