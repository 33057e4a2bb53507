"""Detect gaps in a sequence of numbered time slots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_runs(df: DataFrame, key_cols: Sequence[str], slot_col: str) -> DataFrame:
    """Return one row per gap between the first and last slots of each series.

    A gap starts at ``first_missing``, ends before ``next_present`` and spans ``n_missing`` slots.
    Slots are deduplicated first, so window partition size is bounded by the time range regardless
    of data volume. Missing slots are never materialized.
    """
    prev_slot = F.lag(slot_col).over(Window.partitionBy(*key_cols).orderBy(slot_col))
    bounds_df = (
        df.select(*key_cols, slot_col)
        .distinct()
        .select(
            *key_cols,
            (prev_slot + 1).alias("first_missing"),
            F.col(slot_col).alias("next_present")
        )
    )
    return bounds_df.selectExpr("*", "next_present - first_missing AS n_missing").where(
        "n_missing > 0"
    )
