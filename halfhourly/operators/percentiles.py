"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhourly.operators.series import OrderedSeries, sum_after, sum_before


def exact_percentiles(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return a row per key and a column per quantile p, interpolated at position p * (n - 1).

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This counts
    each value first and accumulates the counts in blocks, so no task ever holds a whole group.
    """
    counts_df = (
        df.where(F.isnotnull(value_col))
        .groupBy(*key_cols, value_col)
        .agg(F.count("*").alias("_n"))
    )
    ranked = OrderedSeries.of(counts_df, key_cols, [value_col]).scan(
        _below=sum_before(F.col("_n")), _above=sum_after(F.col("_n"))
    )
    last_position = F.expr("_below + _n + _above - 1")

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(F.col("_below") <= position, F.col(value_col)))

    def interpolate(quantile: float) -> Column:
        position = last_position * quantile
        low = get_value_at(F.floor(position))
        high = get_value_at(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position))

    agg_exprs = [
        interpolate(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return ranked.rows.groupBy(*key_cols).agg(*agg_exprs)
