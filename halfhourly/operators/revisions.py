"""Operators for versioned records: latest version, point-in-time lookup and change history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.operators.series import OrderedSeries, max_before, min_after, sum_before


def latest(
    df: DataFrame, key_cols: Sequence[str], rank_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest by ``rank_cols`` (nulls lowest).

    Ranking by every column makes the result independent of row order and duplicates, and lets
    results be merged by applying the operator again. As an aggregation, it reduces rows map-side,
    so a hot key sends only one row per task through the shuffle.
    """
    deduplicated = df.groupBy(*key_cols).agg(
        F.expr(f"max(struct({', '.join(rank_cols)})) AS _winner")
    )
    return deduplicated.selectExpr(*key_cols, "_winner.*")


def latest_as_of(
    df: DataFrame,
    key_cols: Sequence[str],
    rank_cols: Sequence[str],
    as_of_times: Sequence[datetime],
    known_from_col: str = "ingested_at",
) -> DataFrame:
    """Apply ``latest`` at each ``as_of`` timestamp, using only the rows known at that time.

    ``known_from_col`` must be in ``rank_cols``. Rows are first deduplicated within the earliest
    ``as_of`` timestamp that includes them, so only the remaining rows are replicated to later ones.
    """
    if not as_of_times or any(ts.tzinfo is None for ts in as_of_times):
        raise ValueError("give at least one moment, each with a time zone")
    cutoffs = [F.lit(ts) for ts in sorted(set(as_of_times))]
    known_from = F.col(known_from_col)
    first_cutoff = F.coalesce(
        *(F.when(known_from <= cutoff, cutoff) for cutoff in cutoffs)
    )
    eligible = df.where(known_from <= cutoffs[-1]).withColumn("_since", first_cutoff)
    exploded = latest(eligible, ["_since", *key_cols], rank_cols).withColumn(
        "as_of", F.explode(F.array(*cutoffs))
    )
    return latest(exploded.where("as_of >= _since"), ["as_of", *key_cols], rank_cols)


def revisions(
    df: DataFrame, key_cols: Sequence[str], version_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``value_cols`` from one row per key and version.

    Unchanged versions are dropped. The result contains the key columns, a 1-based ``revision``,
    ``valid_from``, ``valid_to`` (null for the current row), the value columns, and the previous
    values in the ``replaced`` struct.
    """
    current = F.struct(*value_cols)
    series = OrderedSeries.of(
        df.select(*key_cols, version_col, *value_cols), key_cols, [version_col]
    )
    with_previous = series.scan(
        _previous=max_before(F.struct(version_col, current.alias("values")))
    )
    previous = F.col("_previous.values")
    changes = with_previous.where(~previous.eqNullSafe(current)).scan(
        _earlier=sum_before(F.lit(1)), valid_to=min_after(F.col(version_col))
    )
    return changes.rows.select(
        *key_cols,
        F.expr("int(_earlier + 1) AS revision"),
        F.col(version_col).alias("valid_from"),
        "valid_to",
        *value_cols,
        previous.alias("replaced"),
    )


def merge_actions(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Label each row of a merged table with its ``action``: inserted, updated or kept."""
    row = F.struct(*after.columns)
    action = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == row, "kept")
        .otherwise("updated")
    )
    joined = after.join(
        before.select(*key_cols, row.alias("_before")), list(key_cols), "left"
    )
    return joined.select(*after.columns, action.alias("action"))
