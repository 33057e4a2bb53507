"""Salted lookup join for heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum salt bucket size as a fraction of all rows. Its inverse bounds the number of hot keys.
_MIN_SHARE = 1e-5


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    rows_per_share: int = 2000,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, salting hot keys to spread them across tasks.

    Adaptive query execution sizes a join by its input, so it underestimates narrow rows that each
    join to a wide value. Only the lookup rows for hot keys are replicated, once per salt bucket.
    Other keys join as usual. Bucket size grows with the table, which keeps the broadcast list of
    hot keys under 100,000 entries without truncating it.

    ``df`` is read twice, unless ``counts`` already provides ``n_rows`` for each key.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    if counts is None:
        counts = df.groupBy(*join_keys).agg(F.count("*").alias("n_rows"))
        total_df = df.agg(F.count("*"))
    else:
        total_df = counts.agg(F.sum("n_rows"))
    bucket_size = F.greatest(F.lit(rows_per_share), total_df.scalar() * _MIN_SHARE)
    n_buckets = F.ceil(F.col("n_rows") / bucket_size).alias("_shares")
    hot_keys_df = counts.select(F.struct(*join_keys).alias("_key"), n_buckets).where(
        "_shares > 1"
    )

    def add_bucket_count(side_df: DataFrame) -> DataFrame:
        tagged_df = side_df.join(
            F.broadcast(hot_keys_df), F.struct(*join_keys) == F.col("_key"), "left"
        )
        return tagged_df.selectExpr(*side_df.columns, "nvl(_shares, 1) AS _shares")

    salted_df = add_bucket_count(df).withColumn(
        "_share", F.pmod(F.xxhash64(*df.columns), "_shares")
    )
    replicated_df = add_bucket_count(lookup_df).withColumn(
        "_share", F.expr("explode(sequence(0, _shares - 1))")
    )
    # Prevent a broadcast join: the on-disk size of text is a poor estimate of its in-memory size.
    joined_df = salted_df.join(replicated_df.hint("merge"), [*join_keys, "_share"], how)
    return joined_df.drop("_share", "_shares")
