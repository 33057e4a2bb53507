"""As-of join: look up the version of a key that was in effect at a given time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.operators.frames import union_all
from halfhourly.operators.series import OrderedSeries, max_before


def as_of_match(
    queries_df: DataFrame,
    versions_df: DataFrame,
    *,
    key: str,
    asked_at: str,
    valid_from: str,
    version: str,
) -> DataFrame:
    """Add to each query row its key's latest ``version`` with ``valid_from <= asked_at``.

    Ties go to the highest version, and unmatched rows get null. Both sides are unioned into one
    timeline and scanned, which avoids a range join between queries and versions.
    """
    version_events_df = versions_df.select(
        key,
        F.col(valid_from).alias("_at"),
        F.lit(False).alias("_is_question"),
        F.xxhash64(version).alias("_salt"),
        F.struct(valid_from, version).alias("_version"),
    )
    query_events_df = queries_df.withColumns(
        {
            "_at": F.col(asked_at),
            "_is_question": F.lit(True),
            "_salt": F.xxhash64(*queries_df.columns),
        }
    )
    # Salting lets rows with the same key and timestamp spread across multiple blocks.
    timeline = OrderedSeries.of(
        union_all([query_events_df, version_events_df]),
        [key],
        ["_at", "_is_question", "_salt"],
    )
    result_df = timeline.scan(_in_force=max_before(F.col("_version"))).rows.where(
        "_is_question"
    )
    return result_df.select(*queries_df.columns, f"_in_force.{version}")
