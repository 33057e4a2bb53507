"""Split time ranges into chunks that fit a remote API's request limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhourly.functions import clock


def chunk_ranges(
    df: DataFrame, start_col: str, end_col: str, days: Column
) -> DataFrame:
    """Explode each range into chunks with a 1-based ``chunk_no``, ``chunk_start`` and ``chunk_end``.

    Each chunk spans ``days`` * 24 elapsed hours, even across a DST transition. Adjacent chunks
    share a boundary, and the last may be shorter. Empty ranges produce no rows, and reversed
    ranges raise an error.
    """
    count = _fail_if_reversed(start_col, end_col, chunk_count(start_col, end_col, days))
    chunk_start, chunk_end = chunk_bounds(start_col, end_col, days, F.col("chunk_no"))
    numbered = df.withColumn("chunk_no", explode_sequence(count))
    return numbered.withColumns({"chunk_start": chunk_start, "chunk_end": chunk_end})


def expand_dates(df: DataFrame, first_col: str, last_col: str) -> DataFrame:
    """Explode each inclusive date range into one row per ``day``, with a 1-based ``day_no``.

    Reversed ranges raise an error.
    """
    count = _fail_if_reversed(first_col, last_col, date_count(first_col, last_col))
    numbered = df.withColumn("day_no", explode_sequence(count))
    return numbered.withColumn("day", nth_date(first_col, F.col("day_no")))


def chunk_count(start_col: str, end_col: str, days: Column) -> Column:
    """Return the number of chunks in a range."""
    seconds_rounded_up = -clock.seconds_between(end_col, start_col)
    return F.ceil(seconds_rounded_up / (days * clock.SECONDS_PER_DAY)).cast("int")


def chunk_bounds(
    start_col: str, end_col: str, days: Column, chunk_no: Column
) -> tuple[Column, Column]:
    """Return the start and end timestamps of chunk ``chunk_no`` (1-based)."""
    chunk_seconds = days.cast("bigint") * clock.SECONDS_PER_DAY
    chunk_start = clock.add_seconds(start_col, (chunk_no - 1) * chunk_seconds)
    return chunk_start, F.least(clock.add_seconds(chunk_start, chunk_seconds), end_col)


def date_count(first_col: str, last_col: str) -> Column:
    """Return the number of dates in an inclusive range."""
    return F.datediff(last_col, first_col) + 1


def nth_date(first_col: str, day_no: Column) -> Column:
    """Return the date at position ``day_no`` (1-based) in a range."""
    return F.date_add(first_col, day_no - 1)


def explode_sequence(count: Column) -> Column:
    """Generate one row per integer from 1 to ``count``, or no rows if it is zero or null."""
    return F.explode(F.when(count > 0, F.sequence(F.lit(1), count)))


def _fail_if_reversed(start_col: str, end_col: str, value: Column) -> Column:
    error = F.raise_error(f"reversed range: {start_col} lies after {end_col}")
    return F.when(F.col(start_col) > F.col(end_col), error).otherwise(value)
