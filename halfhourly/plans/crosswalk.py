"""Map settlement periods between the warehouse's UTC numbering and the market's London numbering.

During British Summer Time they differ by two periods, and the dates also differ for the first hour
of the local day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.functions import clock

_COLUMNS = (
    "start_time",
    "end_time",
    "settlement_date",
    "settlement_period",
    "local_date",
    "local_period",
)


def from_instants(df: DataFrame) -> DataFrame:
    """Map each distinct ``start_time`` to its date and period in both UTC and London time."""
    local_cols = {
        "local_date": clock.local_date("start_time"),
        "local_period": clock.local_period("start_time"),
    }
    return _with_settlement_columns(
        df.select("start_time").dropna().distinct().withColumns(local_cols)
    )


def from_local_periods(periods: DataFrame) -> DataFrame:
    """Map each ``local_date`` and ``local_period`` to its timestamps and UTC date and period."""
    start_time = clock.local_period_start("local_date", F.col("local_period"))
    return _with_settlement_columns(periods.withColumn("start_time", start_time))


def _with_settlement_columns(df: DataFrame) -> DataFrame:
    end_time = clock.period_end("start_time").alias("end_time")
    return df.select("*", end_time, *clock.settlement_columns()).select(*_COLUMNS)
