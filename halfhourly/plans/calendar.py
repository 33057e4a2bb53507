"""The calendar of UTC half hours used as the time spine for fact tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.functions import clock

SPINE = "settlement_spine"
SPINE_COLUMNS = ("start_time", "end_time", "settlement_date", "settlement_period")

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Calendar:
    """All UTC half hours from ``first_day`` to ``last_day``, inclusive."""

    first_day: date = date(2024, 1, 1)
    last_day: date = date(2027, 12, 31)

    @property
    def slots(self) -> range:
        """The half-hour slot numbers, counted from the Unix epoch."""
        first, last = ((day - _EPOCH).days for day in (self.first_day, self.last_day))
        return range(first * clock.PERIODS_PER_DAY, (last + 1) * clock.PERIODS_PER_DAY)

    def spine(self, spark: SparkSession) -> DataFrame:
        """Build the time spine, with one row per half hour."""
        slots = spark.range(self.slots.start, self.slots.stop, numPartitions=1)
        start_times = slots.select(
            clock.slot_start(F.col("id"), clock.SECONDS_PER_HALF_HOUR).alias(
                "start_time"
            )
        )
        end_time = clock.period_end("start_time").alias("end_time")
        return start_times.select("start_time", end_time, *clock.settlement_columns())

    def has(self, start_col: str = "start_time") -> Column:
        """Check whether ``start_col`` is the exact start of a calendar half hour, without a join."""
        step = clock.SECONDS_PER_HALF_HOUR * clock.MICROS_PER_SECOND
        first = self.slots[0] * step
        last = self.slots[-1] * step
        micros = f"unix_micros({start_col})"
        return F.expr(
            f"{micros} % {step} = 0 AND {micros} >= {first} AND {micros} <= {last}"
        )


CALENDAR = Calendar()
