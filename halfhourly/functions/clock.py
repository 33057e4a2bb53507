"""Settlement period expressions for UTC half hours and London days of 46, 48 or 50 periods.

All calculations use epoch arithmetic. Spark's calendar functions and intervals follow the session
time zone, where DST can make a week 169 hours long; these expressions are independent of it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfhourly.session import built_once

LONDON = "Europe/London"

SECONDS_PER_HALF_HOUR = 1800
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
PERIODS_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_HALF_HOUR
MICROS_PER_SECOND = 1_000_000

ColumnOrName = Column | str


def add_seconds(instant: ColumnOrName, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp."""
    if isinstance(seconds, Column):
        seconds = seconds.cast("bigint")
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, floored; negative if ``end`` is earlier."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def slot_number(
    instant: ColumnOrName, length: Column | int, offset: Column | int = 0
) -> Column:
    """Return the timestamp's slot index, for slots of ``length`` seconds from epoch + offset."""
    return F.floor((F.unix_seconds(instant) - offset) / length)


def slot_start(
    slot_index: Column, length: Column | int, offset: Column | int = 0
) -> Column:
    """Return a slot's start timestamp; the inverse of ``slot_number``."""
    return F.timestamp_seconds(slot_index * length + offset)


def half_hour_start(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC half hour."""
    return slot_start(
        slot_number(instant, SECONDS_PER_HALF_HOUR), SECONDS_PER_HALF_HOUR
    )


def period_end(start: ColumnOrName) -> Column:
    """Return the timestamp 30 minutes after ``start``."""
    return add_seconds(start, SECONDS_PER_HALF_HOUR)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(slot_number(instant, SECONDS_PER_DAY).cast("int"))


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_period(instant: ColumnOrName) -> Column:
    """Return the timestamp's half-hour period within its UTC day, from 1 to 48."""
    return (
        F.pmod(slot_number(instant, SECONDS_PER_HALF_HOUR), PERIODS_PER_DAY) + 1
    ).cast("int")


@built_once
def settlement_columns(start: str = "start_time", /) -> tuple[Column, Column]:
    """Derive the UTC ``settlement_date`` and ``settlement_period`` from the named column."""
    return utc_date(start).alias("settlement_date"), utc_period(start).alias(
        "settlement_period"
    )


def local_date(instant: ColumnOrName, zone: str = LONDON) -> Column:
    """Return the timestamp's date in the given time zone."""
    return utc_date(F.from_utc_timestamp(instant, zone))


def local_midnight(day: ColumnOrName, zone: str = LONDON) -> Column:
    """Return the timestamp at which a date starts in the given time zone."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY), zone
    )


def local_day_span(
    first_day: ColumnOrName, last_day: ColumnOrName, zone: str = LONDON
) -> tuple[Column, Column]:
    """Return the local midnights at the start of ``first_day`` and the end of ``last_day``."""
    return local_midnight(first_day, zone), local_midnight(
        F.date_add(last_day, 1), zone
    )


def local_period(instant: ColumnOrName, zone: str = LONDON) -> Column:
    """Return the timestamp's half-hour period within its local day, from 1 to 46, 48 or 50."""
    elapsed = seconds_between(local_midnight(local_date(instant, zone), zone), instant)
    return (F.floor(elapsed / SECONDS_PER_HALF_HOUR) + 1).cast("int")


def local_period_start(day: ColumnOrName, period: Column, zone: str = LONDON) -> Column:
    """Return the start timestamp of the given period of a local day.

    Periods count elapsed half hours from midnight, so the hour repeated when DST ends is
    unambiguous. An out-of-range period rolls over into an adjacent day.
    """
    return add_seconds(
        local_midnight(day, zone), (period.cast("bigint") - 1) * SECONDS_PER_HALF_HOUR
    )


def format_minute(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MMZ``, truncating seconds."""
    minute_of_day = F.pmod(slot_number(instant, 60), SECONDS_PER_DAY // 60)
    time_suffix = F.format_string(
        "T%02d:%02dZ", F.floor(minute_of_day / 60), minute_of_day % 60
    )
    return F.concat(utc_date(instant).cast("string"), time_suffix)
