"""Date and time expressions that are independent of the session time zone.

Events store epoch microseconds; the other tables store UTC as ``timestamp_ntz``.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from appmarts.functions.columns import ColumnOrName, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Weekday numbers as returned by ``dayofweek``.
SUNDAY = 1
FRIDAY = 6


def floor_to(micros: ColumnOrName, interval: int) -> Column:
    """Round epoch microseconds down to a multiple of ``interval``."""
    return as_column(micros) - F.pmod(micros, F.lit(interval))


def micros_to_date(micros: ColumnOrName, tz: str) -> Column:
    """Convert epoch microseconds to the calendar date in time zone ``tz``."""
    local_micros = F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(micros), tz))
    return F.date_from_unix_date(F.floor(local_micros / DAY).cast("int"))


def micros_to_time(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def time_to_micros(utc_time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    seconds = (as_column(utc_time) - _epoch()).cast("decimal(18,6)")
    return (seconds * SECOND).cast("long")


def utc_to_local_time(utc_time: ColumnOrName, tz: str) -> Column:
    """Convert a UTC timestamp to local time in time zone ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_time)


def local_date(utc_time: ColumnOrName, tz: str) -> Column:
    """Convert a UTC timestamp to the calendar date in time zone ``tz``."""
    return utc_to_local_time(utc_time, tz).cast("date")


def week_start(day: ColumnOrName, first_weekday: int) -> Column:
    """Return the latest ``first_weekday`` on or before ``day``."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) - first_weekday, F.lit(7)))


def weeks_between(start_week: ColumnOrName, end_week: ColumnOrName) -> Column:
    """Return the number of weeks between two week start dates."""
    return (F.datediff(end_week, start_week) / 7).cast("int")


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return [start + timedelta(days=offset) for offset in range((end - start).days)]


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
