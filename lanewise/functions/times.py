"""UTC date and time expressions, computed from epoch time so that time zone settings have no effect."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.numbers import ColumnOrName, as_column, floor_div

SECOND = datetime.timedelta(seconds=1)
MINUTE = datetime.timedelta(minutes=1)
HOUR = datetime.timedelta(hours=1)
DAY = datetime.timedelta(days=1)


def micros(duration: datetime.timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // datetime.timedelta(microseconds=1)


def micros_between(start_ts: ColumnOrName, end_ts: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start_ts`` to ``end_ts``."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def time_bucket(ts: ColumnOrName, width: datetime.timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains ``ts``."""
    return floor_div(F.unix_micros(ts), micros(width))


def start_of_hour(ts: ColumnOrName) -> Column:
    """Truncate ``ts`` to the hour in UTC."""
    return F.timestamp_micros(time_bucket(ts, HOUR) * micros(HOUR))


def start_of_day(day: Column | datetime.date) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(F.lit(day)) * micros(DAY))


def timestamp_to_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def date_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Extract the ``year``, ``month`` and ``day`` from a timestamp."""
    date = timestamp_to_date(ts)
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def hour_of_day(ts: ColumnOrName) -> Column:
    """Extract the hour (0 to 23) from a timestamp."""
    return F.pmod(time_bucket(ts, HOUR), F.lit(24)).cast("int")


def weekend_flag(ts: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days or a null timestamp."""
    return F.when(F.weekday(timestamp_to_date(ts)) >= 5, 1).otherwise(0)


def time_features(ts: ColumnOrName = "ts") -> dict[str, Column]:
    """Derive the ``hour`` and ``is_weekend`` model features from a timestamp."""
    return {"hour": hour_of_day(ts), "is_weekend": weekend_flag(ts)}


def date_from_parts() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns; null if the date is invalid."""
    zero = F.lit(0)
    year = F.when(F.col("year").between(1, 9999), F.col("year"))
    return F.try_make_timestamp_ntz(year, "month", "day", zero, zero, zero).cast("date")


def timestamp_from_parts() -> Column:
    """Build a timestamp from the date part and ``hour`` columns; null if the date or hour is invalid."""
    hour = F.col("hour")
    epoch_micros = F.unix_date(date_from_parts()) * micros(DAY) + hour * micros(HOUR)
    return F.when(hour.between(0, 23), F.timestamp_micros(epoch_micros))


def date_parts_between(start: datetime.date, end: datetime.date) -> Column:
    """Check whether ``year``, ``month`` and ``day`` fall between ``start`` and ``end``, inclusive.

    Uses simple comparisons to allow partition pruning and predicate pushdown to Parquet and SQL sources.
    """
    year, month, day = (as_column(name) for name in ("year", "month", "day"))
    on_or_after_start = (month > start.month) | (
        (month == start.month) & (day >= start.day)
    )
    on_or_before_end = (month < end.month) | ((month == end.month) & (day <= end.day))
    return ((year > start.year) | ((year == start.year) & on_or_after_start)) & (
        (year < end.year) | ((year == end.year) & on_or_before_end)
    )
