"""UTC date and time parts of a timestamp, derived from epoch time and so independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwatch.functions import ColumnOrName, as_column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(moment: ColumnOrName, width: timedelta) -> Column:
    """Return the bucket index: the number of whole ``width`` intervals from the Unix epoch to ``moment``."""
    return F.floor(F.unix_seconds(moment) / width.total_seconds())


def utc_day(moment: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(moment, DAY).cast("int"))


def utc_week(moment: ColumnOrName) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    day = utc_day(moment)
    return F.date_sub(day, F.weekday(day))


def utc_weekday(moment: ColumnOrName) -> Column:
    """Return the ISO weekday in UTC, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_day(moment)) + 1


def utc_hour(moment: ColumnOrName) -> Column:
    return F.pmod(time_bucket(moment, HOUR), 24).cast("int")


def hour_start(moment: ColumnOrName) -> Column:
    return F.timestamp_seconds(time_bucket(moment, HOUR) * HOUR.seconds)


def is_on_days(moment: ColumnOrName, days: Collection[date]) -> Column:
    """Check whether ``moment`` falls on one of ``days``, with range bounds for Parquet predicate pushdown."""
    start = datetime.combine(min(days), time(), UTC)
    end = datetime.combine(max(days), time(), UTC) + DAY
    return (
        (as_column(moment) >= start)
        & (as_column(moment) < end)
        & utc_day(moment).isin(list(days))
    )
