"""UTC date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions import ColumnOrName, as_column
from lakemart.functions.buckets import bucket_start


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(instant: ColumnOrName, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would follow the session time zone's DST changes."""
    return F.timestamp_micros(F.unix_micros(instant) + to_microseconds(duration))


def time_bucket(instant: ColumnOrName, width: timedelta) -> Column:
    """Return the timestamp's bucket index, counting buckets of ``width`` from the Unix epoch."""
    return F.call_function(
        "div",
        bucket_start(F.unix_micros(instant), to_microseconds(width)),
        F.lit(to_microseconds(width)),
    )


def utc_day(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(instant), "month")


def in_utc_month(instant: ColumnOrName, month: date) -> Column:
    """Check whether the timestamp is in the UTC month, using a range predicate so Parquet can skip row groups."""
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (as_column(instant) >= start) & (as_column(instant) < end)
