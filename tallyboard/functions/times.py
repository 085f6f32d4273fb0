"""Date and timestamp helpers for wall-clock time.

All timestamps are ``timestamp_ntz``. Built-ins such as ``date_trunc`` and ``timestampdiff`` use the
session time zone and give incorrect results around DST transitions. These helpers avoid that.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions.columns import ColumnLike, as_column
from tallyboard.schema import TIME


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_literal(day: date) -> Column:
    """Create a date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def span(duration: timedelta) -> Column:
    """Create an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def day_of(time: ColumnLike) -> Column:
    """Extract the date from a timestamp."""
    return as_column(time).cast("date")


def start_of_day(day: ColumnLike) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast(TIME)


def before_year(time: ColumnLike, year: int) -> Column:
    """Check whether a timestamp precedes a calendar year. Supports Parquet predicate pushdown."""
    return as_column(time) < timestamp_literal(date(year, 1, 1))


def floor_minutes(time: ColumnLike, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    minute_of_day = F.hour(time) * 60 + F.minute(time)
    return start_of_day(day_of(time)) + F.make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def round_to_millis(time: ColumnLike) -> Column:
    """Round a timestamp half up to millisecond precision."""
    seconds = F.date_part(F.lit("SECOND"), time)
    return as_column(time) + F.make_dt_interval(secs=F.round(seconds, 3) - seconds)


def millis_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the milliseconds elapsed from ``start`` to a later ``end``, rounded down."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return F.floor(seconds * 1000).cast("bigint")
