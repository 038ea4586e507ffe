"""Wall-clock arithmetic that is independent of the session time zone.

Payment timestamps have no time zone. Spark's ``timestamp_diff``, ``date_trunc`` and ``unix_micros``
would interpret them in the session time zone and shift them at DST transitions, so durations are
computed from raw microsecond counts instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendprint.functions.arithmetic import int_div

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_wall_clock_micros(time_col: str) -> Column:
    """Return microseconds since 0001-01-01. The result is never negative, so integer division rounds down."""
    elapsed = F.col(time_col) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return int_div(elapsed, F.expr("INTERVAL 1 MICROSECOND"))


def whole_minutes_between(start_col: str, end_col: str) -> Column:
    """Return the minutes between two timestamps, truncated so that 59.9 seconds gives 0."""
    return int_div(F.col(end_col) - F.col(start_col), F.expr("INTERVAL 1 MINUTE"))


def calendar_date(time_col: str) -> Column:
    """Return the date part of a timestamp, without time zone conversion."""
    return F.col(time_col).cast("date")


def month_start(time_col: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(calendar_date(time_col), "month")


def iso_weekday(time_col: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(calendar_date(time_col)) + 1
