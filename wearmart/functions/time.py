"""Date and time arithmetic on ``timestamp_ntz`` columns.

These functions are independent of the session time zone. ``date_trunc``, ``date_format`` and
``timestampdiff`` are not, and would shift timestamps that fall in that zone's daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    substring,
    trunc,
    when,
    window,
    year,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d"
_ZONE_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"


def time_literal(dt: datetime) -> Column:
    """Convert a naive UTC datetime to a literal; ``lit`` would interpret it in the system time zone."""
    return lit(dt.isoformat(" ")).cast("timestamp_ntz")


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return make_dt_interval(hours=lit(count))


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return make_dt_interval(mins=lit(count))


def bucket_start(column: str, duration: str = "1 hour") -> Column:
    """Return the start of a timestamp's tumbling window, the cheapest grouping key for events.

    Spark allows one such expression per ``select`` or ``groupBy`` and drops null timestamps.
    """
    return window(column, duration).start


def day_of(ts: Column) -> Column:
    """Return the date of a timestamp."""
    return ts.cast("date")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour, preserving nulls."""
    return day_of(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def week_start(ts: Column) -> Column:
    """Return the Monday of a timestamp's week as a date."""
    return trunc(day_of(ts), "week")


def hour_number(column: str) -> Column:
    """Return whole hours since the Unix epoch, for range frames and set membership."""
    return expr(hour_number_sql(column))


def hour_number_sql(column: str) -> str:
    """Return the SQL expression for :func:`hour_number`."""
    return f"(unix_date(CAST({column} AS DATE)) * 24L + hour({column}))"


def month_key(ts: Column) -> Column:
    """Return the month as a yyyyMM integer key."""
    return year(ts) * 100 + month(ts)


def day_key(ts: Column) -> Column:
    """Return the day as a yyyyMMdd integer key."""
    return month_key(ts).cast("long") * 100 + dayofmonth(ts)


def hour_key(ts: Column) -> Column:
    """Return the hour as a yyyyMMddHH integer key."""
    return day_key(ts) * 100 + hour(ts)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("long")


def parse_utc(text: Column) -> Column:
    """Parse a second-precision ISO timestamp (``Z``, offset or no zone) to UTC; null if invalid."""
    is_well_formed = text.rlike(
        rf"\A{DATE_PATTERN}[T ]{CLOCK_PATTERN}(?:{_ZONE_PATTERN})?\z"
    )
    local_ts = substring(text, 1, 19).try_cast("timestamp_ntz")
    sign = when(substring(text, 20, 1) == "-", -1).otherwise(1)
    zone_hours, zone_minutes = (
        substring(text, pos, 2).try_cast("int") for pos in (21, 24)
    )
    offset = coalesce(zone_hours * 60 + zone_minutes, lit(0))
    return when(is_well_formed, local_ts - minutes(sign * offset))
