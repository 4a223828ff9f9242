"""Calendar arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_index(ts: str, length: int) -> Column:
    """Return the index of the period containing `ts`, counted from the Unix epoch."""
    return F.expr(
        f"(unix_micros({ts}) - pmod(unix_micros({ts}), {length})) div {length}"
    )


def period_start(index: Column, length: int) -> Column:
    return F.timestamp_micros(index * length)


def floor_time(ts: str, length: int) -> Column:
    """Truncate a timestamp to the start of its period."""
    return period_start(period_index(ts, length), length)


def utc_date(ts: str) -> Column:
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def months_before(ts: str, months: int) -> Column:
    """Subtract calendar months, keeping the time of day and clamping to the month's last day."""
    days = F.date_diff(utc_date(ts), F.add_months(utc_date(ts), -months)).cast("bigint")
    return F.timestamp_micros(F.unix_micros(ts) - days * DAY)
