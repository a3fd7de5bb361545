"""UTC dates and epoch-aligned windows.

Casting between dates and timestamps would use the session time zone. These expressions use epoch
arithmetic instead, so their results are the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelpulse.settings import SUMMARY_WINDOW_DAYS

SECONDS_PER_DAY = 86_400
WINDOW_SECONDS = SUMMARY_WINDOW_DAYS * SECONDS_PER_DAY


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def subtract_days(timestamp: Column | str, days: Column | int) -> Column:
    """Subtract fixed 24-hour days from a timestamp."""
    micros = F.lit(days).cast("bigint") * SECONDS_PER_DAY * 1_000_000
    return F.timestamp_micros(F.unix_micros(timestamp) - micros)


def window_start(
    timestamp: Column | str, days: Column | int = SUMMARY_WINDOW_DAYS
) -> Column:
    """Return the start of the tumbling window containing a timestamp, in epoch seconds."""
    seconds = F.unix_seconds(timestamp)
    return seconds - F.pmod(seconds, F.lit(days) * SECONDS_PER_DAY)


def window_end(
    timestamp: Column | str, days: Column | int = SUMMARY_WINDOW_DAYS
) -> Column:
    """Return the exclusive end timestamp of the tumbling window containing a timestamp."""
    return F.timestamp_seconds(
        window_start(timestamp, days) + F.lit(days) * SECONDS_PER_DAY
    )
