"""Watermarks that preserve ratings from before the Unix epoch.

Spark's watermark starts at 1970, so even the first batch would drop every earlier window as late.
Watermarked streams therefore shift event time forward by nearly ten thousand years, a whole number
of summary windows, and their results are shifted back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.days import SECONDS_PER_DAY, subtract_days
from reelpulse.settings import SUMMARY_WINDOW_DAYS

_EVENT_TIME_SHIFT_DAYS = 120_000 * SUMMARY_WINDOW_DAYS


def with_watermark(ratings: DataFrame, delay_days: int) -> DataFrame:
    """Shift `event_time` forward and apply a watermark with a delay of `delay_days`."""
    shifted_df = ratings.withColumn(
        "event_time", subtract_days("event_time", -_EVENT_TIME_SHIFT_DAYS)
    )
    return shifted_df.withWatermark("event_time", f"{delay_days} days")


def restore_event_time(df: DataFrame, *columns: str) -> DataFrame:
    """Undo the event-time shift on the given timestamp or epoch-second columns."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                subtract_days(name, _EVENT_TIME_SHIFT_DAYS)
                if dtypes[name] == "timestamp"
                else F.col(name) - _EVENT_TIME_SHIFT_DAYS * SECONDS_PER_DAY
            )
            for name in columns
        }
    )
