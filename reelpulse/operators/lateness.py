"""Measure the late data a watermark would drop, using an archive with a `delivery_no` per row.

A delivery's watermark is the maximum event time of all earlier deliveries, minus the delay. A
rating is late if its window ends at or before the watermark of the delivery it arrived in.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.days import subtract_days, utc_day, window_end, window_start
from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.records import filter_non_null_time_and_column
from reelpulse.scratch import materialize
from reelpulse.settings import SUMMARY_WINDOW_DAYS, WATERMARK_DELAY_DAYS


def delivery_progress(
    ratings: DataFrame, delay_days: int = WATERMARK_DELAY_DAYS
) -> DataFrame:
    """Return the watermark and row counts for each delivery.

    `behind_count` counts rows older than the watermark, and `late_count` counts rows that arrived
    too late to be included in a final summary.
    """
    watermark = subtract_days("seen_until", delay_days)
    return (
        _with_prior_max_event_time(ratings, ratings)
        .groupBy("delivery_no")
        .agg(
            F.count("*").alias("row_count"),
            F.max("event_time").alias("max_event_time"),
            F.max(watermark).alias("watermark"),
            F.count_if(F.col("event_time") < watermark).alias("behind_count"),
            F.count_if(_is_late(SUMMARY_WINDOW_DAYS, delay_days)).alias("late_count"),
        )
    )


def late_counts_by_delay(
    ratings: DataFrame, window_lengths: Sequence[int], delays: Sequence[int]
) -> DataFrame:
    """Count late ratings for each tumbling window length and watermark delay, both in days.

    Ratings with a null event time are not counted.
    """
    # Windows end at midnight, so ratings with the same day and delivery are all late or all on time.
    daily_counts = materialize(
        ratings.groupBy("delivery_no", utc_day("event_time").alias("day")).agg(
            F.count("event_time").alias("rows"), F.max("event_time").alias("event_time")
        )
    )
    counts_with_prior_max = _with_prior_max_event_time(daily_counts, daily_counts)

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    late_count_structs = [
        F.struct(
            F.lit(window_days).alias("window_days"),
            F.lit(delay_days).alias("delay_days"),
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(_is_late(window_days, delay_days)).alias("late_count"),
        )
        for window_days, delay_days in product(window_lengths, delays)
    ]
    return (
        counts_with_prior_max.agg(F.array(*late_count_structs).alias("losses"))
        .select(F.inline("losses"))
        .withColumn("late_share", F.try_divide("late_count", "row_count"))
    )


def compute_late_corrections(
    ratings: DataFrame, delay_days: int = WATERMARK_DELAY_DAYS
) -> DataFrame:
    """Return the on-time and corrected totals of final summary rows that missed late ratings."""
    is_on_time = ~_is_late(SUMMARY_WINDOW_DAYS, delay_days)
    return (
        _with_prior_max_event_time(
            filter_non_null_time_and_column(ratings, "movie_id"), ratings
        )
        .groupBy(window_start("event_time").alias("window_start"), "movie_id")
        .agg(
            F.count_if(is_on_time).alias("final_count"),
            F.sum(F.when(is_on_time, F.col("rating"))).alias("final_sum"),
            F.count("*").alias("corrected_count"),
            F.sum("rating").alias("corrected_sum"),
        )
        .where(F.col("corrected_count") > F.col("final_count"))
    )


def _with_prior_max_event_time(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Add `seen_until`, the archive's maximum event time before the row's delivery."""
    # An unpartitioned window is safe here because there is only one row per delivery.
    prior_window = Window.orderBy("delivery_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    deliveries = archive.groupBy("delivery_no").agg(F.max("event_time").alias("newest"))
    prior_max = deliveries.select(
        "delivery_no", F.max("newest").over(prior_window).alias("seen_until")
    )
    return lookup_join(df, prior_max, ["delivery_no"])


def _is_late(window_days: int, delay_days: int) -> Column:
    watermark = subtract_days("seen_until", delay_days)
    return F.coalesce(window_end("event_time", window_days) <= watermark, F.lit(False))
