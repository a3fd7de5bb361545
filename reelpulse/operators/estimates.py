"""Distinct counts and percentiles computed from sketches and histograms instead of raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.days import start_of_day, utc_day
from reelpulse.functions.fields import null_if_empty
from reelpulse.operators.sliding import window_runs
from reelpulse.operators.summary import aggregate_by_movie_and_window

# HyperLogLog sketches use up to 2 ** bits bytes and are nearly exact at low cardinality.
_MOVIE_SKETCH_BITS = 11  # standard error 2.3%
_SERVICE_SKETCH_BITS = 14  # standard error 0.8%


def estimated_window_totals(ratings: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct rating and user counts per movie and window."""

    def estimate_distinct(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _MOVIE_SKETCH_BITS))

    return aggregate_by_movie_and_window(
        ratings,
        F.count("*").alias("rating_count"),
        estimate_distinct(F.col("rating")).alias("unique_rating_count"),
        estimate_distinct(null_if_empty("user_id")).alias("unique_user_count"),
    )


def estimated_activity(ratings: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the row count and approximate active user and movie counts per sliding window.

    Ratings are aggregated once into daily sketches. Only the sketches are exploded across windows.
    """
    daily_sketches = (
        ratings.where(F.col("event_time").isNotNull())
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            F.count("*").alias("rating_count"),
            F.hll_sketch_agg(null_if_empty("user_id"), _SERVICE_SKETCH_BITS).alias(
                "users"
            ),
            F.hll_sketch_agg("movie_id", _SERVICE_SKETCH_BITS).alias("movies"),
        )
    )
    window_starts = F.sequence(F.date_sub("day", window_days - 1), "day")
    return (
        daily_sketches.withColumn("start", F.explode(window_starts))
        .groupBy(
            start_of_day("start").alias("window_start"),
            start_of_day(F.date_add("start", window_days)).alias("window_end"),
        )
        .agg(
            F.sum("rating_count").alias("rating_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_count"),
            F.hll_sketch_estimate(F.hll_union_agg("movies")).alias("movie_count"),
        )
    )


def window_count_percentiles(
    ratings: DataFrame, window_lengths: Sequence[int], percentiles: Sequence[int]
) -> DataFrame:
    """Compute percentiles of the row count per movie and sliding window, for each window length.

    The percentiles are exact because they come from a full histogram of the counts. The histogram
    is small: counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    histogram = (
        window_runs(ratings, window_lengths)
        .groupBy("window_days", "rating_count")
        .agg(F.sum("window_count").alias("pairs"))
    )
    window_spec = Window.partitionBy("window_days")
    return (
        histogram.withColumn("pair_count", F.sum("pairs").over(window_spec))
        .withColumn(
            "pairs_so_far", F.sum("pairs").over(window_spec.orderBy("rating_count"))
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .where(F.col("pairs_so_far") * 100 >= F.col("pair_count") * F.col("percent"))
        .groupBy("window_days", "percent", "pair_count")
        .agg(F.min("rating_count").alias("rating_count"))
    )
