"""Per-movie totals over epoch-aligned tumbling windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.measures import (
    mean_of_totals,
    sum_partial_totals,
    total_aggregates,
)
from reelpulse.operators.catalog import with_title
from reelpulse.operators.ranking import top_rows_per_group
from reelpulse.operators.records import filter_non_null_time_and_column
from reelpulse.scratch import materialize
from reelpulse.settings import SUMMARY_WINDOW_DAYS


def aggregate_by_movie_and_window(ratings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate a table or stream of ratings by `window_start` (epoch seconds) and `movie_id`."""
    window = F.window("event_time", f"{SUMMARY_WINDOW_DAYS} days")
    grouped = (
        filter_non_null_time_and_column(ratings, "movie_id")
        .groupBy(window, "movie_id")
        .agg(*aggregates)
    )
    return grouped.select(
        F.unix_seconds("window.start").alias("window_start"), "*"
    ).drop("window")


def window_totals(ratings: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the row count, rating sum and exact distinct rating count per movie and window.

    Streams do not support distinct aggregations, so each group collects a set of values instead.
    Its size is bounded by the rating scale plus any out-of-range values, regardless of row count.
    """
    rating = F.col("rating")
    distinct_count = (
        F.size(F.collect_set(rating))
        if ratings.isStreaming
        else F.count_distinct(rating)
    )
    return aggregate_by_movie_and_window(
        ratings,
        F.count("*").alias("rating_count"),
        F.sum(rating).alias("rating_sum"),
        distinct_count.cast("bigint").alias("unique_rating_count"),
        *extra_aggregates,
    )


def rating_summary(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return window totals and titles for movies in the catalog."""
    return with_title(window_totals(ratings), catalog)


def most_rated(ratings: DataFrame, catalog: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most-rated catalog movies in each window, with their `share` of its ratings."""
    movie_totals = materialize(
        with_title(aggregate_by_movie_and_window(ratings, *total_aggregates()), catalog)
    )
    window_counts = movie_totals.groupBy("window_start").agg(
        F.sum("rating_count").alias("window_total")
    )
    order_by = [F.desc("rating_count"), "movie_id"]
    top_movies = top_rows_per_group(movie_totals, "window_start", order_by, limit).join(
        window_counts, "window_start"
    )
    share = (F.col("rating_count") / F.col("window_total")).alias("share")
    return top_movies.select(
        "window_start",
        "position",
        "movie_id",
        "title",
        "rating_count",
        mean_of_totals(),
        share,
    )


def totals_by_decade(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate ratings by window and release decade, using each movie's earliest catalog year."""
    year = F.min("year")
    decades = catalog.groupBy("movie_id").agg((year - F.pmod(year, 10)).alias("decade"))
    return (
        aggregate_by_movie_and_window(ratings, *total_aggregates())
        .join(decades, "movie_id")
        .groupBy("window_start", "decade")
        .agg(F.count("*").alias("movie_count"), *sum_partial_totals())
        .select(
            "window_start", "decade", "movie_count", "rating_count", mean_of_totals()
        )
    )
