"""Audience metrics: per-movie audiences, user profiles and star distributions."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.days import utc_day, utc_month
from reelpulse.functions.fields import null_if_empty
from reelpulse.functions.measures import (
    mean_of_totals,
    sum_partial_totals,
    total_aggregates,
)
from reelpulse.operators.catalog import with_title
from reelpulse.operators.records import (
    filter_known_user_and_movie,
    filter_non_null_time_and_column,
)
from reelpulse.operators.sizing import group_by_high_cardinality, task_count
from reelpulse.settings import RATING_VALUES


def monthly_audience(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate ratings, distinct raters and first-time raters per catalog movie and calendar month."""
    month = utc_month("event_time").alias("month")
    user = null_if_empty("user_id").alias("user_id")
    # After the first aggregation, each movie-user pair has at most one row per calendar month.
    first_month = F.min("month").over(Window.partitionBy("movie_id", "user_id"))
    audience = (
        filter_non_null_time_and_column(ratings, "movie_id")
        .groupBy(month, "movie_id", user)
        .agg(*total_aggregates())
        .withColumn("new_user", F.when(F.col("month") == first_month, F.col("user_id")))
        .groupBy("month", "movie_id")
        .agg(
            *sum_partial_totals(),
            F.count("user_id").alias("user_count"),
            F.count("new_user").alias("new_user_count"),
        )
    )
    measures = ("rating_count", mean_of_totals(), "user_count", "new_user_count")
    return with_title(audience.select("month", "movie_id", *measures), catalog)


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Summarize each user's rating volume, active days, mean rating and extreme ratings."""
    valid_ratings = filter_known_user_and_movie(
        filter_non_null_time_and_column(ratings, "movie_id")
    )
    num_partitions = task_count(ratings)
    is_extreme = F.col("rating").isin(RATING_VALUES[0], RATING_VALUES[-1])
    ratings_with_day = valid_ratings.withColumn("day", utc_day("event_time"))
    daily = group_by_high_cardinality(
        ratings_with_day, "user_id", "day", tasks=num_partitions
    ).agg(*total_aggregates(), F.count_if(is_extreme).alias("extreme_count"))
    # The per-user aggregations below see at most one row per day, or one per movie, for each user.
    activity = group_by_high_cardinality(daily, "user_id", tasks=num_partitions).agg(
        F.count("*").alias("day_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("rating_count").alias("peak_day_count"),
        F.sum("extreme_count").alias("extreme_count"),
        *sum_partial_totals(),
    )
    views = (
        valid_ratings.select("user_id", "movie_id")
        .repartition(num_partitions, "user_id", "movie_id")
        .distinct()
    )
    movie_counts = group_by_high_cardinality(
        views, "user_id", tasks=num_partitions
    ).agg(F.count("*").alias("movie_count"))
    return activity.join(movie_counts, "user_id").select(
        "user_id",
        "rating_count",
        "movie_count",
        "day_count",
        "first_day",
        "last_day",
        "peak_day_count",
        mean_of_totals(),
        "extreme_count",
    )


def star_counts() -> list[Column]:
    """Return aggregate expressions that count rows per rating value, as `stars_1` to `stars_5`."""
    return [
        F.count_if(F.col("rating") == star).alias(f"stars_{star}")
        for star in RATING_VALUES
    ]


def star_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's star histogram and its exact mean, median and standard deviation."""
    histograms = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(*star_counts(), F.count("*").alias("row_count"))
    )
    counts = [F.col(f"stars_{star}") for star in RATING_VALUES]
    valid_count = sum(counts)
    mean = F.try_divide(
        sum(count * star for star, count in zip(RATING_VALUES, counts)), valid_count
    )
    sum_of_squares = sum(
        count * (star - F.col("rating_mean")) ** 2
        for star, count in zip(RATING_VALUES, counts)
    )

    def get_rating_at_rank(rank: Column) -> Column:
        candidates = (
            F.when(cum_count >= rank, star)
            for star, cum_count in zip(RATING_VALUES, accumulate(counts))
        )
        return F.coalesce(*candidates)

    median = (
        get_rating_at_rank(F.ceil(valid_count / 2))
        + get_rating_at_rank(F.floor(valid_count / 2) + 1)
    ) / 2
    return histograms.withColumn("rating_mean", mean).select(
        "movie_id",
        *counts,
        (F.col("row_count") - valid_count).alias("other_count"),
        "rating_mean",
        median.alias("rating_median"),
        F.sqrt(F.try_divide(sum_of_squares, valid_count)).alias("rating_stddev"),
    )
