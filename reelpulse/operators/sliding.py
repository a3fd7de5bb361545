"""Rating counts and means per movie over sliding windows that start at every UTC midnight.

Exploding each rating into all of its windows would multiply the work by the window length. Batch
inputs are pre-aggregated to daily totals instead. Each day's totals are added at the first window
that includes the day and subtracted after the last, so a running sum over these deltas gives every
window, at the same cost for any length. A movie then has at most two rows per calendar day,
regardless of its number of ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.days import start_of_day, utc_day
from reelpulse.functions.measures import TOTAL_COLUMNS, mean_of_totals, total_aggregates
from reelpulse.operators.records import filter_non_null_time_and_column
from reelpulse.operators.sizing import group_by_high_cardinality, task_count


def daily_totals(ratings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Aggregate ratings into additive totals per UTC `day` and movie."""
    dated = filter_non_null_time_and_column(ratings, "movie_id").withColumn(
        "day", utc_day("event_time")
    )
    return group_by_high_cardinality(dated, "day", "movie_id", tasks=tasks).agg(
        *total_aggregates()
    )


def window_runs(ratings: DataFrame, window_lengths: Sequence[int]) -> DataFrame:
    """Return runs of consecutive windows with the same ratings, for each window length in days.

    Each row represents `window_count` non-empty windows of length `window_days`, starting on the
    days from `first_start` to `last_start`. They have the same `rating_count` and `rating_mean`.
    """
    if not window_lengths or min(window_lengths) < 1:
        raise ValueError(f"windows must be at least one day long, not {window_lengths}")
    tasks = task_count(ratings)
    daily = daily_totals(ratings, tasks)
    multi_day_lengths = sorted(set(window_lengths) - {1})
    if not multi_day_lengths:
        return _single_day_runs(daily)
    # Both branches reuse this shuffle, so the ratings are scanned only once.
    by_movie = daily.repartition(tasks, "movie_id")
    runs = window_runs_from_daily_totals(by_movie, multi_day_lengths, tasks)
    return runs.unionByName(_single_day_runs(by_movie)) if 1 in window_lengths else runs


def window_runs_from_daily_totals(
    daily: DataFrame, window_lengths: Sequence[int], tasks: int | None = None
) -> DataFrame:
    """Compute `window_runs` from daily totals, allowing several partial rows per movie and day."""
    add_delta = F.struct(
        F.date_sub("day", F.col("window_days") - 1).alias("start"), _sign(1)
    )
    subtract_delta = F.struct(F.date_add("day", 1).alias("start"), _sign(-1))
    deltas = (
        daily.repartition(tasks or task_count(daily), "movie_id")
        .withColumn("window_days", F.explode(F.lit(list(window_lengths))))
        .select("*", F.inline(F.array(add_delta, subtract_delta)))
    )
    window_spec = Window.partitionBy("movie_id", "window_days").orderBy("start")
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = deltas.select(
        "movie_id",
        "window_days",
        "start",
        F.datediff(F.lead("start").over(window_spec), "start").alias("window_count"),
        *(
            F.sum(F.col(name) * F.col("sign")).over(running_window).alias(name)
            for name in TOTAL_COLUMNS
        ),
    )
    # When several deltas fall on the same day, all but the last produce a zero-length run.
    return running_totals.where(
        (F.col("window_count") > 0) & (F.col("rating_count") > 0)
    ).select(
        "movie_id",
        "window_days",
        F.col("start").alias("first_start"),
        F.date_add("start", F.col("window_count") - 1).alias("last_start"),
        "window_count",
        "rating_count",
        mean_of_totals(),
    )


def explode_window_runs(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per window, with the window bounds as timestamps."""
    start = F.date_add("first_start", "step")
    return runs.withColumn(
        "step", F.explode(F.sequence(F.lit(0), runs.window_count - 1))
    ).select(
        start_of_day(start).alias("window_start"),
        start_of_day(F.date_add(start, "window_days")).alias("window_end"),
        "movie_id",
        "rating_count",
        "rating_mean",
    )


def sliding_stats(ratings: DataFrame, window_days: int) -> DataFrame:
    """Return the row count and mean rating for each movie and non-empty sliding window."""
    return explode_window_runs(window_runs(ratings, [window_days]))


def streaming_sliding_stats(ratings: DataFrame, window_days: int) -> DataFrame:
    """Compute `sliding_stats` for a streaming DataFrame.

    State is kept per window rather than per day, because a rating that is too late for its own
    day must still count in the longer windows that are open.
    """
    window = F.window("event_time", f"{window_days} days", "1 day")
    aggregates = (
        F.count("*").alias("rating_count"),
        F.avg("rating").alias("rating_mean"),
    )
    dated = filter_non_null_time_and_column(ratings, "movie_id")
    grouped = dated.groupBy(window, "movie_id").agg(*aggregates)
    bounds = (
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )
    return grouped.select(*bounds, "*").drop("window")


def _single_day_runs(daily: DataFrame) -> DataFrame:
    return daily.select(
        "movie_id",
        F.lit(1).alias("window_days"),
        F.col("day").alias("first_start"),
        F.col("day").alias("last_start"),
        F.lit(1).alias("window_count"),
        "rating_count",
        mean_of_totals(),
    )


def _sign(value: int) -> Column:
    return F.lit(value).alias("sign")
