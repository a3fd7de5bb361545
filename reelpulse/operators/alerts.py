"""Alert detection on ratings, with threshold tuning, episode merging and drill-down."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.days import start_of_day, utc_day
from reelpulse.functions.measures import mean_of_totals, meets_rule, sum_partial_totals
from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.records import RATING_COLUMNS, filter_non_null_time_and_column
from reelpulse.operators.sizing import group_by_high_cardinality
from reelpulse.operators.sliding import (
    daily_totals,
    window_runs_from_daily_totals,
    window_runs,
    explode_window_runs,
)
from reelpulse.scratch import write_scratch_table
from reelpulse.settings import AlertRule


def find_alerts(ratings: DataFrame, rule: AlertRule) -> DataFrame:
    """Return one row per movie and window that meets the rule."""
    return explode_window_runs(_alerting_runs(ratings, rule))


def alerts_from_daily_totals(daily: DataFrame, rule: AlertRule) -> DataFrame:
    """Like `find_alerts`, but for ratings pre-aggregated to partial totals per day and movie."""
    runs = window_runs_from_daily_totals(
        daily.where(F.col("movie_id").isNotNull()), [rule.window_days]
    )
    return explode_window_runs(runs.where(meets_rule(rule)))


def find_user_bursts(daily: DataFrame, min_count: int) -> DataFrame:
    """Find user-day pairs with at least `min_count` ratings, given totals per day, user and movie."""
    keys = ["day", "user_id"]
    user_totals = group_by_high_cardinality(
        daily.where(F.col("user_id") != ""), *keys
    ).agg(*sum_partial_totals())
    bursts = write_scratch_table(user_totals.where(F.col("rating_count") >= min_count))
    # Bursts are rare, so filter to their rows before the expensive distinct count.
    movie_counts = (
        lookup_join(daily, bursts.select(*keys), keys, "semi")
        .groupBy(*keys)
        .agg(F.count_distinct("movie_id").alias("movie_count"))
    )
    window_end = start_of_day(F.date_add("day", 1)).alias("window_end")
    return bursts.rows.join(movie_counts, keys).select(
        "*", mean_of_totals(), window_end
    )


def with_catalog_entries(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the title and year, returning one row per alert and matching catalog entry."""
    return alerts.join(catalog, "movie_id").select(
        "window_start",
        "window_end",
        "movie_id",
        "title",
        "year",
        "rating_count",
        "rating_mean",
    )


def find_alert_episodes(ratings: DataFrame, rule: AlertRule) -> DataFrame:
    """Merge a movie's alerts whose windows start on consecutive days into one row per episode."""
    window_spec = Window.partitionBy("movie_id", "window_days").orderBy("first_start")
    is_consecutive = (
        F.datediff("first_start", F.lag("last_start").over(window_spec)) == 1
    )
    peak = F.min(F.struct(-F.col("rating_count"), "first_start"))
    return (
        _alerting_runs(ratings, rule)
        .withColumn("opens", F.when(is_consecutive, 0).otherwise(1))
        .withColumn("episode", F.sum("opens").over(window_spec))
        .groupBy("movie_id", "window_days", "episode")
        .agg(
            start_of_day(F.min("first_start")).alias("episode_start"),
            start_of_day(F.date_add(F.max("last_start"), rule.window_days)).alias(
                "episode_end"
            ),
            F.sum("window_count").alias("window_count"),
            F.max("rating_count").alias("peak_count"),
            start_of_day(peak["first_start"]).alias("peak_start"),
        )
        .drop("window_days", "episode")
    )


def find_alerted_ratings(ratings: DataFrame, rule: AlertRule) -> DataFrame:
    """Return each rating that falls in an alert window of its movie, with the count of such windows.

    Alerts are first aggregated by the days they cover, which turns a range join into an equi-join.
    """
    first_day = utc_day("window_start")
    days = F.sequence(first_day, F.date_add(first_day, rule.window_days - 1))
    alert_days = (
        find_alerts(ratings, rule)
        .withColumn("day", F.explode(days))
        .groupBy("movie_id", "day")
        .agg(
            F.count("*").alias("alert_count"),
            F.min("window_start").alias("first_window_start"),
        )
    )
    ratings_with_day = filter_non_null_time_and_column(ratings, "movie_id").withColumn(
        "day", utc_day("event_time")
    )
    return lookup_join(ratings_with_day, alert_days, ["movie_id", "day"]).select(
        *RATING_COLUMNS, "alert_count", "first_window_start"
    )


def sweep_alert_thresholds(
    ratings: DataFrame,
    catalog: DataFrame,
    window_lengths: Sequence[int],
    min_counts: Sequence[int],
    min_means: Sequence[float],
) -> DataFrame:
    """Count the alerts and alerted movies for every combination of parameters.

    The whole grid is evaluated in one pass. Combinations with no alerts are kept with zero counts.
    """
    param_grid = {
        "window_days": window_lengths,
        "min_count": min_counts,
        "min_mean": min_means,
    }
    exploded_params = {
        name: F.explode(F.lit(sorted(set(values))))
        for name, values in param_grid.items()
    }
    alert_counts = (
        window_runs(ratings, window_lengths)
        .withColumn("min_count", exploded_params["min_count"])
        .where(F.col("rating_count") >= F.col("min_count"))
        .withColumn("min_mean", exploded_params["min_mean"])
        .where(F.col("rating_mean") >= F.col("min_mean"))
        .groupBy("movie_id", *param_grid)
        .agg(F.sum("window_count").alias("alerts"))
        .join(catalog.select("movie_id").distinct(), "movie_id")
        .groupBy(*param_grid)
        .agg(F.sum("alerts").alias("alert_count"), F.count("*").alias("movie_count"))
    )
    combinations = ratings.sparkSession.range(1, numPartitions=1).select(
        *(values.alias(name) for name, values in exploded_params.items())
    )
    return combinations.join(alert_counts, list(param_grid), "left").fillna(0)


def find_volume_spikes(
    ratings: DataFrame, min_count: int = 10, factor: int = 5, baseline_days: int = 30
) -> DataFrame:
    """Find days when a movie's rating count is at least `factor` times its trailing daily average."""
    baseline_window = (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    count = F.col("rating_count")
    baseline = F.col("baseline_count")
    return (
        daily_totals(ratings)
        .withColumn(
            "baseline_count", F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
        )
        .where((count >= min_count) & (count * baseline_days >= baseline * factor))
        .select("day", "movie_id", count, baseline, mean_of_totals())
    )


def _alerting_runs(ratings: DataFrame, rule: AlertRule) -> DataFrame:
    return window_runs(ratings, [rule.window_days]).where(meets_rule(rule))
