"""Forecast each movie's rating count for a 30-day window.

The forecast is a weighted blend of the previous window's count, that count with spikes clipped,
and the movie's long-run average. Low-volume movies tend to revert to the mean, while spikes in
high-volume movies can persist. Each volume bucket therefore uses the blend with the lowest absolute
error on all earlier windows, defaulting to the previous count unless another is clearly better.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.days import (
    WINDOW_SECONDS,
    subtract_days,
    utc_day,
    window_start,
)
from reelpulse.models import HeldOutError
from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.records import filter_non_null_time_and_column
from reelpulse.scratch import materialize
from reelpulse.settings import SUMMARY_WINDOW_DAYS, WATERMARK_DELAY_DAYS

_LEVELS = ("previous_count", "calm", "usual")
# The previous-count baseline, then a weight grid in steps of 0.25. Each grid point is also scaled
# by 0.9, since absolute error is minimized at the median, which lies below the mean.
_BLEND_WEIGHTS = [[1.0, 0.0, 0.0]] + [
    [scale * previous / 4, scale * clipped / 4, scale * (4 - previous - clipped) / 4]
    for previous in range(5)
    for clipped in range(5 - previous)
    for scale in (0.9, 1.0)
]
_LAST_DAYS = 7


def forecast_newest_window(ratings: DataFrame) -> tuple[DataFrame, HeldOutError]:
    """Forecast the latest closed window from all earlier ones, for each previously rated movie.

    The error is compared against a naive baseline that repeats the previous window's count.
    """
    oldest_open = window_start(subtract_days(F.max("event_time"), WATERMARK_DELAY_DAYS))
    target = (ratings.agg(oldest_open).first()[0] or 0) // WINDOW_SECONDS - 1
    daily = materialize(
        filter_non_null_time_and_column(ratings, "movie_id")
        .groupBy("movie_id", F.unix_date(utc_day("event_time")).alias("day"))
        .count()
        .withColumn("window", F.floor(F.col("day") / SUMMARY_WINDOW_DAYS))
    )
    history = materialize(_build_history(daily.where(F.col("window") < target), target))
    actual = daily.where(F.col("window") == target).groupBy("movie_id")
    forecasts = (
        history.where(F.col("window") == target - 1)
        .join(actual.agg(F.sum("count").alias("actual")), "movie_id", "left")
        .select(
            "movie_id",
            F.lit(target * WINDOW_SECONDS).cast("bigint").alias("window_start"),
            "previous_count",
            F.coalesce("actual", F.lit(0)).alias("actual_count"),
            _learned_forecast(history).alias("predicted_count"),
        )
    )
    errors = (
        F.sum(F.abs(F.col("actual_count") - F.col(prediction_col))).cast("double")
        for prediction_col in ("predicted_count", "previous_count")
    )
    return forecasts, HeldOutError(
        "total absolute error", *forecasts.agg(*errors).first()
    )


def _build_history(daily: DataFrame, target: int) -> DataFrame:
    """Compute `_LEVELS` and the next count (`outcome`) for each window since a movie's first."""
    in_last_days = (
        F.pmod("day", F.lit(SUMMARY_WINDOW_DAYS)) >= SUMMARY_WINDOW_DAYS - _LAST_DAYS
    )
    # Treat a day with no ratings at all as an outage, which carries no signal about any movie.
    uptime = daily.select("window", "day").distinct().groupBy("window")
    uptime = uptime.agg(
        (F.count("*") / SUMMARY_WINDOW_DAYS).alias("uptime"),
        (F.count_if(in_last_days) / _LAST_DAYS).alias("late_uptime"),
    )
    middle_counts = (
        F.get("days", SUMMARY_WINDOW_DAYS // 2 - offset) for offset in (0, 1)
    )
    daily_cap = 3 * (
        sum(F.coalesce(count, F.lit(0)) for count in middle_counts) / 2 + 1
    )
    clipped = F.aggregate(
        "days", F.lit(0.0), lambda acc, count: acc + F.least(count, daily_cap)
    )
    movie_window = Window.partitionBy("movie_id").orderBy("window")
    windows = (
        daily.repartition("movie_id")
        .groupBy("movie_id", "window")
        .agg(
            F.sum("count").alias("count"),
            F.sort_array(F.collect_list("count"), False).alias("days"),
        )
        .withColumns(
            {"clipped": clipped, "next": F.lead("window", 1, target).over(movie_window)}
        )
        .select(
            "movie_id",
            "count",
            "clipped",
            F.posexplode(F.sequence("window", F.col("next") - 1)).alias(
                "idle", "window"
            ),
        )
    )
    was_rated = (F.col("idle") == 0).cast("bigint")
    count = was_rated * F.col("count")
    clipped = was_rated * F.col("clipped")
    return (
        lookup_join(windows, uptime, ["window"], "left")
        .fillna(0)
        .select(
            "movie_id",
            "window",
            "uptime",
            "late_uptime",
            count.alias("previous_count"),
            F.coalesce(F.try_divide(clipped, "uptime"), F.lit(0.0)).alias("calm"),
            (
                F.sum(clipped).over(movie_window) / F.sum("uptime").over(movie_window)
            ).alias("usual"),
            F.lead(count).over(movie_window).alias("outcome"),
        )
    )


def _blended_forecast(weights: Column) -> Column:
    level = sum(weights[i] * F.col(name) for i, name in enumerate(_LEVELS))
    return F.round(level * F.col("late_uptime"))


def _learned_forecast(history: DataFrame) -> Column:
    """Select blends by backtesting. A blend must beat the baseline by one standard error."""
    volume_bucket = F.floor(F.log(4.0, F.greatest("previous_count", "usual") + 1))
    blends = F.lit(_BLEND_WEIGHTS)
    error, baseline_error = (
        F.abs(_blended_forecast(blend) - F.col("outcome"))
        for blend in (F.col("col"), blends[0])
    )
    risk = F.sum(error - baseline_error) + F.sqrt(F.sum((error - baseline_error) ** 2))
    candidates = history.where(F.col("outcome").isNotNull()).select(
        "*", F.posexplode(blends)
    )
    risks = candidates.groupBy(volume_bucket.alias("band"), "pos").agg(
        risk.alias("risk")
    )
    best_blends = dict(
        risks.groupBy("band").agg(F.min(F.struct("risk", "pos"))["pos"]).collect()
    )
    if not best_blends:
        # With only one window of history, dampen the extrapolation to its missing days.
        return _blended_forecast(F.array(F.lit(0.0), F.sqrt("uptime"), F.lit(0.0)))
    weights = F.lit(
        [_BLEND_WEIGHTS[best_blends.get(i, 0)] for i in range(max(best_blends) + 1)]
    )
    return _blended_forecast(F.coalesce(F.get(weights, volume_bucket), blends[0]))
