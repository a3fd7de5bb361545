"""Parse the alert feed's unescaped lines into typed alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.days import WINDOW_SECONDS, utc_month
from reelpulse.operators.lookup import lookup_join

# start,end,title,count,mean. Titles may contain commas, so the other fields are parsed from each end.
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_ALERT_LINE_PATTERN = (
    rf"(?s)\A{_TIMESTAMP_PATTERN},{_TIMESTAMP_PATTERN},.*,\d{{1,18}},\d+\.\d+\z"
)
_TIMESTAMP_WIDTH = len("yyyy-MM-dd HH:mm:ss,")


def parse_distinct_alerts(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse the valid lines in `value`, counting occurrences in `copies`."""
    measures = F.substring_index("value", ",", -2)
    title_length = F.length("value") - 2 * _TIMESTAMP_WIDTH - F.length(measures) - 1
    distinct_lines = (
        lines.where(_is_valid()).groupBy("value").agg(F.count("*").alias("copies"))
    )
    return distinct_lines.select(
        "value",
        _parse_timestamp(0).alias("window_start"),
        _parse_timestamp(1).alias("window_end"),
        F.substring("value", 2 * _TIMESTAMP_WIDTH + 1, title_length).alias("title"),
        F.substring_index(measures, ",", 1).try_cast("bigint").alias("rating_count"),
        F.substring_index(measures, ",", -1).try_cast("double").alias("rating_mean"),
        "copies",
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the rows whose `value` is null or not a valid alert line."""
    return lines.where(~_is_valid())


def summarize_alerts_by_month(alerts: DataFrame) -> DataFrame:
    """Aggregate the alert count, time range and peak values by title and month of `window_end`."""
    return alerts.groupBy(utc_month("window_end").alias("month"), "title").agg(
        F.count("*").alias("alert_count"),
        F.min("window_end").alias("first_end"),
        F.max("window_end").alias("last_end"),
        F.max("rating_count").alias("peak_count"),
        F.max("rating_mean").alias("peak_mean"),
    )


def match_alerts_to_movies(
    alerts: DataFrame, catalog: DataFrame, served_totals: DataFrame
) -> DataFrame:
    """Add the movie id and latest served totals to each alert whose title matches exactly one movie.

    The totals come from the latest window that ended at or before the start of the alert's window.
    Each movie's windows are collected into one small array, so the as-of join does not fan out.
    """
    by_title = catalog.select("title", "movie_id").dropna().distinct().groupBy("title")
    movies = by_title.agg(
        F.count("*").alias("candidate_count"),
        F.when(F.count("*") == 1, F.min("movie_id")).alias("movie_id"),
    )
    totals = F.struct(
        F.col("window_start").alias("served_start"),
        F.col("rating_count").cast("bigint").alias("served_count"),
        F.col("rating_sum").cast("bigint").alias("served_sum"),
    )
    histories = served_totals.groupBy(F.col("movie_id").alias("id")).agg(
        F.collect_list(totals).alias("history")
    )
    title_lookup = movies.join(
        histories, F.col("movie_id").cast("string") == F.col("id"), "left"
    )
    latest_start = F.unix_seconds("window_start") - WINDOW_SECONDS
    latest_totals = F.array_max(
        F.filter("history", lambda window: window.served_start <= latest_start)
    )
    enriched = lookup_join(alerts, title_lookup, ["title"], "left").withColumn(
        "last", latest_totals
    )
    columns = (
        "value",
        "window_start",
        "title",
        "candidate_count",
        "movie_id",
        "last.*",
    )
    return enriched.select(*columns).fillna({"candidate_count": 0})


def _parse_timestamp(index: int) -> Column:
    text = F.substring("value", index * _TIMESTAMP_WIDTH + 1, _TIMESTAMP_WIDTH - 1)
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def _is_valid() -> Column:
    has_valid_timestamps = (
        _parse_timestamp(0).isNotNull() & _parse_timestamp(1).isNotNull()
    )
    return F.when(
        F.col("value").rlike(_ALERT_LINE_PATTERN), has_valid_timestamps
    ).otherwise(False)
