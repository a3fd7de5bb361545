"""Streaming jobs that maintain per-movie aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse import schemas
from reelpulse.functions.measures import is_valid_rating
from reelpulse.operators.catalog import with_title
from reelpulse.operators.estimates import estimated_window_totals
from reelpulse.operators.ranking import top_rows
from reelpulse.operators.records import RATING_COLUMNS, filter_non_null_time_and_column
from reelpulse.operators.summary import aggregate_by_movie_and_window, window_totals
from reelpulse.settings import SUMMARY_TRIGGER_SECONDS, WATERMARK_DELAY_DAYS, Mode
from reelpulse.sinks import UpsertTable
from reelpulse.sinks.parquet import AppendTable, KeyedTable
from reelpulse.streaming.runner import StreamRunner, skip_empty_batches
from reelpulse.streaming.watermarks import restore_event_time, with_watermark

# Returns the current catalog. Called for every batch, so jobs pick up new versions automatically.
CatalogSource = Callable[[], DataFrame]

CHANGELOG = f"delivery_no int, {schemas.SUMMARY}"
DISTINCT_TOTALS = (
    "window_start bigint, movie_id bigint, rating_count bigint, rating_sum bigint"
)
ESTIMATED_TOTALS = (
    "window_start bigint, movie_id bigint, rating_count bigint, "
    "unique_rating_count bigint, unique_user_count bigint"
)
LEADERBOARD = "position int, movie_id bigint, title string, rating_count bigint, rating_mean double"


def start_summary(
    runner: StreamRunner,
    ratings: DataFrame,
    table: UpsertTable,
    mode: Mode = Mode.EARLY,
    catalog: CatalogSource | None = None,
    *,
    delay_days: int = WATERMARK_DELAY_DAYS,
    every_seconds: int = SUMMARY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Upsert 30-day totals per movie into `table`. `mode` controls when and how often.

    With a catalog, only matching movies are written, with their titles. State is still kept for
    every movie, so one added to the catalog later appears with all its ratings.
    """
    mode = Mode.parse(mode)
    if mode is Mode.EARLY:
        totals = window_totals(ratings)
    else:
        totals = restore_event_time(
            window_totals(with_watermark(ratings, delay_days)), "window_start"
        )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.upsert(
            with_title(batch_df, catalog()) if catalog else batch_df, batch_name
        )

    name = f"summary-{mode}"
    if mode is Mode.FINAL:
        return runner.for_each_batch(
            name, totals, "append", skip_empty_batches(write_batch), every_seconds
        )
    return runner.for_each_batch(name, totals, "update", write_batch, every_seconds)


def start_changelog(
    runner: StreamRunner,
    ratings: DataFrame,
    changelog: AppendTable,
    catalog: CatalogSource,
) -> StreamingQuery:
    """Append each update to the early-mode totals, tagged with the `delivery_no` that caused it."""
    updates = window_totals(ratings, F.max("delivery_no").alias("delivery_no"))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        changelog.append(with_title(batch_df, catalog()), batch_name)

    return runner.for_each_batch("summary-changelog", updates, "update", write_batch)


def start_distinct_summary(
    runner: StreamRunner,
    ratings: DataFrame,
    table: UpsertTable,
    *,
    every_seconds: int = SUMMARY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Upsert 30-day counts and sums of deduplicated ratings.

    A file may be redelivered at any time, so no watermark applies: the state holds every distinct
    rating, distributed evenly across partitions.
    """
    deduped_df = (
        filter_non_null_time_and_column(ratings, "movie_id")
        .select(*RATING_COLUMNS)
        .dropDuplicates()
    )
    totals = aggregate_by_movie_and_window(
        deduped_df,
        F.count("*").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
    )
    return runner.for_each_batch(
        "distinct-summary", totals, "update", table.upsert, every_seconds
    )


def start_estimated_summary(
    runner: StreamRunner,
    ratings: DataFrame,
    table: UpsertTable,
    *,
    every_seconds: int = SUMMARY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Upsert 30-day counts, approximating distinct ratings and users with bounded-size sketches."""
    totals = estimated_window_totals(ratings)
    return runner.for_each_batch(
        "estimated-summary", totals, "update", table.upsert, every_seconds
    )


def start_leaderboard(
    runner: StreamRunner,
    ratings: DataFrame,
    table: KeyedTable,
    catalog: CatalogSource,
    *,
    size: int = 50,
    min_count: int = 70,
    every_seconds: int = SUMMARY_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Overwrite `table` after every batch with the all-time top-rated movies in the catalog."""
    movie_stats = (
        ratings.where(is_valid_rating() & F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("*").alias("rating_count"), F.avg("rating").alias("rating_mean"))
        .where(F.col("rating_count") >= min_count)
    )
    sort_keys = [F.desc("rating_mean"), F.desc("rating_count"), "movie_id"]

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.replace(
            top_rows(with_title(batch_df, catalog()), sort_keys, size), batch_name
        )

    return runner.for_each_batch(
        "leaderboard", movie_stats, "complete", write_batch, every_seconds
    )
