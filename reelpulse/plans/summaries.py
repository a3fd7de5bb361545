"""Batch and streaming plans that aggregate the rating archive and feed by movie."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelpulse import schemas
from reelpulse.jobs.upkeep import daily_totals_table, merge_delivery
from reelpulse.operators.records import parse_records
from reelpulse.operators.summary import most_rated, rating_summary, totals_by_decade
from reelpulse.plans.catalog import movie_catalog_load
from reelpulse.plans.workspace import Workspace, archive_deliveries
from reelpulse.sources.tables import read_stored_catalog, read_table, stream_table
from reelpulse.streaming import summary
from reelpulse.streaming.runner import await_termination


def archive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day totals over the full rating archive for movies in the catalog."""
    ratings = read_table(spark, data_dir, "ratings")
    return rating_summary(ratings, read_stored_catalog(spark, data_dir))


def rating_summary_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the summary table from the archive, overwriting its existing contents."""
    table = Workspace(spark, work_dir).keyed_table("summary", schemas.SUMMARY)
    table.replace(archive_summary(spark, data_dir))
    return table.read()


def top_movies_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated movies in each 30-day window."""
    return most_rated(
        read_table(spark, data_dir, "ratings"), read_stored_catalog(spark, data_dir)
    )


def release_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by 30-day window and movie release decade."""
    ratings = read_table(spark, data_dir, "ratings")
    return totals_by_decade(ratings, read_stored_catalog(spark, data_dir))


def daily_totals_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally merge each delivery into the daily totals per movie.

    The last delivery is submitted twice to simulate a retry; the idempotent merge counts it once.
    """
    table = daily_totals_table(spark, Workspace(spark, work_dir).path("daily_totals"))
    deliveries = archive_deliveries(spark, data_dir)
    for delivery_no in deliveries.numbers + deliveries.numbers[-1:]:
        merge_delivery(table, deliveries.read(delivery_no), delivery_no)
    return table.read()


def summary_changelog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the archive by delivery and return every update emitted by the early summary."""
    changelog = Workspace(spark, work_dir).append_table("changelog", summary.CHANGELOG)
    if changelog.revision:
        raise ValueError("a replay starts from the beginning, so it needs a new folder")
    deliveries = archive_deliveries(spark, data_dir)
    load_catalog = partial(read_stored_catalog, spark, data_dir)
    deliveries.replay(
        partial(summary.start_changelog, changelog=changelog, catalog=load_catalog)
    )
    return changelog.read()


def summary_catalog_switch(
    spark: SparkSession, data_dir: str, *, last_with_stored_catalog: int = 4
) -> DataFrame:
    """Build the early summary, switching from the stored catalog to the catalog file mid-replay."""
    table = Workspace(spark).keyed_table("serving", schemas.SUMMARY)
    deliveries = archive_deliveries(spark, data_dir)

    def load_catalog() -> DataFrame:
        use_stored_catalog = deliveries.current <= last_with_stored_catalog
        return (read_stored_catalog if use_stored_catalog else movie_catalog_load)(
            spark, data_dir
        )

    deliveries.replay(
        partial(
            summary.start_summary, table=table, catalog=load_catalog, every_seconds=0
        )
    )
    return table.read()


def stream_dedup_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the rating feed and compute its 30-day totals."""
    workspace = Workspace(spark, work_dir)
    table = workspace.keyed_table("distinct_totals", summary.DISTINCT_TOTALS)
    ratings = parse_records(stream_table(spark, data_dir, "rating_records"))
    await_termination(summary.start_distinct_summary(workspace.runner, ratings, table))
    return table.read()


def summary_approx_distinct(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute 30-day counts, estimating distinct rating values and users with bounded state."""
    workspace = Workspace(spark, work_dir)
    table = workspace.keyed_table("estimated_totals", summary.ESTIMATED_TOTALS)
    ratings = stream_table(spark, data_dir, "ratings")
    await_termination(summary.start_estimated_summary(workspace.runner, ratings, table))
    return table.read()


def stream_leaderboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the streaming leaderboard of the 50 top-rated movies with at least 70 ratings."""
    workspace = Workspace(spark, work_dir)
    table = workspace.keyed_table("leaderboard", summary.LEADERBOARD, ["position"])
    ratings = stream_table(spark, data_dir, "ratings")
    load_catalog = partial(read_stored_catalog, spark, data_dir)
    await_termination(
        summary.start_leaderboard(workspace.runner, ratings, table, load_catalog)
    )
    return table.read()
