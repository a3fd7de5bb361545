"""Plans for reading, validating and republishing records of the rating and alert feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.jobs.loading import load_alert_feed
from reelpulse.jobs.publishing import publish_ratings
from reelpulse.operators.alert_feed import (
    parse_distinct_alerts,
    summarize_alerts_by_month,
    match_alerts_to_movies,
)
from reelpulse.operators.feed_audit import find_offset_gaps, reconcile_files
from reelpulse.operators.records import RATING_COLUMNS, decode_records, parse_records
from reelpulse.plans.workspace import Workspace
from reelpulse.schemas import RECORD_POSITION
from reelpulse.sources.tables import read_stored_catalog, read_table, stream_table
from reelpulse.streaming import ingest
from reelpulse.streaming.runner import await_termination


def rating_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each rating feed record into a typed row, with nulls for malformed fields."""
    parsed = parse_records(read_table(spark, data_dir, "rating_records"))
    return parsed.select(*RECORD_POSITION, *RATING_COLUMNS)


def rating_records_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write valid feed ratings to a table and return quarantined records with rejection reasons."""
    workspace = Workspace(spark, work_dir)
    valid_table = workspace.append_table("sound_ratings", ingest.VALID_RATINGS)
    quarantine_table = workspace.append_table("quarantine", ingest.QUARANTINE)
    records = stream_table(spark, data_dir, "rating_records")
    await_termination(
        ingest.start_validation(
            workspace.runner, records, valid_table, quarantine_table
        )
    )
    return quarantine_table.read()


def ratings_republish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish the rating archive to a feed and return the decoded keys and values."""
    feed = Workspace(spark, work_dir).feed("ratings")
    publish_ratings(read_table(spark, data_dir, "ratings"), feed)
    return decode_records(feed.read(spark)).select("key", "value")


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the rating feed, which streaming queries skip silently."""
    return find_offset_gaps(read_table(spark, data_dir, "rating_records"))


def publish_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each rating file that are missing from or duplicated in the feed."""
    file_lines = read_table(spark, data_dir, "rating_lines")
    return reconcile_files(file_lines, read_table(spark, data_dir, "rating_records"))


def stream_current_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest rating and the version count for each user and movie."""
    workspace = Workspace(spark, work_dir)
    table = ingest.current_ratings_table(spark, workspace.path("current_ratings"))
    ratings = stream_table(spark, data_dir, "ratings")
    await_termination(ingest.start_current_ratings(workspace.runner, ratings, table))
    return table.read().drop("delivery_no")


def alert_feed_read(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return all alert feed records as text lines. Reruns ingest only new records."""
    workspace = Workspace(spark, work_dir)
    records = stream_table(spark, data_dir, "alert_records")
    await_termination(
        ingest.start_line_delivery(
            workspace.runner, records, workspace.path("alert_lines")
        )
    )
    return spark.read.schema(ingest.DELIVERED_LINES).parquet(
        workspace.path("alert_lines")
    )


def alert_feed_parse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the alert feed into deduplicated, typed rows and quarantine malformed records."""
    workspace = Workspace(spark, work_dir)
    records = read_table(spark, data_dir, "alert_records")
    return load_alert_feed(
        records, workspace.path("parsed_alerts"), workspace.path("invalid_alerts")
    )


def alert_feed_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the alert feed and aggregate it by month and title."""
    lines = decode_records(read_table(spark, data_dir, "alert_records"))
    return summarize_alerts_by_month(parse_distinct_alerts(lines))


def alert_feed_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct alert to its movie and the latest serving totals preceding the alert."""
    alerts = parse_distinct_alerts(
        decode_records(read_table(spark, data_dir, "alert_records"))
    )
    serving_totals = read_table(spark, data_dir, "movie_ratings")
    return match_alerts_to_movies(
        alerts, read_stored_catalog(spark, data_dir), serving_totals
    )
