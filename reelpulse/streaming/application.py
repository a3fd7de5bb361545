"""Streaming application that runs the summary and alert queries concurrently on one rating feed."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelpulse.operators.records import parse_records, filter_valid_records
from reelpulse.settings import (
    FREQUENT_ALERTS,
    SUMMARY_TRIGGER_SECONDS,
    WATERMARK_DELAY_DAYS,
    AlertRule,
    Mode,
)
from reelpulse.sinks import UpsertTable
from reelpulse.sources.catalog_file import read_catalog
from reelpulse.sources.feeds import Feed, FeedStart, validate_start
from reelpulse.streaming.alerts import make_alert_feed_writer, start_alerts
from reelpulse.streaming.runner import StreamRunner, supervise
from reelpulse.streaming.summary import start_summary


@dataclass(frozen=True, kw_only=True)
class Application:
    """Application configuration, validated before any query starts.

    The summary mode and the alert rule are independent. Endpoints and credentials come only from
    the feeds and the table that the caller passes in.
    """

    catalog_path: str
    rating_feed: Feed
    alert_feed: Feed
    serving_table: UpsertTable
    runner: StreamRunner
    mode: Mode | str = Mode.EARLY
    alert_rule: AlertRule = FREQUENT_ALERTS
    start_at: FeedStart = "latest"
    delay_days: int = WATERMARK_DELAY_DAYS
    summary_every_seconds: int = SUMMARY_TRIGGER_SECONDS
    sound_only: bool = False
    full_titles: bool = False
    quoted_alerts: bool = False

    def __post_init__(self) -> None:
        missing = [
            field.name
            for field in fields(self)
            if getattr(self, field.name) in (None, "")
        ]
        if missing:
            raise ValueError(f"missing settings: {', '.join(missing)}")
        if self.rating_feed == self.alert_feed:
            raise ValueError("alerts cannot be written to the rating feed")
        if min(self.delay_days, self.summary_every_seconds) < 0:
            raise ValueError("the delay and the summary's interval cannot be negative")
        Mode.parse(self.mode)
        validate_start(self.start_at)

    def start(self, spark: SparkSession) -> list[StreamingQuery]:
        """Start the summary and alert queries. If one fails to start, neither is left running."""
        load_catalog = partial(
            read_catalog, spark, self.catalog_path, full_titles=self.full_titles
        )
        # Fail fast on a missing catalog instead of failing in the first batch.
        load_catalog()
        records = self.rating_feed.stream(
            spark, self.start_at, self.runner.folder("rating-feed")
        )
        ratings = parse_records(records)
        if self.sound_only:
            ratings = filter_valid_records(ratings)
        with ExitStack() as on_failure:
            summary_query = start_summary(
                self.runner,
                ratings,
                self.serving_table,
                self.mode,
                load_catalog,
                delay_days=self.delay_days,
                every_seconds=self.summary_every_seconds,
            )
            on_failure.callback(summary_query.stop)
            alert_writer = make_alert_feed_writer(
                self.alert_feed, load_catalog, quoted=self.quoted_alerts
            )
            alert_query = start_alerts(
                self.runner,
                ratings,
                self.alert_rule,
                alert_writer,
                delay_days=self.delay_days,
            )
            on_failure.pop_all()
        return [summary_query, alert_query]

    def run(self, spark: SparkSession) -> None:
        """Run until either query fails or is stopped, or until both have caught up."""
        supervise(self.start(spark), wait_for_all=self.runner.until_caught_up)
