"""Plans that show how the streaming jobs handle late ratings and measure the impact."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelpulse import schemas
from reelpulse.operators.lateness import (
    compute_late_corrections,
    delivery_progress,
    late_counts_by_delay,
)
from reelpulse.plans.workspace import Workspace, archive_deliveries
from reelpulse.settings import QUIET_ALERTS, SUMMARY_WINDOW_DAYS, AlertRule, Mode
from reelpulse.sources.tables import read_table
from reelpulse.streaming.alerts import start_alerts
from reelpulse.streaming.summary import start_summary

# Window lengths (daily alerts, summaries) and the watermark delays evaluated for each, in days.
WINDOW_LENGTHS = (1, SUMMARY_WINDOW_DAYS)
DELAYS = (0, 1, 3, 7, 30, 90)


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-time progress and the number of late ratings for each delivery."""
    return delivery_progress(read_table(spark, data_dir, "ratings"))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings each watermark delay would drop from daily alerts and from summaries."""
    return late_counts_by_delay(
        read_table(spark, data_dir, "ratings"), WINDOW_LENGTHS, DELAYS
    )


def late_rating_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized summary rows that late ratings would change, with corrected totals."""
    return compute_late_corrections(read_table(spark, data_dir, "ratings"))


def summary_final_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay deliveries and return final 30-day totals, dropping late ratings for closed windows."""
    return _replay_summary(spark, data_dir, Mode.FINAL)


def summary_early_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay deliveries and return early 30-day totals, updated until their window expires."""
    return _replay_summary(spark, data_dir, Mode.EXPIRING)


def alerts_late_drop(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = QUIET_ALERTS
) -> DataFrame:
    """Replay deliveries and return alerts, counting late ratings only in windows still open."""
    table = Workspace(spark).append_table("alerts", schemas.ALERTS)
    deliveries = archive_deliveries(spark, data_dir)
    deliveries.replay(partial(start_alerts, rule=rule, deliver=table.append))
    return table.read()


def _replay_summary(spark: SparkSession, data_dir: str, mode: Mode) -> DataFrame:
    table = Workspace(spark).keyed_table("totals", schemas.WINDOW_TOTALS)
    deliveries = archive_deliveries(spark, data_dir)
    deliveries.replay(partial(start_summary, table=table, mode=mode, every_seconds=0))
    return table.read()
