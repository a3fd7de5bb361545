"""Plans that generate, tune, group and explain alerts over the rating archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelpulse import schemas
from reelpulse.functions.lines import alert_line
from reelpulse.operators import alerts
from reelpulse.operators.estimates import window_count_percentiles
from reelpulse.operators.sliding import sliding_stats
from reelpulse.plans.workspace import Workspace, archive_deliveries
from reelpulse.scratch import materialize
from reelpulse.settings import (
    FREQUENT_ALERTS,
    QUIET_ALERTS,
    WEEKLY_LOW_RATING_RULE,
    WEEKLY_HIGH_RATING_RULE,
    AlertRule,
)
from reelpulse.sinks.parquet import write_table
from reelpulse.sources.tables import read_stored_catalog, read_table, stream_table
from reelpulse.streaming import alerts as live
from reelpulse.streaming.runner import await_termination

# Parameter grid for the tuning plans.
WINDOW_LENGTHS = (1, 7, 30)
MIN_COUNTS = (2, 20, 70)
MIN_MEANS = (2, 3, 4)
PERCENTS = (50, 90, 99)


def sliding_rating_stats(
    spark: SparkSession, data_dir: str, *, window_days: int = 7
) -> DataFrame:
    """Return the count and mean rating per movie and sliding window, with no thresholds applied."""
    return sliding_stats(read_table(spark, data_dir, "ratings"), window_days)


def alert_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    rule: AlertRule = QUIET_ALERTS,
) -> DataFrame:
    """Backfill and return the table of all alerts in the archive, with title and year."""
    table_path = Workspace(spark, work_dir).path("alert_table")
    return write_table(_listed_alerts(spark, data_dir, rule), table_path)


def alert_lines_quoted(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    rule: AlertRule = FREQUENT_ALERTS,
) -> DataFrame:
    """Write all alerts in the archive to text files as valid CSV lines, and return the lines."""
    alerts_df = _listed_alerts(spark, data_dir, rule)
    # A quoted title may contain newlines, so the result is not read back from the text files.
    lines = materialize(alerts_df.select(alert_line(quoted=True).alias("value")))
    lines.write.text(Workspace(spark, work_dir).path("alert_csv"))
    return lines


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and alerted movies for each combination of window length and thresholds."""
    ratings = read_table(spark, data_dir, "ratings")
    catalog = read_stored_catalog(spark, data_dir)
    return alerts.sweep_alert_thresholds(
        ratings, catalog, WINDOW_LENGTHS, MIN_COUNTS, MIN_MEANS
    )


def window_count_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the ratings per movie and window, to tune an alert's minimum count."""
    ratings = read_table(spark, data_dir, "ratings")
    return window_count_percentiles(ratings, WINDOW_LENGTHS, PERCENTS)


def alert_episodes(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = WEEKLY_HIGH_RATING_RULE
) -> DataFrame:
    """Merge each run of overlapping alerts caused by a burst of ratings into one episode."""
    return alerts.find_alert_episodes(read_table(spark, data_dir, "ratings"), rule)


def alerted_ratings(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = WEEKLY_HIGH_RATING_RULE
) -> DataFrame:
    """Return the individual ratings that contributed to alerts."""
    return alerts.find_alerted_ratings(read_table(spark, data_dir, "ratings"), rule)


def volume_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a movie's rating volume far exceeds its recent baseline."""
    return alerts.find_volume_spikes(read_table(spark, data_dir, "ratings"))


def low_rating_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    rule: AlertRule = WEEKLY_LOW_RATING_RULE,
) -> DataFrame:
    """Run a streaming query and return its alerts for movies with many low ratings in a week."""
    workspace = Workspace(spark, work_dir)
    table = workspace.append_table("low_rating_alerts", schemas.TITLED_ALERTS)
    write_alerts = live.make_alert_table_writer(
        table, partial(read_stored_catalog, spark, data_dir)
    )
    ratings = stream_table(spark, data_dir, "ratings")
    await_termination(live.start_alerts(workspace.runner, ratings, rule, write_alerts))
    return table.read()


def user_burst_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a streaming query and return its alerts for users who submit many ratings in one day."""
    workspace = Workspace(spark, work_dir)
    table = workspace.append_table("user_bursts", live.USER_BURSTS)
    await_termination(
        live.start_user_bursts(
            workspace.runner, stream_table(spark, data_dir, "ratings"), table
        )
    )
    return table.read()


def provisional_alerts(
    spark: SparkSession, data_dir: str, *, rule: AlertRule = WEEKLY_HIGH_RATING_RULE
) -> DataFrame:
    """Replay the archive and return warnings on open windows, with their confirmation status."""
    events = Workspace(spark).append_table("warning_events", live.WARNING_EVENTS)
    deliveries = archive_deliveries(spark, data_dir)
    deliveries.replay(partial(live.start_warnings, rule=rule, events=events))
    return live.get_warning_status(events.read())


def _listed_alerts(spark: SparkSession, data_dir: str, rule: AlertRule) -> DataFrame:
    alerts_df = alerts.find_alerts(read_table(spark, data_dir, "ratings"), rule)
    return alerts.with_catalog_entries(alerts_df, read_stored_catalog(spark, data_dir))
