"""Streaming jobs that raise alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse import schemas
from reelpulse.functions.days import start_of_day, utc_day
from reelpulse.functions.lines import alert_line
from reelpulse.functions.measures import meets_rule, sum_partial_totals
from reelpulse.operators.alerts import (
    alerts_from_daily_totals,
    find_user_bursts,
    with_catalog_entries,
)
from reelpulse.operators.catalog import with_title
from reelpulse.operators.records import filter_non_null_time_and_column
from reelpulse.operators.sliding import (
    daily_totals,
    window_runs_from_daily_totals,
    streaming_sliding_stats,
    explode_window_runs,
)
from reelpulse.scratch import materialize
from reelpulse.settings import WATERMARK_DELAY_DAYS, AlertRule
from reelpulse.sinks.parquet import AppendTable, KeyedTable
from reelpulse.sources.feeds import Feed
from reelpulse.streaming.open_days import start_from_daily_totals
from reelpulse.streaming.runner import BatchWriter, StreamRunner, skip_empty_batches
from reelpulse.streaming.summary import CatalogSource
from reelpulse.streaming.watermarks import restore_event_time, with_watermark

USER_BURSTS = "day date, user_id string, rating_count bigint, movie_count bigint, rating_mean double"
WARNING_EVENTS = f"{schemas.ALERTS}, delivery_no int, event string"

_ALERT_KEY_COLUMNS = ["window_start", "window_end", "movie_id"]


def start_alerts(
    runner: StreamRunner,
    ratings: DataFrame,
    rule: AlertRule,
    deliver: BatchWriter,
    *,
    delay_days: int = WATERMARK_DELAY_DAYS,
) -> StreamingQuery:
    """Evaluate each window once, when it closes, and emit those that meet the rule.

    A window closes when the maximum event time is `delay_days` past its end. A late rating still
    counts toward any of its windows that remain open. Thresholds may change between runs, but a
    different window length starts from a new checkpoint. Both implementations below emit the same
    alerts in the same batches and log late input; they differ only in cost.
    """
    start_query = (
        start_windowed_alerts if rule.window_days == 1 else start_rolled_up_alerts
    )
    return start_query(runner, ratings, rule, deliver, delay_days)


def start_windowed_alerts(
    runner: StreamRunner,
    ratings: DataFrame,
    rule: AlertRule,
    deliver: BatchWriter,
    delay_days: int,
) -> StreamingQuery:
    """Start alerts with state per movie and window. Each rating updates `window_days` windows."""
    stats = streaming_sliding_stats(
        with_watermark(ratings, delay_days), rule.window_days
    )
    alerts = restore_event_time(
        stats.where(meets_rule(rule)), "window_start", "window_end"
    )
    name = f"alerts-{rule.window_days}d"
    return runner.for_each_batch(name, alerts, "append", skip_empty_batches(deliver))


def start_rolled_up_alerts(
    runner: StreamRunner,
    ratings: DataFrame,
    rule: AlertRule,
    deliver: BatchWriter,
    delay_days: int,
) -> StreamingQuery:
    """Start alerts rolled up from daily totals, at a cost independent of the window length.

    Chaining a daily and a sliding aggregation would be incorrect, as the first would drop late
    ratings that the second has to count.
    """
    return start_from_daily_totals(
        runner,
        f"rolled-up-alerts-{rule.window_days}d",
        ratings,
        keys=["movie_id"],
        window_days=rule.window_days,
        delay_days=delay_days,
        roll_up=lambda daily_df: alerts_from_daily_totals(daily_df, rule),
        deliver=deliver,
    )


def make_alert_feed_writer(
    feed: Feed, catalog: CatalogSource, *, quoted: bool = False
) -> BatchWriter:
    """Return a writer that appends one unkeyed line per alert and matching catalog entry."""

    def write_batch(alerts: DataFrame, batch_name: str) -> None:
        enriched_df = with_catalog_entries(alerts, catalog())
        feed.append(enriched_df.select(alert_line(quoted).alias("value")))

    return write_batch


def make_alert_table_writer(table: AppendTable, catalog: CatalogSource) -> BatchWriter:
    """Return a writer that appends alerts for movies in the catalog, with one title per row."""
    return lambda alerts, batch_name: table.append(
        with_title(alerts, catalog()), batch_name
    )


def start_user_bursts(
    runner: StreamRunner,
    ratings: DataFrame,
    table: AppendTable,
    *,
    min_count: int = 10,
    delay_days: int = WATERMARK_DELAY_DAYS,
) -> StreamingQuery:
    """When a daily window closes, append the users with at least `min_count` ratings in it.

    Totals are kept per user and movie. A set of movies per user would grow without bound for the
    high-volume accounts that this job detects.
    """
    return start_from_daily_totals(
        runner,
        "user-bursts",
        ratings,
        keys=["user_id", "movie_id"],
        window_days=1,
        delay_days=delay_days,
        roll_up=lambda daily_df: find_user_bursts(daily_df, min_count),
        deliver=table.append,
    )


def start_warnings(
    runner: StreamRunner, ratings: DataFrame, rule: AlertRule, events: AppendTable
) -> StreamingQuery:
    """Emit a warning as soon as a window meets the rule, without waiting for it to close.

    A warning is `raised` once. Later ratings can cause it to be `withdrawn` and `restored`. Each
    event records the window's metrics at that point and the `delivery_no` that triggered it.

    No state is kept per window. Daily totals accumulate in a table in the checkpoint directory,
    and each batch recomputes only the windows of the affected movies and days.
    """
    name = f"warnings-{rule.window_days}d"
    offset_days = rule.window_days - 1
    state_path = f"{runner.folder(name)}/daily-totals"
    keys = ("day", "movie_id")
    state_table = KeyedTable(
        ratings.sparkSession,
        state_path,
        schemas.DAILY_TOTALS,
        keys,
        sum_partial_totals(),
    )
    # Counts never decrease, so a window below the minimum count has never had a warning.
    meets_min_count = F.col("rating_count") >= rule.min_count

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        state_table.upsert(daily_totals(batch_df), batch_name)
        affected_ranges = materialize(
            filter_non_null_time_and_column(batch_df, "movie_id")
            .groupBy("movie_id")
            .agg(
                F.date_sub(utc_day(F.min("event_time")), offset_days).alias("first"),
                utc_day(F.max("event_time")).alias("last"),
                F.max("delivery_no").alias("delivery_no"),
            )
        )
        is_day_in_range = F.col("day").between(
            F.col("first"), F.date_add("last", offset_days)
        )
        is_affected = F.col("window_start").between(
            start_of_day("first"), start_of_day("last")
        )
        daily_df = (
            state_table.read_parts()
            .join(affected_ranges, "movie_id")
            .where(is_day_in_range)
        )
        windows = explode_window_runs(
            window_runs_from_daily_totals(daily_df, [rule.window_days]).where(
                meets_min_count
            )
        )
        candidates = windows.join(affected_ranges, "movie_id")
        prior_events = events.read().join(
            affected_ranges.drop("delivery_no"), "movie_id"
        )
        prior_status = get_warning_status(prior_events.where(is_affected)).select(
            *_ALERT_KEY_COLUMNS, "confirmed"
        )
        is_rule_met = meets_rule(rule)
        was_confirmed = F.col("confirmed")
        event = (
            F.when(is_rule_met & was_confirmed.isNull(), "raised")
            .when(is_rule_met & ~was_confirmed, "restored")
            .when(~is_rule_met & was_confirmed, "withdrawn")
        )
        joined_df = candidates.where(is_affected).join(
            prior_status, _ALERT_KEY_COLUMNS, "left"
        )
        events.append(
            joined_df.withColumn("event", event).where(event.isNotNull()), batch_name
        )

    return runner.for_each_batch(name, ratings, "append", write_batch)


def get_warning_status(events: DataFrame) -> DataFrame:
    """Return each warning's metrics when raised and whether its latest event `confirmed` it."""
    is_raised = F.col("event") == "raised"
    return events.groupBy(*_ALERT_KEY_COLUMNS).agg(
        F.max(F.when(is_raised, F.col("rating_count"))).alias("rating_count"),
        F.max(F.when(is_raised, F.col("rating_mean"))).alias("rating_mean"),
        F.min("delivery_no").alias("first_delivery_no"),
        F.max_by(F.col("event") != "withdrawn", "delivery_no").alias("confirmed"),
    )
