"""Per-user sessionization of a rating stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse.functions.fields import null_if_empty
from reelpulse.operators.records import filter_non_null_time_and_column
from reelpulse.operators.sizing import task_count
from reelpulse.settings import WATERMARK_DELAY_DAYS
from reelpulse.sinks.parquet import AppendTable
from reelpulse.streaming.runner import StreamRunner, skip_empty_batches
from reelpulse.streaming.watermarks import restore_event_time, with_watermark

SESSIONS = (
    "user_id string, session_start timestamp, session_end timestamp, "
    "rating_count bigint, movie_count bigint, rating_mean double"
)


def start_sessions(
    runner: StreamRunner,
    ratings: DataFrame,
    table: AppendTable,
    *,
    quiet_days: int = 7,
    delay_days: int = WATERMARK_DELAY_DAYS,
) -> StreamingQuery:
    """Append each session once it has closed, then evict it from state.

    A session ends after an inactivity gap of `quiet_days`. Sessions are merged within each
    partition before the shuffle, so a high-volume user is reduced to a few partial sessions, each
    with a set of movies bounded by the catalog size. That merge sorts each partition, so rows are
    first repartitioned evenly, regardless of skew in the input splits.
    """
    normalized_df = ratings.withColumn("user_id", null_if_empty("user_id"))
    valid_df = filter_non_null_time_and_column(
        with_watermark(normalized_df, delay_days), "user_id"
    )
    repartitioned_df = valid_df.repartition(
        task_count(valid_df), "user_id", "event_time"
    )
    # Specify the gap in hours, because days would depend on the Spark session time zone.
    session_window = F.session_window("event_time", f"{24 * quiet_days} hours")
    grouped = repartitioned_df.groupBy("user_id", session_window)
    sessions = grouped.agg(
        F.count("*").alias("rating_count"),
        F.size(F.collect_set("movie_id")).alias("movie_count"),
        F.avg("rating").alias("rating_mean"),
    )
    bounds = {
        f"session_{bound}": F.col("session_window")[bound] for bound in ("start", "end")
    }
    closed_sessions = restore_event_time(sessions.withColumns(bounds), *bounds)
    name = f"sessions-{quiet_days}d"
    return runner.for_each_batch(
        name, closed_sessions, "append", skip_empty_batches(table.append)
    )
