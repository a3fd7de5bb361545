"""Window evaluation from a table of daily totals, for when per-window state would be too large.

Spark's built-in window state is updated once per window containing a rating, and fully scanned
after every batch. Here a batch only appends its daily totals. Windows are rolled up when event time
advances to a new day, and the table is then pruned to the days that open windows still cover.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse.functions.days import utc_day
from reelpulse.functions.measures import sum_partial_totals, total_aggregates
from reelpulse.operators.sizing import group_by_high_cardinality
from reelpulse.sinks.parquet import AppendTable
from reelpulse.streaming.runner import BatchWriter, StreamRunner, log_late_input

# How often small batches are compacted while event time stays within the same day.
_BATCHES_PER_COMPACTION = 50


def start_from_daily_totals(
    runner: StreamRunner,
    name: str,
    ratings: DataFrame,
    *,
    keys: Sequence[str],
    window_days: int,
    delay_days: int,
    roll_up: Callable[[DataFrame], DataFrame],
    deliver: BatchWriter,
) -> StreamingQuery:
    """Emit each window once, when the maximum event time is `delay_days` past its end.

    `roll_up` aggregates partial totals per `day` and `keys` into rows with a `window_end`, for
    windows of `window_days`. Its input includes null keys, because every rating advances event
    time. The state table is stored in the query's checkpoint directory, and every step is safe to
    retry after a crash.
    """

    def aggregate_daily(df: DataFrame, batch_name: str = "") -> DataFrame:
        with_day = df.withColumn("day", utc_day("event_time"))
        totals = group_by_high_cardinality(with_day, "day", *keys).agg(
            *total_aggregates()
        )
        return totals.withColumns(
            {"judged_until": F.lit(None).cast("int"), "batch": F.lit(batch_name)}
        )

    input_df = ratings.where(F.col("event_time").isNotNull()).select(
        "event_time", *keys, "rating"
    )
    state_path = f"{runner.folder(name)}/open-days"
    state_table = AppendTable(
        ratings.sparkSession, state_path, aggregate_daily(input_df).schema.toDDL()
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        state_table.append(aggregate_daily(batch_df, batch_name), batch_name)
        daily_df = state_table.read()
        batch_day = F.when(F.col("batch") == batch_name, F.unix_date("day"))
        # The watermarks are epoch days: the end of the last evaluated and the last closed window.
        min_batch_day, prev_watermark, watermark = daily_df.agg(
            F.min(batch_day),
            F.max("judged_until"),
            F.greatest(F.max("judged_until"), F.unix_date(F.max("day")) - delay_days),
        ).first()
        if (
            None not in (min_batch_day, prev_watermark)
            and min_batch_day < prev_watermark
        ):
            log_late_input(
                batch_name, daily_df.where(batch_day < prev_watermark).count()
            )
        if watermark != prev_watermark:
            deliver(
                _filter_by_window_end(roll_up(daily_df), prev_watermark, watermark),
                batch_name,
            )
        elif watermark is None or state_table.revision % _BATCHES_PER_COMPACTION:
            return
        retained_df = daily_df.where(F.unix_date("day") + window_days > watermark)
        compacted_df = retained_df.groupBy("day", *keys).agg(*sum_partial_totals())
        progress_columns = {"judged_until": F.lit(watermark), "batch": F.lit("")}
        state_table.replace(compacted_df.withColumns(progress_columns))
        state_table.discard_superseded()

    return runner.for_each_batch(name, input_df, "append", process_batch)


def _filter_by_window_end(
    windows: DataFrame, after: int | None, until: int
) -> DataFrame:
    end_day = F.unix_date(utc_day("window_end"))
    return windows.where(
        end_day <= until if after is None else end_day.between(after + 1, until)
    )
