"""Streaming jobs that ingest ratings and alerts into tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelpulse import schemas
from reelpulse.operators.catalog import get_movie_titles
from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.records import (
    RATING_COLUMNS,
    filter_known_user_and_movie,
    decode_records,
    validation_error,
    parse_records,
)
from reelpulse.sinks.parquet import AppendTable, KeyedTable
from reelpulse.sources.rating_files import (
    data_lines,
    report_hidden_files,
    stream_lines,
    typed_ratings,
)
from reelpulse.streaming.runner import StreamRunner
from reelpulse.streaming.summary import CatalogSource

_POSITION = "partition_no bigint, record_offset bigint"
VALID_RATINGS = f"{_POSITION}, {schemas.RATINGS}"
QUARANTINE = f"{_POSITION}, reason string, value string"
ARCHIVE = f"{VALID_RATINGS}, catalogued boolean, title string"
DELIVERED_LINES = f"{_POSITION}, value string"
FILE_RATINGS = f"file_name string, {schemas.RATINGS}"

_CURRENT_RATINGS = (
    "user_id string, movie_id bigint, event_time timestamp, delivery_no int, rating int, "
    "version_count bigint"
)


def start_validation(
    runner: StreamRunner,
    records: DataFrame,
    valid_table: AppendTable,
    quarantine_table: AppendTable,
) -> StreamingQuery:
    """Validate each rating record and route it to the valid table or the quarantine table."""
    validated_df = parse_records(records).withColumn("reason", validation_error())
    output_df = validated_df.select(
        *schemas.RECORD_POSITION, *RATING_COLUMNS, "reason", "value"
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        # The batch is read twice rather than cached, since the first batch may be the whole feed.
        valid_table.append(batch_df.where(F.col("reason").isNull()), batch_name)
        quarantine_table.append(batch_df.where(F.col("reason").isNotNull()), batch_name)

    return runner.for_each_batch("validation", output_df, "append", write_batch)


def start_archive(
    runner: StreamRunner,
    records: DataFrame,
    archive_table: AppendTable,
    catalog: CatalogSource,
) -> StreamingQuery:
    """Append each parsed rating record once, enriched with its movie's title at ingestion time."""
    ratings = parse_records(records).select(*schemas.RECORD_POSITION, *RATING_COLUMNS)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        titles = get_movie_titles(catalog()).withColumn("catalogued", F.lit(True))
        enriched_df = lookup_join(batch_df, titles, ["movie_id"], "left")
        archive_table.append(enriched_df.fillna({"catalogued": False}), batch_name)

    return runner.for_each_batch("archive", ratings, "append", write_batch)


def start_file_load(
    runner: StreamRunner, lines: DataFrame, table_path: str
) -> StreamingQuery:
    """Append the ratings in each new file from `stream_lines` to an `AppendTable`, exactly once.

    Compaction is disabled, since a plain Parquet reader would see compacted rows twice.
    """
    table = AppendTable(lines.sparkSession, table_path, FILE_RATINGS, settled_bytes=0)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.append(typed_ratings(data_lines(batch_df)), batch_name)

    return runner.for_each_batch("file-load", lines, "append", write_batch)


def watch_folder(
    spark: SparkSession, runner: StreamRunner, folder: str, table_path: str
) -> StreamingQuery:
    """Run `start_file_load` on a directory, logging any hidden files after each batch."""

    def after_batch() -> None:
        if runner.after_batch:
            runner.after_batch()
        report_hidden_files(spark, folder)

    reporting_runner = replace(runner, after_batch=after_batch)
    return start_file_load(reporting_runner, stream_lines(spark, folder), table_path)


def start_line_delivery(
    runner: StreamRunner, records: DataFrame, path: str
) -> StreamingQuery:
    """Write each feed record to a Parquet table as a line of text, exactly once."""
    lines = decode_records(records).select(*schemas.RECORD_POSITION, "value")
    return runner.to_parquet("line-delivery", lines, path)


def current_ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the latest rating per user and movie, regardless of arrival order."""
    merge_exprs = (
        F.max(F.struct("event_time", "delivery_no", "rating")).alias("newest"),
        F.sum("version_count").alias("version_count"),
    )
    return KeyedTable(
        spark, path, _CURRENT_RATINGS, ("user_id", "movie_id"), merge_exprs
    )


def start_current_ratings(
    runner: StreamRunner, ratings: DataFrame, table: KeyedTable
) -> StreamingQuery:
    """Upsert incoming ratings into a `current_ratings_table`.

    There are nearly as many (user, movie) pairs as ratings, so they are not duplicated in
    streaming state. The table's merge expressions select the latest version instead.
    """
    complete_df = filter_known_user_and_movie(ratings).dropna(
        subset=["event_time", "rating"]
    )
    versions = complete_df.withColumn("version_count", F.lit(1))
    return runner.for_each_batch("current-ratings", versions, "append", table.upsert)
