"""Completeness checks for the rating feed: offset gaps and source file reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.records import decode_records

# Offsets are split into buckets of 2 ** 16 so that no task sorts a whole feed partition.
_OFFSET_BUCKET_BITS = 16


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive records in each feed partition."""
    offset = F.col("record_offset")
    bucketed = records.withColumn("stretch", F.shiftright(offset, _OFFSET_BUCKET_BITS))
    record_ranges = bucketed.select(
        "partition_no",
        "stretch",
        offset.alias("first_offset"),
        offset.alias("last_offset"),
        F.col("appended_at").alias("first_at"),
        F.col("appended_at").alias("last_at"),
    )
    bucket_ranges = bucketed.groupBy("partition_no", "stretch").agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.min_by("appended_at", offset).alias("first_at"),
        F.max_by("appended_at", offset).alias("last_at"),
    )
    gaps_within_buckets = _gaps_between(record_ranges, "partition_no", "stretch")
    return gaps_within_buckets.unionByName(_gaps_between(bucket_ranges, "partition_no"))


def reconcile_files(file_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Count each file's data lines, those missing from the feed and those with surplus copies in it.

    `file_lines` has `file_name`, `line_no` and `line_text` for every line, including headers.
    """
    value = F.col("line_text").alias("value")
    # Cancel each header with a count of -1, so that header-only files still appear in the result.
    headers = file_lines.groupBy("file_name").agg(
        F.min_by("line_text", "line_no").alias("value"), F.lit(-1).alias("copies")
    )
    # Filter nulls explicitly. Otherwise Spark infers the filter for only one of this DataFrame's
    # two uses and computes it twice.
    line_counts = (
        file_lines.select("file_name", value, F.lit(1).alias("copies"))
        .unionByName(headers)
        .where(F.col("value").isNotNull())
        .groupBy("file_name", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    sent = line_counts.groupBy("value").agg(F.sum("copies").alias("sent"))
    received = (
        decode_records(records).groupBy("value").agg(F.count("*").alias("received"))
    )
    joined = line_counts.join(sent.join(received, "value"), "value", "left")
    is_missing = F.col("received").isNull()
    is_surplus = F.col("received") > F.col("sent")
    return joined.groupBy("file_name").agg(
        F.sum("copies").alias("line_count"),
        F.sum(F.when(is_missing, F.col("copies")).otherwise(0)).alias("missing_count"),
        F.sum(F.when(is_surplus, F.col("copies")).otherwise(0)).alias("surplus_count"),
    )


def _gaps_between(offset_ranges: DataFrame, *partition_cols: str) -> DataFrame:
    window_spec = Window.partitionBy(*partition_cols).orderBy("first_offset")
    previous_offset = F.lag("last_offset").over(window_spec)
    return offset_ranges.select(
        "partition_no",
        (previous_offset + 1).alias("first_missing"),
        (F.col("first_offset") - 1).alias("last_missing"),
        (F.col("first_offset") - 1 - previous_offset).alias("missing_count"),
        F.lag("last_at").over(window_spec).alias("previous_at"),
        F.col("first_at").alias("next_at"),
    ).where(F.col("missing_count") > 0)
