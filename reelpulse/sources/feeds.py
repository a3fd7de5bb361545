"""Feeds: logs of keyed records, backed by a Kafka topic or a Parquet folder.

Both implementations are read as `schemas.FEED_RECORDS` and written from the string columns `value`
and, optionally, `key`. Both provide at-least-once delivery.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum, auto
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse import schemas, storage
from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.ranking import index_in_partition
from reelpulse.scratch import scratch_folder, scratch_scope
from reelpulse.sources.tables import stream_parquet

# Start position of a new stream: the earliest offset, the latest offset or an append timestamp.
FeedStart = Literal["earliest", "latest"] | datetime

# Offsets are computed in buckets of this many positions, to bound the rows sorted per task.
_STRETCH = 1_000_000


class Order(Enum):
    """The ordering that a feed preserves for appended records.

    Ordered records have a contiguous, zero-based `position`, and a `file_start` holding the first
    position of their file. `BY_KEY` preserves order within each key and sends files in order. With
    `TOTAL`, a consumer always sees a contiguous prefix of the whole sequence.
    """

    ANY = auto()
    BY_KEY = auto()
    TOTAL = auto()


def validate_start(start: FeedStart) -> None:
    """Raise ValueError unless `start` is "earliest", "latest" or a timezone-aware datetime."""
    is_tz_aware = isinstance(start, datetime) and start.tzinfo is not None
    if not is_tz_aware and start not in ("earliest", "latest"):
        raise ValueError(
            f"start at 'earliest', 'latest' or a time with a zone, not {start!r}"
        )


class Feed(Protocol):
    """The interface that jobs use to read and write feeds."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the feed."""

    def stream(
        self, spark: SparkSession, start: FeedStart, notes_folder: str
    ) -> DataFrame:
        """Stream records from `start`. Restarts with the same `notes_folder` reuse that position."""

    def append(self, records: DataFrame, order: Order = Order.ANY) -> None:
        """Append records with the given ordering guarantee."""


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by a Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package.

    `options` are passed to the connector and override the defaults, e.g. `maxOffsetsPerTrigger`,
    `minPartitions` to spread a hot partition across tasks, or any `kafka.*` client setting.
    """

    brokers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.brokers or not self.topic:
            raise ValueError("a Kafka feed needs brokers and a topic")

    def source_options(self, start: FeedStart) -> dict[str, str]:
        """Return the connector's read options. Offsets lost to retention are skipped."""
        validate_start(start)
        if isinstance(start, datetime):
            position = {
                "startingTimestamp": str(int(start.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            position = {"startingOffsets": start}
        subscription = {"subscribe": self.topic, "failOnDataLoss": "false"}
        return {
            "kafka.bootstrap.servers": self.brokers,
            **subscription,
            **position,
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the connector's write options. All in-sync replicas must acknowledge a record."""
        target = {"topic": self.topic, "kafka.acks": "all"}
        return {"kafka.bootstrap.servers": self.brokers, **target, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.source_options("earliest"))
        return from_kafka_rows(reader.load())

    def stream(
        self, spark: SparkSession, start: FeedStart, notes_folder: str
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.source_options(start))
        return from_kafka_rows(reader.load())

    def append(self, records: DataFrame, order: Order = Order.ANY) -> None:
        with scratch_scope():
            for batch_df in (
                [records]
                if order is Order.ANY
                else split_ordered_batches(records, order)
            ):
                rows = to_kafka_rows(batch_df)
                rows = (
                    rows.withColumn("partition", F.lit(0))
                    if order is Order.TOTAL
                    else rows
                )
                rows.write.format("kafka").mode("append").options(
                    **self.sink_options()
                ).save()


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the feed record schema."""
    return rows.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert string records to binary `key` and `value` columns for the Kafka sink."""
    return _encode_records(records).select("key", "value")


def split_ordered_batches(
    records: DataFrame, order: Order, size: int = 10_000_000
) -> Iterator[DataFrame]:
    """Split ordered records into batches that preserve `order` when sent sequentially.

    A batch holds at most `size` consecutive records from one file, which bounds the rows sorted per
    task and resent on retry. Kafka preserves order only per producer, so within a batch each key is
    assigned to a single task. With total ordering, one task handles the whole batch.
    """
    spark = records.sparkSession
    folder = scratch_folder(spark)
    batch_start = F.col("position") - (F.col("position") - F.col("file_start")) % size
    records.withColumn("wave", batch_start).write.partitionBy("wave").parquet(
        folder, "append"
    )
    partition_names = storage.iter_names_descending(spark, folder, "wave=*")
    for batch_id in sorted(int(name.removeprefix("wave=")) for name in partition_names):
        batch_df = spark.read.schema(records.schema).parquet(
            f"{folder}/wave={batch_id}"
        )
        partitioned_df = (
            batch_df.repartition(1)
            if order is Order.TOTAL
            else batch_df.repartition("key")
        )
        yield partitioned_df.sortWithinPartitions("position")


@dataclass(frozen=True)
class FolderFeed:
    """A feed backed by a Parquet folder, for archived topics and deployments without a broker.

    Records ordered by key are hashed to one of `partitions`, and totally ordered records go to the
    first. Offsets are assigned in parallel, so a hot key does not bottleneck on a single task.
    Unordered records go to one partition per write task. Only one job may append at a time.
    `options` are passed to Spark's file stream source, e.g. `maxFilesPerTrigger`.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1

    def __post_init__(self) -> None:
        if not self.path or self.partitions < 1:
            raise ValueError("a folder feed needs a path and a partition")

    def create(self, spark: SparkSession) -> FolderFeed:
        """Create an empty feed if it does not already exist."""
        storage.make_folder(spark, self.path)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.FEED_RECORDS).parquet(self.path)

    def stream(
        self, spark: SparkSession, start: FeedStart, notes_folder: str
    ) -> DataFrame:
        validate_start(start)
        records = stream_parquet(spark, self.path, schemas.FEED_RECORDS, **self.options)
        if start == "earliest":
            return records
        if start == "latest":
            cutoff = storage.get_or_create_value(
                spark, notes_folder, lambda: str(self._newest_micros(spark))
            )
            return records.where(
                F.col("appended_at") > F.timestamp_micros(F.lit(int(cutoff)))
            )
        return records.where(F.col("appended_at") >= F.lit(start))

    def append(self, records: DataFrame, order: Order = Order.ANY) -> None:
        spark = records.sparkSession
        existing_df = self.create(spark).read(spark)
        partitions = 1 if order is Order.TOTAL else self.partitions
        # Safe to broadcast: there is only one row per feed partition.
        last_offsets = F.broadcast(
            existing_df.groupBy("partition_no").agg(
                F.max("record_offset").alias("last")
            )
        )
        with scratch_scope():
            partitioned_df = (
                _partition_unordered(records)
                if order is Order.ANY
                else _partition_ordered(records, partitions)
            )
            rows = (
                _encode_records(partitioned_df)
                .join(last_offsets, "partition_no", "left")
                .select(
                    F.col("partition_no").cast("bigint"),
                    (F.coalesce(F.col("last") + 1, F.lit(0)) + F.col("index")).alias(
                        "record_offset"
                    ),
                    F.current_timestamp().alias("appended_at"),
                    F.col("key").alias("record_key"),
                    F.col("value").alias("record_value"),
                )
            )
            if order is Order.TOTAL:
                self._reveal_in_order(rows)
            else:
                rows.write.mode("append").parquet(self.path)

    def _reveal_in_order(self, rows: DataFrame) -> None:
        """Write to a hidden staging folder, then publish the files one by one in offset order."""
        spark = rows.sparkSession
        staging = storage.ManagedFolder(spark, self.path, "_incoming-")
        try:
            rows.orderBy("record_offset").write.parquet(staging.path)
            file_names = storage.iter_names_descending(spark, staging.path, "part-*")
            mtime_ms = 0
            for name in sorted(file_names, key=lambda name: (len(name), name)):
                mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
                storage.set_modification_time(spark, f"{staging.path}/{name}", mtime_ms)
                storage.rename(spark, f"{staging.path}/{name}", f"{self.path}/{name}")
        finally:
            staging.remove()

    def _newest_micros(self, spark: SparkSession) -> int:
        latest_micros = F.coalesce(F.unix_micros(F.max("appended_at")), F.lit(0))
        return self.read(spark).agg(latest_micros).first()[0]


def _partition_unordered(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"partition_no": F.spark_partition_id(), "index": index_in_partition()}
    )


def _partition_ordered(records: DataFrame, partitions: int) -> DataFrame:
    """Assign ordered records a `partition_no` by key hash and a zero-based `index` within it."""
    if partitions == 1:
        return records.withColumns(
            {"partition_no": F.lit(0), "index": F.col("position")}
        )
    bucket_keys = {
        "partition_no": F.pmod(F.xxhash64("key"), partitions),
        "stretch": F.floor(F.col("position") / _STRETCH),
    }
    bucketed_df = records.withColumns(bucket_keys)
    running_count = F.sum("count").over(
        Window.partitionBy("partition_no").orderBy("stretch")
    )
    base_offsets = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (running_count - F.col("count")).alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("position")
    )
    return lookup_join(bucketed_df, base_offsets, list(bucket_keys)).withColumn(
        "index", F.col("before") + row_number - 1
    )


def _encode_records(records: DataFrame) -> DataFrame:
    key = F.col("key") if "key" in records.columns else F.lit(None)
    return records.withColumns(
        {"key": key.cast("binary"), "value": F.col("value").cast("binary")}
    )
