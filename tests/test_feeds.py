"""Tests for folder feeds and the parts of the Kafka feed that do not require a broker."""

from datetime import datetime
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from reelpulse import schemas, storage
from reelpulse.operators.feed_audit import find_offset_gaps
from reelpulse.session import session_settings
from reelpulse.sources import feeds
from reelpulse.sources.feeds import (
    FolderFeed,
    KafkaFeed,
    Order,
    from_kafka_rows,
    split_ordered_batches,
    to_kafka_rows,
)
from reelpulse.streaming.ingest import DELIVERED_LINES, start_line_delivery
from reelpulse.streaming.runner import StreamRunner, await_termination
from tests.builders import as_multiset, lines, table, collect_tuples, utc


def run_line_delivery(spark, feed, start, base_dir):
    runner = StreamRunner(str(base_dir / "checkpoints"), until_caught_up=True)
    records_df = feed.stream(spark, start, runner.folder("feed"))
    await_termination(start_line_delivery(runner, records_df, str(base_dir / "lines")))
    delivered_df = spark.read.schema(DELIVERED_LINES).parquet(str(base_dir / "lines"))
    return sorted(value for (value,) in collect_tuples(delivered_df.select("value")))


def test_appends_assign_contiguous_offsets_per_partition(spark, tmp_path):
    feed = FolderFeed(str(tmp_path / "feed"))
    records_df = spark.range(100, numPartitions=4).withColumn(
        "value", F.col("id").cast("string")
    )
    feed.append(records_df)
    feed.append(
        records_df.withColumns({"key": F.lit("hot"), "position": F.col("id")}),
        Order.BY_KEY,
    )
    feed.append(records_df.where("id < 0"))
    feed.append(records_df)
    stored_df = feed.read(spark)
    assert (
        stored_df.select(*schemas.RECORD_POSITION).distinct().count()
        == stored_df.count()
        == 300
    )
    assert find_offset_gaps(stored_df).isEmpty()


def test_stream_from_earliest_delivers_each_record_exactly_once(spark, tmp_path):
    feed = FolderFeed(str(tmp_path / "feed"))
    feed.append(lines(spark, "old", "old"))
    assert run_line_delivery(spark, feed, "earliest", tmp_path) == ["old", "old"]
    feed.append(lines(spark, "new"))
    assert run_line_delivery(spark, feed, "earliest", tmp_path) == ["new", "old", "old"]


def test_latest_offset_is_resolved_only_on_first_start(spark, tmp_path):
    feed = FolderFeed(str(tmp_path / "feed"))
    feed.append(lines(spark, "old"))
    assert run_line_delivery(spark, feed, "latest", tmp_path) == []
    feed.append(lines(spark, "while stopped"))
    assert run_line_delivery(spark, feed, "latest", tmp_path) == ["while stopped"]


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderFeed(str(tmp_path / "misspelled")).stream(
            spark, "earliest", str(tmp_path)
        )


def test_kafka_options():
    feed = KafkaFeed("one:9092,two:9092", "ratings", {"minPartitions": "64"})
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "minPartitions": "64",
    }
    assert feed.source_options("latest") == common_options | {
        "subscribe": "ratings",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert feed.source_options(utc("1970-01-02"))["startingTimestamp"] == "86400000"
    assert feed.sink_options() == common_options | {
        "topic": "ratings",
        "kafka.acks": "all",
    }


@pytest.mark.parametrize("start", ["newest", datetime(2024, 1, 1)])
def test_ambiguous_start_position_is_rejected(start):
    with pytest.raises(ValueError):
        KafkaFeed("one:9092", "ratings").source_options(start)


def test_converts_kafka_rows_to_feed_records(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records_df = from_kafka_rows(
        table(spark, schema, [(None, b"v", 2, 9, utc("2024-01-01"))])
    )
    assert records_df.dtypes == table(spark, schemas.FEED_RECORDS, []).dtypes
    assert collect_tuples(records_df) == [(2, 9, utc("2024-01-01"), None, b"v")]


@pytest.fixture
def ordered(spark):
    """Return shuffled records from two files (70 and 20 rows), skewed towards one hot key."""
    keys = ["hot", "a", "hot", None, "hot", "b"] * 15
    rows = [
        (key, str(index), index, 0 if index < 70 else 70)
        for index, key in enumerate(keys)
    ]
    return table(
        spark, "key string, value string, position long, file_start long", rows
    ).repartition(5)


@pytest.mark.parametrize("order", [Order.BY_KEY, Order.TOTAL])
@pytest.mark.parametrize(
    ("size", "bounds"), [(100, [0, 70, 90]), (30, [0, 30, 60, 70, 90])]
)
def test_kafka_batches_respect_file_boundaries_with_one_producer_per_key(
    ordered, order, size, bounds
):
    batches = [
        collect_tuples(batch_df.select("key", "position", F.spark_partition_id()))
        for batch_df in split_ordered_batches(ordered, order, size)
    ]
    assert [sorted(row[1] for row in batch) for batch in batches] == [
        list(range(*span)) for span in pairwise(bounds)
    ]
    for batch in batches:
        for key in {row[0] for row in batch}:
            group_rows = [
                row[1:] for row in batch if row[0] == key or order is Order.TOTAL
            ]
            assert (
                group_rows == sorted(group_rows)
                and len({partition_id for _, partition_id in group_rows}) == 1
            )


def test_append_preserves_per_key_order_with_multiple_partitions(
    spark, ordered, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "_STRETCH", 20)
    feed = FolderFeed(str(tmp_path), partitions=8)
    feed.append(ordered, Order.BY_KEY)
    stored_rows = sorted(collect_tuples(feed.read(spark).drop("appended_at")))
    assert (
        len({row[0] for row in stored_rows}) > 1
        and len({(row[0], row[2]) for row in stored_rows}) == 4
    )
    for _, partition_rows in groupby(stored_rows, lambda row: row[0]):
        offsets, values = zip(*((row[1], int(row[3])) for row in partition_rows))
        assert offsets == tuple(range(len(offsets))) and values == tuple(sorted(values))


def test_totally_ordered_feed_always_exposes_contiguous_prefix(
    spark, ordered, tmp_path, monkeypatch
):
    feed = FolderFeed(str(tmp_path), partitions=8)
    original_rename = storage.rename
    snapshots = []

    def rename_and_snapshot(*args):
        original_rename(*args)
        snapshots.append(
            [int(row[-1]) for row in sorted(collect_tuples(feed.read(spark)))]
        )

    monkeypatch.setattr(storage, "rename", rename_and_snapshot)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        feed.append(ordered, Order.TOTAL)
    assert len(snapshots) > 1 and len(snapshots[-1]) == 90
    assert all(values == list(range(len(values))) for values in snapshots)


def test_unkeyed_kafka_rows_are_utf8(spark):
    assert as_multiset(to_kafka_rows(lines(spark, "é", None))) == as_multiset(
        [(None, "é".encode()), (None, None)]
    )
