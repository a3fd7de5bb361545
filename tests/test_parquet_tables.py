"""Parquet tables under repeated, failed and compacted batches."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelpulse.session import session_settings
from reelpulse.sinks import sequential_batch_name, parquet
from reelpulse.sinks.parquet import AppendTable, KeyedTable
from tests.builders import as_multiset, physical_plan, table, collect_tuples

SCHEMA = "id bigint, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: table(spark, SCHEMA, pairs)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])


def test_a_new_table_is_empty_and_stays_so_after_empty_batches(keyed, rows, tmp_path):
    keyed.upsert(rows(), "nothing")
    assert (keyed.read().columns, collect_tuples(keyed.read())) == (
        ["id", "amount"],
        [],
    )
    assert list(tmp_path.iterdir()) == []


def test_the_newest_row_wins_even_if_it_is_null(keyed, rows):
    keyed.upsert(rows((1, 10), (2, 20)))
    before = keyed.revision
    earlier_read = keyed.read()
    keyed.upsert(rows((2, None), (3, 30)))
    assert dict(collect_tuples(keyed.read())) == {1: 10, 2: None, 3: 30}
    assert dict(collect_tuples(earlier_read)) == {1: 10, 2: 20}
    actions = keyed.read_since(before).select("id", "action")
    assert dict(collect_tuples(actions)) == {1: "kept", 2: "replaced", 3: "inserted"}


def test_a_named_batch_counts_once_even_for_a_new_writer(spark, tmp_path, rows):
    for name in ("load_1/*", "1/*", "load_1/*", "1/*"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(rows((1, 1)), name)
    assert as_multiset(AppendTable(spark, str(tmp_path), SCHEMA).read()) == {(1, 1): 2}


def test_a_failed_write_leaves_nothing_and_can_be_repeated(spark, keyed, rows):
    amount = (
        F.when(F.col("id") == 7, F.raise_error("lost task"))
        .otherwise(1)
        .alias("amount")
    )
    with pytest.raises(Exception, match="lost task"):
        keyed.upsert(spark.range(8, numPartitions=4).select("id", amount), "batch")
    assert keyed.read().isEmpty()
    keyed.upsert(rows((7, 1)), "batch")
    assert collect_tuples(keyed.read()) == [(7, 1)]


def test_replacing_forgets_earlier_rows(keyed, rows):
    keyed.upsert(rows((1, 10)))
    keyed.replace(rows((2, 20)))
    assert collect_tuples(keyed.read()) == [(2, 20)]
    with pytest.raises(ValueError, match="older"):
        keyed.read_since(1)
    keyed.replace(rows())
    assert collect_tuples(keyed.read()) == []


def test_compaction_keeps_sums_and_batch_names(spark, tmp_path, rows):
    sums = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], [F.sum("amount").alias("amount")]
    )
    sums.upsert(rows((1, 1), (1, 2)), "a")
    sums.upsert(rows((1, 4), (2, None)), "b")
    sums.compact()
    sums.upsert(rows((1, 4)), "b")
    sums.upsert(rows((1, 8)), "c")
    assert dict(collect_tuples(sums.read())) == {1: 15, 2: None}
    assert len(sums.superseded_folders()) == 2


def test_only_own_batches_are_discarded_and_the_last_stays_known(spark, tmp_path, rows):
    AppendTable(spark, str(tmp_path), SCHEMA).append(rows((1, 1)), "earlier run")
    log = AppendTable(spark, str(tmp_path), SCHEMA)
    log.append(rows((2, 2)), "first")
    log.append(rows((3, 3)), "last")
    log.replace(log.read())
    last, first, earlier_run = map(Path, log.superseded_folders())
    log.discard_superseded()
    assert [folder.exists() for folder in (earlier_run, first, last)] == [
        True,
        False,
        False,
    ]
    log.append(rows((3, 3)), "last")
    assert sorted(collect_tuples(log.read())) == [(1, 1), (2, 2), (3, 3)]


def test_a_writer_keeps_folders_and_markers_bounded_and_knows_old_batches(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(parquet, "_MAX_LIVE_BATCHES", 4)

    def writer():
        return KeyedTable(
            spark, str(tmp_path), SCHEMA, ["id"], [F.sum("amount").alias("amount")]
        )

    sums = writer()
    sums.replace(spark.range(5000).withColumn("amount", F.lit(0)))
    (base,) = tmp_path.glob("attempt=*")
    for number in range(24):
        sums = writer() if number == 12 else sums
        sums.upsert(rows((number % 2, 1)), sequential_batch_name("stream", number))
        most = 7 if number < 12 else 14
        assert all(
            len(list(tmp_path.glob(names))) <= most
            for names in ("attempt=*", "_commits/0*")
        )
    for number in (0, 13, 23):
        writer().upsert(rows((0, 1)), sequential_batch_name("stream", number))
    assert dict(collect_tuples(sums.read().where("amount > 0"))) == {0: 12, 1: 12}
    assert sums.read().count() == 5000 and str(base) not in sums.superseded_folders()


def test_small_appends_are_merged_and_large_ones_stay(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(parquet, "_MAX_LIVE_BATCHES", 3)
    log = AppendTable(spark, str(tmp_path), SCHEMA, settled_bytes=20_000)
    log.append(spark.range(-10_000, 0).withColumn("amount", F.xxhash64("id")))
    (large,) = tmp_path.glob("attempt=*")
    for number in range(15):
        earlier_read = log.read()
        log.append(
            rows((number, 1), (number, 1)), sequential_batch_name("stream", number)
        )
    assert all(
        len(list(tmp_path.glob(names))) <= 8 for names in ("attempt=*", "_commits/0*")
    )
    assert large.exists() and str(large) not in log.superseded_folders()
    assert earlier_read.count() == 10_028

    restarted = AppendTable(spark, str(tmp_path), SCHEMA)
    for number in (0, 7, 14):
        restarted.append(rows((number, 1)), sequential_batch_name("stream", number))
    assert as_multiset(restarted.read().where("id >= 0")) == {
        (number, 1): 2 for number in range(15)
    }


def test_replacing_keeps_only_the_previous_rows_for_their_readers(
    keyed, rows, tmp_path
):
    for number in range(4):
        earlier_read = keyed.read()
        keyed.replace(rows((1, number)), sequential_batch_name("stream", number))
    assert (
        collect_tuples(earlier_read) == [(1, 2)]
        and len(list(tmp_path.glob("attempt=*"))) == 2
    )


def test_a_report_scans_only_the_newest_windows(spark, tmp_path):
    schema = "window_start bigint, id bigint, amount bigint"
    serving = KeyedTable(spark, str(tmp_path), schema, ["window_start", "id"])
    assert serving.read_newest(2).isEmpty()
    for batch in ([(-9, 1, 1), (9, 1, 1), (10, 1, 1)], [(10, 1, 2)]):
        serving.upsert(table(spark, schema, batch))
    newest = serving.read_newest(2)
    assert sorted(collect_tuples(newest)) == [(9, 1, 1), (10, 1, 2)]
    assert re.search(
        r"PartitionFilters: [^]]*window_start#\d+L >= 9", physical_plan(newest)
    )


def test_files_follow_the_sizes_of_windows_and_not_the_number_of_tasks(spark, tmp_path):
    rows = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 1000 < 2, id % 1000, 2) AS window_start", "xxhash64(id) AS movie_id"
    )
    stored = KeyedTable(
        spark, str(tmp_path), "window_start long, movie_id long", rows.columns
    )
    small_tasks = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with session_settings(spark, small_tasks):
        stored.upsert(rows)
    files = [
        len(list(tmp_path.glob(f"**/window_start={n}/*.parquet"))) for n in range(3)
    ]
    assert files[:2] == [1, 1] and files[2] > 1
    assert stored.read().count() == 60_000
