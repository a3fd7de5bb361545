"""Tests for the outputs that plans write to their work directory and for idempotent reruns."""

import csv

import pytest

from reelpulse import schemas
from reelpulse.jobs.upkeep import purge_users
from reelpulse.operators.summary import window_totals
from reelpulse.plans import alerts, catalog, feeds
from reelpulse.plans.workspace import Workspace
from reelpulse.sources.tables import read_table
from reelpulse.streaming import ingest
from tests.builders import as_multiset, ratings, table, collect_tuples


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path)


def test_catalog_merge_is_idempotent(spark, odd_dir, work_dir):
    first_df, second_df = (
        catalog.movie_catalog_merge(spark, odd_dir, work_dir) for _ in range(2)
    )
    table = Workspace(spark, work_dir).keyed_table(
        "catalog", schemas.CATALOG, ["movie_id"]
    )
    assert (
        as_multiset(table.read())
        == as_multiset(first_df.drop("action"))
        == as_multiset(second_df.drop("action"))
    )
    assert set(as_multiset(second_df.select("action"))) == {("absent",), ("unchanged",)}


def test_every_rating_record_is_valid_or_quarantined(spark, odd_dir, work_dir):
    quarantined_df = feeds.rating_records_quarantine(spark, odd_dir, work_dir)
    valid_df = (
        Workspace(spark, work_dir)
        .append_table("sound_ratings", ingest.VALID_RATINGS)
        .read()
    )
    input_df = read_table(spark, odd_dir, "rating_records")
    quarantined_positions, valid_positions, input_positions = (
        as_multiset(df.select(*schemas.RECORD_POSITION))
        for df in (quarantined_df, valid_df, input_df)
    )
    assert len(as_multiset(quarantined_df.select("reason"))) == 6
    assert quarantined_positions + valid_positions == input_positions


def test_every_alert_record_is_parsed_or_quarantined(spark, odd_dir, work_dir):
    parsed_df = feeds.alert_feed_parse(spark, odd_dir, work_dir)
    invalid_count = spark.read.parquet(f"{work_dir}/invalid_alerts").count()
    parsed_count = sum(row.copies for row in parsed_df.collect())
    assert (parsed_count, parsed_count + invalid_count) == (
        6,
        read_table(spark, odd_dir, "alert_records").count(),
    )


def test_exported_alerts_are_csv_with_five_fields(spark, odd_dir, tmp_path):
    exported_df = alerts.alert_lines_quoted(spark, odd_dir, str(tmp_path))
    records = []
    for part_path in (tmp_path / "alert_csv").glob("part-*"):
        with part_path.open(newline="") as csv_file:
            records += csv.reader(csv_file)
    assert len(records) == exported_df.count()
    assert {len(record) for record in records} == {5}
    assert 'Two\nlines, "quoted"' in {record[2] for record in records}


def test_purge_users_updates_summary_and_is_idempotent(spark, tmp_path):
    rows = [
        ("1970-01-01", 1, "bad", 1),
        ("1970-01-01", 1, "good", 5),
        ("1970-01-01", 2, "bad", 1),
    ]
    rows += [(None, None, "bad", None), ("1970-01-01", 3, None, 4)]
    workspace = Workspace(spark, str(tmp_path))
    archive = workspace.append_table("archive", schemas.RATINGS)
    serving = workspace.keyed_table("serving", schemas.WINDOW_TOTALS)
    archive.append(ratings(spark, rows))
    serving.upsert(window_totals(archive.read()))
    banned_df = table(spark, "user_id string", [("bad",), (None,)])
    assert sorted(collect_tuples(purge_users(archive, serving, banned_df))) == [
        (0, 1, 1, 5, 1, 1, "corrected"),
        (0, 2, 0, None, 0, 1, "deleted"),
        (0, 3, 1, 4, 1, 0, "kept"),
    ]
    assert archive.read().count() == 2 and as_multiset(serving.read()) == as_multiset(
        window_totals(archive.read())
    )
    revisions = archive.revision, serving.revision
    assert as_multiset(purge_users(archive, serving, banned_df).select("action")) == {
        ("kept",): 2
    }
    assert (archive.revision, serving.revision) == revisions
