"""Tests for reading ratings and the catalog from text files on disk."""

import gzip
import os
import re

import pytest
from reelpulse.jobs.publishing import publish_files
from reelpulse.operators.records import decode_records
from reelpulse.sources.catalog_file import read_catalog
from reelpulse.sources.feeds import FolderFeed
from reelpulse.sources.tables import read_table, table_path
from reelpulse.streaming.ingest import watch_folder
from reelpulse.streaming.runner import StreamRunner, await_termination
from tests.builders import as_multiset, collect_tuples
from tests.comparison import data_folder

BOM = "\N{BYTE ORDER MARK}"


@pytest.fixture
def folder(tmp_path):
    """Create a directory of synthetic rating files covering header edge cases."""
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "b 100%+.csv").write_text(
        f"{BOM}date,movie\r\n2024-01-01,2,u1,4\r\n\r\n  \r\n"
    )
    (input_dir / "a.csv").write_text(
        "\n2024-01-01,1,u1,5\ndate,movie\n2024-01-01,1,u1,5"
    )
    (input_dir / "c.csv.gz").write_bytes(
        gzip.compress(b"2024-01-09,9,u9,1\n2024-01-02,3\n")
    )
    (input_dir / "header.csv").write_text("date,movie,user,rating\n")
    (input_dir / "nothing.csv").write_text("")
    return input_dir


def test_publish_skips_first_line_of_each_file_and_preserves_order(
    spark, folder, tmp_path
):
    feed = FolderFeed(str(tmp_path / "feed"))
    publish_files(spark, str(folder), feed)
    records_df = decode_records(feed.read(spark)).orderBy("record_offset")
    assert collect_tuples(
        records_df.select("partition_no", "record_offset", "key", "value")
    ) == [
        (0, 0, "2024-01-01", "2024-01-01,1,u1,5"),
        (0, 1, "date", "date,movie"),
        (0, 2, "2024-01-01", "2024-01-01,1,u1,5"),
        (0, 3, "2024-01-01", "2024-01-01,2,u1,4"),
        (0, 4, "", ""),
        (0, 5, "  ", "  "),
        (0, 6, "2024-01-02", "2024-01-02,3"),
    ]


def test_new_hidden_file_in_watched_folder_is_logged(spark, folder, tmp_path, caplog):
    def add_hidden_file():
        (folder / "_late.csv").write_text("header\n2024-02-01,5,u5,5\n")

    runner = StreamRunner(str(tmp_path / "checkpoints"), True, add_hidden_file)
    await_termination(watch_folder(spark, runner, str(folder), str(tmp_path / "table")))
    assert "until renamed: _late.csv" in caplog.text


@pytest.mark.parametrize(
    ("full_titles", "titles"),
    [
        (False, ["Alpha", "Beta, Part Two", "Gamma", 'A "B"', None]),
        (True, ["Alpha", '"Beta, Part Two"', "Gamma, The Return", '"A \\"B\\""', None]),
    ],
)
def test_read_catalog_parses_csv(spark, tmp_path, full_titles, titles):
    catalog_path = tmp_path / "catalog.csv"
    catalog_path.write_text(
        f'{BOM}1,2003,Alpha\n2,2004,"Beta, Part Two"\n\n3,1999,Gamma, The Return\n'
        '4,NULL,"A \\"B\\""\n  \nx,2001,\n'
    )
    expected = zip([1, 2, 3, 4, None], [2003, 2004, 1999, None, 2001], titles)
    assert as_multiset(
        read_catalog(spark, str(catalog_path), full_titles=full_titles)
    ) == as_multiset(expected)


def test_text_and_table_catalogs_return_same_rows(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    text_dir = str(tmp_path / "catalog")
    read_table(spark, data_dir, "movie_lines").select("line_text").write.text(text_dir)
    table_catalog_df = read_catalog(spark, table_path(data_dir, "movie_lines"))
    assert as_multiset(read_catalog(spark, text_dir)) == as_multiset(table_catalog_df)
