"""Tests for the CLI, from ingesting rating files to printing the report."""

import pytest

from reelpulse.cli import get_all_plans, main, parse_feed, parse_start
from reelpulse.sources.feeds import FolderFeed, KafkaFeed
from tests.builders import collect_tuples, utc
from tests.comparison import data_folder


def test_pipeline_produces_report_and_alerts_from_files(spark, tmp_path, capsys):
    def run_cli(command):
        main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out.splitlines()

    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(
        "date,movie,user,rating\n2024-01-01,1,u1,5\n2024-01-01,1,u2,4\n2024-03-01,1,u1,3\n"
    )
    (tmp_path / "catalog.csv").write_text("1,2003,Alpha, Part Two\n")
    stream_options = "--checkpoints @checkpoints --start-at earliest --until-caught-up"

    run_cli("publish --files @files --rating-feed @ratings")
    run_cli(
        "run --catalog @catalog.csv --rating-feed @ratings --alert-feed @alerts --mode final "
        f"--serving-table @table --full-titles --quoted-alerts {stream_options}"
    )
    run_cli(f"read-alerts --alert-feed @alerts --output @lines {stream_options}")
    run_cli(
        "load --files @files --output @typed --checkpoints @checkpoints --until-caught-up"
    )

    assert spark.read.parquet(str(tmp_path / "typed")).count() == 3
    assert run_cli("compact @table") == []
    assert run_cli("report --serving-table @table") == [
        "2023-DECEMBER-19 - 2024-JANUARY-18 \t Alpha, Part Two(1) \t 2 \t 9 \t 2"
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "lines")).select("value")
    ) == [('2024-01-01 00:00:00,2024-01-02 00:00:00,"Alpha, Part Two",2,4.5',)]


def test_plan_command_writes_result(spark, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "plan",
            "watermark_delay_sweep",
            "--data",
            data_folder("sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 12


def test_plans_command_lists_every_plan_with_description(capsys):
    main(["plans"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_plans().keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--serving-table t --mode B", "unknown mode"),
        ("--serving-table t --window-days 0", "window_days"),
        (
            "--serving-table jdbc:derby:x --db-password-variable UNSET_VARIABLE",
            "is not set",
        ),
        ("", "--serving-table"),
    ],
)
def test_invalid_options_exit_with_error_message(spark, capsys, options, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(
            f"run --catalog c --rating-feed r --alert-feed a --checkpoints k {options}".split()
        )
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_parses_feed_uris_and_start_timestamp():
    kafka_feed = KafkaFeed(
        "one:9092,two:9092", "ratings", {"maxOffsetsPerTrigger": "500"}
    )
    assert (
        parse_feed("kafka://one:9092,two:9092/ratings?maxOffsetsPerTrigger=500")
        == kafka_feed
    )
    assert parse_feed("hdfs:///feeds/ratings") == FolderFeed("hdfs:///feeds/ratings")
    assert parse_start("2024-01-01T01:00+01:00") == utc("2024-01-01")
