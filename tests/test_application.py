"""End-to-end tests for the application: configuration, both sinks, failures and restarts."""

import threading
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from reelpulse import AlertRule, schemas
from reelpulse.operators.records import decode_records
from reelpulse.sinks.parquet import AppendTable, KeyedTable
from reelpulse.sources.feeds import FolderFeed
from reelpulse.streaming import runner
from reelpulse.streaming.application import Application
from reelpulse.streaming.runner import StreamRunner, supervise
from tests.builders import lines, collect_tuples

W1, W3 = 1_702_944_000, 1_708_128_000
JANUARY = ("2024-01-01,1,u1,5", "2024-01-01,1,u2,4", "2024-01-05,1,u3,1")
MARCH = ("2024-01-05,1,u4,5", "2024-03-01,1,u1,3")
FIRST_ALERT = "2024-01-01 00:00:00,2024-01-02 00:00:00,Alpha,2,4.5"
SECOND_ALERT = "2024-01-05 00:00:00,2024-01-06 00:00:00,Alpha,2,3.0"


def make_serving_table(spark, path):
    return KeyedTable(spark, str(path), schemas.SUMMARY, schemas.SUMMARY_KEY)


@pytest.fixture
def app(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text("1,2003,Alpha\n")
    application = Application(
        catalog_path=str(tmp_path / "catalog.csv"),
        rating_feed=FolderFeed(str(tmp_path / "ratings")),
        alert_feed=FolderFeed(str(tmp_path / "alerts")).create(spark),
        serving_table=make_serving_table(spark, tmp_path / "table"),
        runner=StreamRunner(str(tmp_path / "checkpoints"), until_caught_up=True),
        start_at="earliest",
    )
    application.rating_feed.append(lines(spark, *JANUARY))
    return application


class CrashesAfterWriting:
    """Wraps a table or feed to simulate a crash between a write and its checkpoint commit."""

    def __init__(self, output):
        self._output = output

    def __getattr__(self, method):
        def write(*args):
            getattr(self._output, method)(*args)
            raise RuntimeError("simulated crash")

        return write


def read_totals(app):
    return dict(
        collect_tuples(app.serving_table.read().select("window_start", "rating_sum"))
    )


def read_alert_lines(spark, app):
    return sorted(
        row.value for row in decode_records(app.alert_feed.read(spark)).collect()
    )


@pytest.mark.parametrize(
    ("mode", "expected"), [("early", {W1: 15, W3: 4}), ("final", {W1: 15})]
)
def test_batch_replay_after_crash_is_idempotent(spark, app, mode, expected):
    app = replace(app, mode=mode)
    app.rating_feed.append(lines(spark, *MARCH))
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        replace(app, serving_table=CrashesAfterWriting(app.serving_table)).run(spark)
    assert not spark.streams.active
    app.rating_feed.append(lines(spark, "2024-03-02,1,u2,1"))
    app.run(spark)
    assert read_totals(app) == expected


@pytest.mark.parametrize("window_days", [1, 2])
def test_alerts_are_delivered_at_least_once_after_crash(spark, app, window_days):
    app = replace(app, alert_rule=AlertRule(window_days, min_count=2, min_mean=2))
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        replace(app, alert_feed=CrashesAfterWriting(app.alert_feed)).run(spark)
    alerts_before_crash = read_alert_lines(spark, app)
    app.run(spark)
    assert len(alerts_before_crash) == window_days
    assert read_alert_lines(spark, app) == sorted(2 * alerts_before_crash)


def test_multi_day_windows_survive_restart_and_evict_closed_days(spark, app):
    app = replace(app, alert_rule=AlertRule(window_days=5, min_count=4, min_mean=1))
    app.run(spark)
    # The first record is late for its own day, but the window starting 1 January is still open.
    app.rating_feed.append(lines(spark, "2024-01-01,1,u5,2", "2024-03-01,1,u1,3"))
    app.run(spark)
    assert read_alert_lines(spark, app) == [
        "2024-01-01 00:00:00,2024-01-06 00:00:00,Alpha,4,3.0"
    ]
    state_path = f"{app.runner.folder('rolled-up-alerts-5d')}/open-days"
    assert collect_tuples(AppendTable(spark, state_path, "day date").read()) == [
        (date(2024, 3, 1),)
    ]


def test_trigger_interval_is_20_seconds_for_summary_and_zero_for_alerts(
    spark, app, tmp_path
):
    empty_feed = FolderFeed(str(tmp_path / "silent")).create(spark)
    unbounded_runner = StreamRunner(app.runner.checkpoint_root)
    queries = replace(app, rating_feed=empty_feed, runner=unbounded_runner).start(spark)
    intervals = [
        query._jsq.streamingQuery().trigger().intervalMs() for query in queries
    ]
    for query in queries:
        query.stop()
    assert intervals == [20_000, 0]


def test_cluster_config_persists_state_in_rocksdb_across_runs(spark, app, monkeypatch):
    monkeypatch.setattr(runner, "is_local", lambda session: False)
    app.run(spark)
    app.rating_feed.append(lines(spark, *MARCH))
    queries = app.start(spark)
    supervise(queries, wait_for_all=True)
    assert "rocksdbGetCount" in queries[0].lastProgress.stateOperators[0].customMetrics
    assert (read_totals(app), read_alert_lines(spark, app)) == (
        {W1: 15, W3: 3},
        [FIRST_ALERT, SECOND_ALERT],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_totals_are_deferred_while_catalog_is_empty(spark, app, tmp_path):
    (tmp_path / "catalog.csv").write_text("")
    app.run(spark)
    assert read_totals(app) == {}
    (tmp_path / "catalog.csv").write_text("1,2003,Alpha\n")
    app.rating_feed.append(lines(spark, *MARCH))
    app.run(spark)
    assert read_totals(app) == {W1: 15, W3: 3}


def test_future_date_does_not_close_windows_when_invalid_records_are_filtered(
    spark, app
):
    app = replace(app, mode="final", sound_only=True)
    app.rating_feed.append(lines(spark, "9999-12-31,1,u1,5", "2024-01-05,1,u1,55"))
    app.run(spark)
    app.rating_feed.append(lines(spark, *MARCH))
    app.run(spark)
    assert (read_totals(app), read_alert_lines(spark, app)) == (
        {W1: 15},
        [FIRST_ALERT, SECOND_ALERT],
    )


def test_each_mode_has_its_own_checkpoint(spark, app, tmp_path):
    app.rating_feed.append(lines(spark, *MARCH))
    app.run(spark)
    final_app = replace(
        app, mode="C", serving_table=make_serving_table(spark, tmp_path / "other")
    )
    final_app.run(spark)
    assert (read_totals(final_app), read_alert_lines(spark, final_app)) == (
        {W1: 15},
        [FIRST_ALERT, SECOND_ALERT],
    )


def test_running_job_reloads_catalog_and_stops_when_either_query_stops(
    spark, app, tmp_path
):
    app = replace(
        app, runner=StreamRunner(app.runner.checkpoint_root), summary_every_seconds=0
    )
    summary_query, alert_query = app.start(spark)
    summary_query.processAllAvailable()
    alert_query.processAllAvailable()
    (tmp_path / "catalog.csv").write_text("1,2003,Alpha Restored\n")
    app.rating_feed.append(lines(spark, MARCH[0]))
    summary_query.processAllAvailable()
    threading.Timer(0.2, alert_query.stop).start()
    supervise([summary_query, alert_query], wait_for_all=False)
    assert not summary_query.isActive
    assert collect_tuples(app.serving_table.read()) == [
        (W1, 1, "Alpha Restored", 4, 15, 3)
    ]


@pytest.mark.parametrize(
    "setting",
    [
        {"mode": "B"},
        {"catalog_path": ""},
        {"alert_feed": None},
        {"serving_table": None},
        {"start_at": "now"},
        {"delay_days": -1},
    ],
    ids=lambda setting: next(iter(setting)),
)
def test_invalid_settings_are_rejected_on_construction(spark, tmp_path, setting):
    valid_settings = {
        "catalog_path": "catalog.csv",
        "rating_feed": FolderFeed("ratings"),
        "alert_feed": FolderFeed("alerts"),
        "serving_table": make_serving_table(spark, "table"),
        "runner": StreamRunner(str(tmp_path)),
    }
    Application(**valid_settings)
    with pytest.raises(ValueError):
        Application(**valid_settings | setting)
