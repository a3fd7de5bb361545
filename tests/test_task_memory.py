"""Scan tasks pass rows downstream without buffering, so memory does not grow with file size."""

import pytest

from reelpulse.cli import get_all_plans
from tests.work import make_synthetic_catalog, make_synthetic_ratings, stages_run

_USERS, _EACH, _MOVIES = 20_000, 5, 300


@pytest.fixture(scope="module")
def one_file_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("one-file")
    make_synthetic_ratings(spark, _USERS, _EACH, _MOVIES).write.parquet(
        f"{data_dir}/ratings.parquet"
    )
    make_synthetic_catalog(spark, _MOVIES).write.parquet(f"{data_dir}/movies.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "user_rating_profile",
        "user_burst_alerts",
        "alert_backfill",
        "user_rating_sessions",
    ],
)
def test_scan_tasks_do_not_sort_or_aggregate_entire_file(spark, one_file_dir, name):
    with stages_run(spark) as stages:
        get_all_plans()[name](spark, one_file_dir).write.format("noop").mode(
            "append"
        ).save()
    scan_stages = [stage for stage in stages if stage.input_rows == _USERS * _EACH]
    assert {stage.memory_per_task for stage in scan_stages} == {0}
