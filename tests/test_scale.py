"""Tests for behaviour that matters on a cluster: physical plans, scratch storage and settings."""

import re

import pytest

from reelpulse import storage
from reelpulse.cli import get_all_plans
from reelpulse.scratch import scratch_folder, scratch_scope, shared_root
from reelpulse.session import session_settings
from tests.builders import physical_plan

PLANS = get_all_plans()


def test_summary_prunes_columns_pushes_down_filters_and_aggregates_before_join(
    spark, odd_dir
):
    plan = physical_plan(PLANS["archive_summary"](spark, odd_dir))
    assert "ReadSchema: struct<event_time:timestamp,movie_id:bigint,rating:int>" in plan
    assert "PushedFilters: [IsNotNull(event_time), IsNotNull(movie_id)]" in plan
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate")


def test_top_movies_applies_group_limit_before_shuffle(spark, odd_dir):
    plan = physical_plan(PLANS["top_movies_per_window"](spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dir = scratch_folder(spark)
    assert scoped_dir.startswith(shared_root(spark))
    assert [storage.exists(spark, path) for path in (unscoped_dir, scoped_dir)] == [
        True,
        False,
    ]


def test_preferred_settings_do_not_override_user_config_and_are_reverted(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(user_set_key)
    with session_settings(
        spark, required={}, preferred={user_set_key: "77", unset_key: "5"}
    ):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert spark.conf.get(unset_key, None) is None
