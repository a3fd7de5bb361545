"""Tests comparing non-trivial operators with brute-force reference results."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from reelpulse import storage
from reelpulse.operators.campaigns import find_attacker_groups
from reelpulse.operators.components import component_labels
from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.ranking import with_row_index
from reelpulse.operators.similarity import similar_movies
from reelpulse.operators.sliding import sliding_stats
from reelpulse.scratch import write_scratch_table
from reelpulse.session import session_settings
from tests.builders import (
    as_multiset,
    physical_plan,
    ratings,
    table,
    collect_tuples,
    utc,
)
from tests.work import stages_run


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half the rows have key 0 and a quarter have a null key."""
    bucket = F.col("id") % 4
    key = F.when(bucket < 2, 0).when(bucket == 2, F.col("id"))
    return spark.range(8000, numPartitions=40).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, lopsided, without_broadcasts, how):
    lookup_df = spark.range(0, 8000, 3).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert as_multiset(lookup_join(lopsided, lookup_df, ["key"], how)) == as_multiset(
        lopsided.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_and_null_keys(
    spark, lopsided, without_broadcasts
):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    with session_settings(spark, settings):
        joined_df = lookup_join(
            lopsided, spark.range(8000).toDF("key"), ["key"], "left"
        )
        rows_per_partition = as_multiset(joined_df.select(F.spark_partition_id()))
    assert max(rows_per_partition.values()) < 8000 * 0.15


def test_precomputed_key_counts_distribute_hot_keys_without_rescan(
    spark, lopsided, without_broadcasts
):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    key_counts = write_scratch_table(lopsided.groupBy("key").count())
    lookup_table = write_scratch_table(spark.range(10).toDF("key"))
    with session_settings(spark, settings):
        with stages_run(spark) as stages:
            joined_df = lookup_join(
                lopsided, lookup_table, ["key"], "left", key_counts.rows
            )
        rows_per_partition = as_multiset(joined_df.select(F.spark_partition_id()))
    assert sum(stage.input_rows for stage in stages) < 8000
    assert max(rows_per_partition.values()) < 8000 * 0.15
    assert as_multiset(joined_df) == as_multiset(lopsided)


@pytest.mark.parametrize(("rows", "width"), [(10_000_000, 0), (20, 1_000_000)])
def test_large_highly_compressed_table_is_not_broadcast(spark, lopsided, rows, width):
    key = F.floor(F.col("id") / 365).alias("key")
    day = (F.col("id") % 365).alias("day")
    lookup_table = write_scratch_table(
        spark.range(rows).select(
            key, day, F.array(F.repeat(F.lit("x"), width)).alias("text")
        )
    )
    assert storage.size_in_bytes(spark, lookup_table.path) < 10 * 2**20
    assert "_salt" in physical_plan(
        lookup_join(lopsided.withColumn("day", F.lit(1)), lookup_table, ["key", "day"])
    )


def test_lookup_broadcasts_only_within_threshold(spark, lopsided):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        small_join_df, large_join_df = (
            lookup_join(lopsided, spark.range(n).toDF("key"), ["key"])
            for n in (10, 50_000)
        )
        assert "_salt" not in physical_plan(small_join_df)
        assert "_salt" in physical_plan(large_join_df)


def test_row_index_is_contiguous_across_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        indexed_df = with_row_index(
            spark.range(1000, numPartitions=7), "place", [F.desc("id")]
        )
    assert dict(collect_tuples(indexed_df)) == {
        value: 999 - value for value in range(1000)
    }


@pytest.mark.parametrize("window_days", [1, 2, 30])
def test_sliding_stats_match_brute_force(spark, window_days):
    rng = random.Random(window_days)
    epoch = utc("1970-01-01")
    event_times = [epoch + timedelta(hours=rng.randrange(-900, 900)) for _ in range(60)]
    rows = [
        (
            event_time,
            rng.choice([1, 1, 2, None]),
            "u",
            rng.choice([1, 5, -6, None, None]),
        )
        for event_time in [*event_times, utc("2200-01-01"), None]
    ]
    ratings_by_window = defaultdict(list)
    for event_time, movie, _, rating in rows * 2:
        for day_offset in range(window_days if event_time and movie else 0):
            ratings_by_window[
                event_time.replace(hour=0) - timedelta(days=day_offset), movie
            ].append(rating)
    expected = []
    for (start, movie), values in ratings_by_window.items():
        non_null_values = [value for value in values if value is not None]
        mean = sum(non_null_values) / len(non_null_values) if non_null_values else None
        expected.append(
            (start, start + timedelta(days=window_days), movie, len(values), mean)
        )
    ratings_df = ratings(
        spark,
        [
            (event_time and event_time.isoformat(), *rest)
            for event_time, *rest in rows * 2
        ],
    )
    assert as_multiset(sliding_stats(ratings_df, window_days)) == as_multiset(expected)


def test_connected_components_of_long_chain_star_and_loops(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = [*pairwise(chain), *star, *star, (-1, -2), (-2, -1), (-1, -1), (5000, 5000)]
    components = defaultdict(set)
    for node, label in collect_tuples(
        component_labels(table(spark, "left long, right long", edges))
    ):
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        {-1, -2},
        set(chain),
        set(range(1000, 1200)),
    ]


def test_attackers_are_grouped_transitively_by_shared_attacks(spark):
    attackers_by_movie = {1: "ab", 2: "bc", 3: "cd", 4: "xy"}
    attack_rows = [
        ("2024-01-01", movie, user, 1)
        for movie, users in attackers_by_movie.items()
        for user in users
    ]
    ignored_rows = [
        ("2024-01-01", 4, "a", 3),
        ("2024-01-01", 4, "", 1),
        ("2024-01-02", 4, "a", 1),
    ]
    assert as_multiset(
        find_attacker_groups(
            ratings(spark, attack_rows + attack_rows[:1] + ignored_rows), min_count=2
        )
    ) == as_multiset(
        [
            ("a", "a", 4, 1),
            ("b", "a", 4, 2),
            ("c", "a", 4, 2),
            ("d", "a", 4, 1),
            ("x", "x", 2, 1),
            ("y", "x", 2, 1),
        ]
    )


@pytest.mark.parametrize("bots", [0, 2, 4, 9, 50, 80])
def test_similar_movies_are_exact_with_skewed_users_and_movies(spark, bots):
    rng, movies = random.Random(bots), range(-5, 55)
    interactions = [
        (f"u{user}", movie)
        for user in range(300)
        for movie in rng.sample(movies, user % 7)
    ]
    interactions += [
        (f"u{user}", movie)
        for user in range(300)
        for movie in (0, 1)
        if rng.random() < 0.8
    ]
    interactions += [
        (f"bot{bot}", movie) for bot in range(bots) for movie in rng.sample(movies, 45)
    ]
    users_by_movie = defaultdict(set)
    for user, movie in interactions:
        users_by_movie[movie].add(user)
    expected = []
    for movie, users in users_by_movie.items():
        neighbours = sorted(
            (
                -len(users & other_users) / len(users | other_users),
                other_movie,
                len(users & other_users),
            )
            for other_movie, other_users in users_by_movie.items()
            if other_movie != movie and len(users & other_users) >= 3
        )
        for rank, (neg_jaccard, other_movie, shared_count) in enumerate(
            neighbours[:4], 1
        ):
            expected.append((movie, rank, other_movie, shared_count, -neg_jaccard))

    edge_cases = [("", 2), ("", 3), (None, 2), ("u1", None), *interactions[:50]]
    ratings_df = ratings(
        spark, [(None, movie, user, None) for user, movie in interactions + edge_cases]
    )
    assert as_multiset(
        similar_movies(
            ratings_df, limit=4, piece_movies=30, pairs_per_task=500 + 40 * bots
        )
    ) == as_multiset(expected)
