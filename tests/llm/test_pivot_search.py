"""Tests for pivot-based top-k search against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelpulse.llm import pivot_search
from reelpulse.llm.pivot_search import (
    PivotTable,
    pivot_distances,
    quantize_embedding,
    top_k_search,
)


def brute_force(rows, queries, k=5):
    for query_id, query in queries:
        dot_products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        scores = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for score, vec_id in dot_products
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def search(spark, rows, queries, **options):
    input_dfs = (
        spark.createDataFrame(data, "vec_id long, vector array<long>")
        for data in (rows, queries)
    )
    conflicting_columns = dict.fromkeys(
        ("score", "rank", "query_id", "distances"), F.lit("x")
    )
    result_df = top_k_search(
        *(df.withColumns(conflicting_columns) for df in input_dfs), **options
    )
    return sorted(map(tuple, result_df.collect()))


def test_handles_ties_and_duplicate_vectors_across_blocks(spark):
    vectors = np.random.default_rng(0).integers(-4, 5, (600, 6))
    vectors[::3] = vectors[0]
    vectors[1::50] *= 9
    rows = list(enumerate(vectors.tolist()))
    assert search(spark, rows, rows[::4], block_values=800) == list(
        brute_force(rows, rows[::4])
    )


def test_bounds_prune_most_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.choice([-100, 100], (40, 32))
    vectors = np.repeat(centroids, 50, axis=0) + rng.integers(-5, 6, (2000, 32))
    distances = pivot_distances(centroids[:16], vectors)
    table = PivotTable(np.arange(2000), vectors, distances)
    for query_id in range(0, 2000, 100):
        _, scores = table.search(query_id, vectors[query_id], distances[query_id], 5)
        assert (
            scores.tolist()
            == sorted(np.delete(vectors @ vectors[query_id], query_id))[:-6:-1]
        )
    assert table.scored < 0.1 * 20 * 2000


@pytest.mark.parametrize("bits", [10, 11, 12, 13, 24, 25, 26, 27, 29, 30, 31, 32])
def test_scores_are_exact_near_dtype_precision_limits(bits):
    vectors = 2**bits - np.random.default_rng(bits).integers(0, 9, (700, 3))
    rows = list(enumerate(vectors.tolist()))
    distances = pivot_distances(np.zeros((1, 3)), vectors)
    ids, scores = PivotTable(np.arange(700), vectors, distances).search(
        0, vectors[0], distances[0], 40
    )
    expected = [row[2:] for row in brute_force(rows, rows[:1], 40)]
    assert list(zip(ids.tolist(), scores.tolist())) == expected


def test_queries_prune_cells_of_other_clusters(spark, without_broadcasts, monkeypatch):
    rng = np.random.default_rng(2)
    centroids = rng.choice([-100, 100], (20, 32))
    vectors = np.repeat(centroids, 60, axis=0) + rng.integers(-5, 6, (1200, 32))
    rows = list(enumerate(vectors.tolist()))
    plan_visits = pivot_search.further_visits
    captured_plans = []

    def spy_further_visits(*args):
        captured_plans.append(plan_visits(*args))
        return captured_plans[0]

    monkeypatch.setattr(pivot_search, "further_visits", spy_further_visits)
    queries = rows[::10]
    assert search(spark, rows, queries, block_values=32 * 20) == list(
        brute_force(rows, queries)
    )
    assert captured_plans[0].count() < 0.1 * len(queries) * len(centroids)


def test_finds_large_norm_vectors_in_distant_cells(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (500, 3)) * rng.choice([1, 10, 1000], (500, 1))
    rows = list(enumerate(vectors.tolist()))
    queries = [*rows[::5], (-1, [0, 0, 0]), (-2, [10**9, -1, 0])]
    assert search(spark, rows, queries, block_values=90) == sorted(
        brute_force(rows, queries)
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [3]),
        (2, []),
        (3, [2**62, 2**62, 7]),
        (4, [-(2**62), 5]),
    ]
    rows = [
        *valid_rows,
        (0, [1, 2]),
        (1, [4]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    assert search(spark, rows, rows) == list(brute_force(valid_rows, valid_rows))


@pytest.mark.parametrize(
    "rows, queries", [([], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])]
)
def test_no_candidates(spark, rows, queries):
    assert search(spark, rows, queries) == []


def test_quantization_rounds_down_and_returns_null_for_non_finite_input(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        (None,),
        ([3e38],),
    ]
    quantized_df = spark.createDataFrame(rows, "embedding array<float>").select(
        quantize_embedding("embedding")
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [128, -1, 0],
        None,
        None,
        None,
        None,
        [2**62],
    ]
