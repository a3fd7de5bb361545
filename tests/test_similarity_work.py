"""Tests that movie similarity is computed in batches to limit shuffle size."""

import pytest

from reelpulse.operators.similarity import similar_movies
from tests.builders import as_multiset, ratings
from tests.work import make_synthetic_ratings, stages_run


def test_batching_limits_shuffle_size_without_changing_results(spark):
    ratings_df = make_synthetic_ratings(spark, users=200, each=100, movies=2000)
    with stages_run(spark) as stages:
        batched_result = as_multiset(similar_movies(ratings_df, pairs_per_task=4000))
    pair_count = 200 * 100**2
    assert max(stage.shuffled_bytes for stage in stages) < pair_count
    assert batched_result == as_multiset(similar_movies(ratings_df))


def test_interactions_are_not_rescanned_for_precomputed_counts(
    spark, without_broadcasts
):
    ratings_df = make_synthetic_ratings(spark, users=1000, each=10, movies=300)
    interaction_count = ratings_df.select("user_id", "movie_id").distinct().count()
    with stages_run(spark) as stages:
        similar_movies(ratings_df)
    # Interactions are scanned three times: to count by user, count by movie and collect into lists.
    assert [stage.input_rows for stage in stages].count(interaction_count) == 3


@pytest.mark.parametrize("piece_movies", [1, 2])
def test_missing_ids_and_duplicate_rows_are_ignored(
    spark, without_broadcasts, piece_movies
):
    interactions = [
        (movie, user) for movie in (1, 2, None) for user in ("a", "b", "b ", "", None)
    ]
    ratings_df = ratings(
        spark,
        [
            (None, movie, user, None)
            for movie, user in [*interactions, *interactions, (1, "c")]
        ],
    )
    assert as_multiset(
        similar_movies(ratings_df, piece_movies=piece_movies)
    ) == as_multiset([(1, 1, 2, 3, 0.75), (2, 1, 1, 3, 0.75)])


def test_ratings_without_user_ids_produce_no_neighbours(spark, without_broadcasts):
    assert not as_multiset(
        similar_movies(ratings(spark, [(None, 1, None, 5), (None, 2, "", 5)]))
    )


def test_packing_preserves_min_and_max_int64_movie_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    ratings_df = ratings(
        spark,
        [(None, movie, user, 1) for movie in (min_id, 0, max_id) for user in "abc"],
    )
    assert as_multiset(similar_movies(ratings_df, limit=1)) == as_multiset(
        [(min_id, 1, 0, 3, 1.0), (0, 1, min_id, 3, 1.0), (max_id, 1, min_id, 3, 1.0)]
    )
