"""Tests for item-based collaborative filtering and its popularity fallback on hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from reelpulse.models.neighbours import AudienceRecommender
from reelpulse.schemas import CATALOG
from tests.builders import ratings, table, collect_tuples


def test_sums_neighbour_scores_and_falls_back_to_popular_movies(spark):
    users_by_movie = {1: "abcx", 2: "abcx", 3: "abc", 4: "defgh", 404: "abc"}
    rows = [
        (None, movie, user, None)
        for movie, users in users_by_movie.items()
        for user in users
    ]
    rows += [
        *rows[:3],
        (None, 3, "", 5),
        (None, 3, None, 5),
        (None, None, "nothing rated", 5),
    ]
    catalog_df = table(
        spark, CATALOG, [(movie, None, "T") for movie in (1, 2, 3, 3, 4, 5, None)]
    )
    recs_by_user = {}
    recs_df = AudienceRecommender(ratings(spark, rows), catalog_df, 3).by_neighbours()
    for user, _, movie, _, score in sorted(collect_tuples(recs_df)):
        recs_by_user.setdefault(user, []).append((movie, score))
    assert recs_by_user.keys() == set("abcdefghx")
    # Movies 1 and 2 each share 3 of their 4 users with movie 3; shrinkage adds 10 to the denominator.
    assert recs_by_user["x"] == [(3, pytest.approx(2 * 3 / 14)), (4, 0), (5, 0)]
    assert recs_by_user["a"] == [(4, 0), (5, 0)]
    assert recs_by_user["d"] == [(1, 0), (2, 0), (3, 0)]


def test_recommends_least_popular_movies_when_user_rated_all_others(spark):
    catalog_df = spark.range(9000).select(
        F.col("id").alias("movie_id"), F.lit("T").alias("title")
    )
    ratings_df = catalog_df.where(~F.col("movie_id").isin(7, 8999)).withColumn(
        "user_id", F.lit("busy")
    )
    recs_df = AudienceRecommender(ratings_df, catalog_df).by_chart()
    assert sorted(collect_tuples(recs_df.select("position", "movie_id"))) == [
        (1, 7),
        (2, 8999),
    ]
