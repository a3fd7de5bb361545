"""Tests that popularity-based recommendations process only the top-ranked movies."""

from reelpulse.models.neighbours import AudienceRecommender
from tests.builders import collect_tuples
from tests.work import make_synthetic_catalog, make_synthetic_ratings, stages_run


def test_popularity_recommendations_do_not_shuffle_full_catalog(
    spark, without_broadcasts
):
    ratings_df = make_synthetic_ratings(spark, users=100, each=20, movies=5000)
    recommender = AudienceRecommender(ratings_df, make_synthetic_catalog(spark, 5000))
    with stages_run(spark) as stages:
        assert len(collect_tuples(recommender.by_chart())) == 100 * 10
    assert max(stage.shuffled_rows for stage in stages) <= 100 * 20
