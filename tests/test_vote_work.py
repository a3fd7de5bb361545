"""Votes are aggregated within each user's partition, unless the user has too many for one task."""

from reelpulse.models import neighbours
from reelpulse.models.neighbours import AudienceRecommender
from tests.builders import as_multiset
from tests.work import make_synthetic_catalog, make_synthetic_ratings, stages_run


def test_individual_votes_are_not_shuffled(spark):
    ratings_df = make_synthetic_ratings(spark, users=1500, each=20, movies=500)
    recommender = AudienceRecommender(ratings_df, make_synthetic_catalog(spark, 480))
    with stages_run(spark) as stages:
        assert len(as_multiset(recommender.by_neighbours())) == 1500 * 10
    assert max(stage.shuffled_rows for stage in stages) <= 1500 * 20


def test_batching_and_skew_handling_preserve_recommendations(spark, monkeypatch):
    ratings_df = make_synthetic_ratings(spark, users=50, each=8, movies=30)
    recommender = AudienceRecommender(ratings_df, make_synthetic_catalog(spark, 28))
    single_batch_result = as_multiset(recommender.by_neighbours())
    # At this limit, users with eight distinct movies are skewed keys; the rest run in two batches.
    monkeypatch.setattr(neighbours, "_VOTES_PER_TASK", 160)
    assert as_multiset(recommender.by_neighbours()) == single_batch_result
