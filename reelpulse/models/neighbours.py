"""Item-based collaborative filtering on users' viewing histories.

The factor model learns only from rating values. When preferences also drive what people watch,
co-occurrence is a stronger signal: each movie a user rated votes for its nearest neighbours,
weighted by the fraction of its audience that also rated them (Deshpande and Karypis, 2004). The
cost is O(ratings * neighbours), never O(users * movies).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.catalog import get_movie_titles
from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.ranking import with_row_index, top_rows_per_group
from reelpulse.operators.records import filter_known_user_and_movie
from reelpulse.operators.similarity import similar_movies
from reelpulse.operators.sizing import (
    run_in_batches,
    group_by_high_cardinality,
    task_count,
)
from reelpulse.scratch import ScratchTable, materialize, write_scratch_table

_VIEW_KEYS = ["user_id", "movie_id"]
# Votes are scaled to integers so that sums and ties do not depend on summation order.
_VOTE_SCALE = 10**9
# Added to every audience size to down-weight votes from movies with few raters.
_DAMPING = 10
_RANKS_PER_CHUNK = 4096
_VOTES_PER_TASK = 1_000_000
# Batch size: this many votes per view, or enough votes for this many tasks, whichever is larger.
_WAVE_VOTES_PER_VIEW, _WAVE_TASKS = 4, 32


class AudienceRecommender:
    """Recommend `limit` catalog movies to every user with a rating, ignoring rating values.

    Movies the user has already rated are excluded, and a list is shorter only when no candidates
    remain. The output columns are `user_id`, `position`, `movie_id`, `title` and `score`. Ties are
    broken by larger audience, then by smaller id. Ratings are deduplicated by user and movie.
    """

    def __init__(self, ratings: DataFrame, catalog: DataFrame, limit: int = 10) -> None:
        if limit < 1:
            raise ValueError("a list has at least one place")
        self._limit = limit
        self._views = materialize(_views(ratings))
        by_user = group_by_high_cardinality(self._views, "user_id")
        self._history_sizes = materialize(by_user.agg(F.count("*").alias("rated")))
        self._audiences = write_scratch_table(
            self._views.groupBy("movie_id").agg(F.count("*").alias("audience"))
        )
        movies = get_movie_titles(catalog).join(
            self._audiences.rows, "movie_id", "left"
        )
        self._chart = write_scratch_table(
            with_row_index(movies, "place", [F.desc_nulls_last("audience"), "movie_id"])
        )
        # No user needs ranks beyond this prefix, so it can usually be broadcast at any catalog size.
        max_history_size = self._history_sizes.agg(F.max("rated")).first()[0] or 0
        self._chart_top = write_scratch_table(
            self._chart.rows.where(F.col("place") < max_history_size + limit)
        )

    def by_chart(self) -> DataFrame:
        """Recommend the most popular movies by audience size, all with a score of 0."""
        return self._lists(self._chart_offers(self._history_sizes), self._chart_top)

    def by_neighbours(self, num_neighbours: int = 20) -> DataFrame:
        """Recommend the movies with the most votes, padding short lists with popular movies."""
        recommendations = self._most_voted(num_neighbours)
        complete_users = recommendations.where(F.col("position") == self._limit)
        incomplete_users = write_scratch_table(
            self._history_sizes.join(complete_users, "user_id", "anti")
        )
        existing = lookup_join(
            recommendations, incomplete_users.select("user_id"), ["user_id"], "semi"
        )
        fallbacks = self._chart_offers(incomplete_users.rows, existing)
        return self._lists(recommendations, self._chart).union(
            self._lists(fallbacks, self._chart_top)
        )

    def _most_voted(self, num_neighbours: int) -> DataFrame:
        """Return each user's top unrated movies by `votes`, identified by popularity rank (`place`).

        Users are processed in batches, and votes are shuffled to each user's task as arrays rather
        than individual rows. Only skewed users, whose votes do not fit in one task, go through a
        shuffle aggregation.
        """
        vote_arrays = write_scratch_table(self._ballots(num_neighbours))
        is_skewed = F.col("rated") * (num_neighbours + 1) > _VOTES_PER_TASK
        skewed_users = write_scratch_table(
            self._history_sizes.where(is_skewed).select("user_id")
        )
        regular_views = lookup_join(self._views, skewed_users, ["user_id"], "anti")
        view_count = max(self._views.count(), 1)
        vote_count = view_count * (num_neighbours + 1)
        votes_per_batch = max(
            _WAVE_VOTES_PER_VIEW * view_count, _WAVE_TASKS * _VOTES_PER_TASK
        )
        num_batches = ceil(vote_count / votes_per_batch)
        parallelism = self._views.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, ceil(vote_count / num_batches / _VOTES_PER_TASK)
        )

        def score_batch(batch_index: int) -> DataFrame:
            bucket = F.pmod(F.xxhash64("user_id"), num_batches * num_partitions).cast(
                "int"
            )
            batch_votes = lookup_join(
                regular_views.where(F.floor(bucket / num_partitions) == batch_index),
                vote_arrays,
                ["movie_id"],
            )
            bucketed = batch_votes.select(
                "user_id", "place", "votes", bucket.alias("turn")
            )
            return (
                bucketed.repartitionById(num_partitions, "turn")
                .groupBy("turn")
                .applyInArrow(
                    _make_vote_aggregator(self._limit),
                    "user_id string, place bigint, votes bigint, position int",
                )
            )

        recommendations = run_in_batches(num_batches, score_batch)
        if skewed_users.rows.isEmpty():
            return recommendations
        skewed_views = lookup_join(
            self._views, skewed_users, ["user_id"], "semi"
        ).repartition(num_partitions, "movie_id")
        votes = lookup_join(skewed_views, vote_arrays, ["movie_id"]).select(
            "user_id", F.inline(F.arrays_zip("place", "votes"))
        )
        totals = votes.groupBy("user_id", "place").agg(
            F.sum("votes").alias("votes"), F.min("votes").alias("least")
        )
        return recommendations.union(
            materialize(self._best(totals.where("least > 0").drop("least")))
        )

    def _ballots(self, num_neighbours: int) -> DataFrame:
        """Build parallel `place` and `votes` arrays for each movie's neighbours in the catalog.

        The movie's own rank is included with 0 votes, a sentinel that marks it as already rated.
        """
        pairs = materialize(similar_movies(self._views, num_neighbours))
        ranks = self._chart.select(F.col("movie_id").alias("other_movie_id"), "place")
        pairs = lookup_join(
            lookup_join(pairs, ranks, ["other_movie_id"]), self._audiences, ["movie_id"]
        )
        votes = F.expr(f"shared_users * {_VOTE_SCALE} div (audience + {_DAMPING})")
        neighbour_votes = pairs.where(votes > 0).select(
            "movie_id", "place", votes.cast("int").alias("votes")
        )
        entries = neighbour_votes.union(
            self._chart.rows.select("movie_id", "place", F.lit(0))
        )
        vote_array = F.collect_list(F.struct("place", "votes")).alias("ballot")
        votes_by_movie = entries.groupBy("movie_id").agg(vote_array)
        return votes_by_movie.select("movie_id", "ballot.place", "ballot.votes")

    def _chart_offers(
        self, users: DataFrame, recommendations: DataFrame | None = None
    ) -> DataFrame:
        """Return the most popular unrated movies for the positions not filled by `recommendations`.

        The top `rated + limit` ranks fill a list even if all of the user's ratings fall within
        them. That range is split into chunks so that no task expands all of it for a skewed user.
        """
        max_rank = F.col("rated") + self._limit - 1
        chunk_starts = F.sequence(
            F.lit(0).cast("bigint"), max_rank, F.lit(_RANKS_PER_CHUNK)
        )
        chunks = users.withColumn("start", F.explode(chunk_starts))
        rated = lookup_join(
            self._views, self._chart_top.select("movie_id", "place"), ["movie_id"]
        )
        excluded = rated.select("user_id", "place")
        if recommendations is not None:
            excluded = excluded.union(recommendations.select("user_id", "place"))
        join_keys = ["user_id", "start"]
        num_partitions = task_count(self._views)
        excluded = excluded.withColumn(
            "start", F.col("place") - F.col("place") % _RANKS_PER_CHUNK
        )
        by_chunk = group_by_high_cardinality(excluded, *join_keys, tasks=num_partitions)
        excluded = by_chunk.agg(F.collect_list("place").alias("barred"))
        chunk_ranks = F.sequence(
            "start", F.least(F.col("start") + _RANKS_PER_CHUNK - 1, max_rank)
        )
        eligible_ranks = F.slice(
            F.coalesce(F.array_except(chunk_ranks, "barred"), chunk_ranks),
            1,
            self._limit,
        )
        candidates = (
            chunks.repartition(num_partitions, *join_keys)
            .join(excluded, join_keys, "left")
            .select(
                "user_id",
                F.explode(eligible_ranks).alias("place"),
                F.lit(0).cast("bigint").alias("votes"),
            )
        )
        candidates = candidates.where(F.col("place") < self._chart_top.rows.count())
        if recommendations is not None:
            candidates = candidates.unionByName(recommendations.drop("position"))
        return self._best(candidates.repartition(num_partitions, "user_id")).where(
            "votes = 0"
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        return top_rows_per_group(
            candidates, "user_id", [F.desc("votes"), "place"], self._limit
        )

    def _lists(
        self, recommendations: DataFrame, ranked_movies: ScratchTable
    ) -> DataFrame:
        with_titles = lookup_join(
            recommendations,
            ranked_movies.select("place", "movie_id", "title"),
            ["place"],
        )
        score = (F.col("votes") / _VOTE_SCALE).alias("score")
        return with_titles.select("user_id", "position", "movie_id", "title", score)


def backtest(
    ratings: DataFrame, catalog: DataFrame, test_start: datetime, limit: int = 10
) -> DataFrame:
    """Train both methods on the ratings before `test_start` and evaluate them on the rest.

    For each `method`, count users, recommendations, hits (recommendations the user later rated)
    and distinct recommended movies. Ratings with a null `event_time` are ignored.
    """
    is_training = F.col("event_time") < F.lit(test_start)
    recommender = AudienceRecommender(ratings.where(is_training), catalog, limit)
    recommendations = recommender.by_neighbours().withColumn(
        "method", F.lit("neighbours")
    )
    recommendations = recommendations.union(
        recommender.by_chart().withColumn("method", F.lit("chart"))
    )
    test_views = _views(ratings.where(~is_training)).withColumn("is_hit", F.lit(True))
    return (
        recommendations.join(test_views, _VIEW_KEYS, "left")
        .groupBy("method")
        .agg(
            F.count_if(F.col("position") == 1).alias("user_count"),
            F.count("*").alias("pick_count"),
            F.count("is_hit").alias("hit_count"),
            F.count_distinct("movie_id").alias("movie_count"),
        )
    )


def _make_vote_aggregator(limit: int) -> Callable[[pa.Table], pa.Table]:
    """Build an `applyInArrow` function that sums votes and keeps each user's top unrated movies."""

    def aggregate_votes(table: pa.Table) -> pa.Table:
        users = table["user_id"].combine_chunks().dictionary_encode()
        ranks, votes = (table[name].combine_chunks() for name in ("place", "votes"))
        vote_user_idx = np.repeat(
            users.indices.to_numpy(), ranks.value_lengths().to_numpy()
        )
        ranks = ranks.flatten().to_numpy()
        votes = votes.flatten().to_numpy().astype(np.int64)
        stride = ranks.max() + 1
        keys = vote_user_idx * stride + ranks
        order = keys.argsort()
        keys, votes = keys[order], votes[order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        is_unrated = np.minimum.reduceat(votes, group_starts) > 0
        totals = np.add.reduceat(votes, group_starts)[is_unrated]
        user_idx, candidate_ranks = np.divmod(keys[group_starts][is_unrated], stride)
        position = np.arange(1, len(user_idx) + 1) - np.searchsorted(user_idx, user_idx)
        # The sort is stable, so ties stay in popularity order.
        top_idx = np.lexsort((-totals, user_idx))[position <= limit]
        return pa.table(
            {
                "user_id": users.dictionary.take(user_idx[top_idx]),
                "place": candidate_ranks[top_idx],
                "votes": totals[top_idx],
                "position": position[position <= limit].astype(np.int32),
            }
        )

    return aggregate_votes


def _views(ratings: DataFrame) -> DataFrame:
    user_movies = filter_known_user_and_movie(ratings).select(_VIEW_KEYS)
    return user_movies.repartition(task_count(ratings), *_VIEW_KEYS).distinct()
