"""Review-bombing detection: accounts that participate in the same bursts of low ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.days import utc_day
from reelpulse.functions.measures import mean_of_totals
from reelpulse.operators.components import component_labels, relabel
from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.records import filter_known_user_and_movie
from reelpulse.operators.sliding import daily_totals
from reelpulse.scratch import materialize, write_scratch_table


def find_attacker_groups(
    ratings: DataFrame, min_count: int = 10, max_rating: int = 2
) -> DataFrame:
    """Return one row per attacker with their group, a connected component of shared attacks.

    An attack is a movie-day pair with at least `min_count` ratings averaging `max_rating` or less.
    Its attackers are the users who rated it `max_rating` or less. A group's id is its minimum user
    id. Attackers are never joined pairwise: the graph's nodes are attacks, and each user only adds
    edges from their first attack to their other attacks.
    """
    participants = materialize(
        _find_attack_participants(ratings, min_count, max_rating)
    )
    attackers = write_scratch_table(
        participants.groupBy("user_id").agg(
            F.min("attack").alias("campaign"), F.count("*").alias("attack_count")
        )
    )
    edges = lookup_join(participants, attackers, ["user_id"]).select(
        "attack", "campaign"
    )
    members = relabel(
        attackers.rows, "campaign", component_labels(edges.toDF("left", "right"))
    )
    groups = members.groupBy("campaign").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["campaign"]).select(
        "user_id", "group_id", "group_size", "attack_count"
    )


def find_repeat_attackers(
    ratings: DataFrame, min_attacks: int = 2, min_count: int = 10, max_rating: int = 2
) -> DataFrame:
    """Return each `user_id` involved in at least `min_attacks` attacks (see `find_attacker_groups`)."""
    attack_counts = (
        _find_attack_participants(ratings, min_count, max_rating)
        .groupBy("user_id")
        .count()
    )
    return attack_counts.where(F.col("count") >= min_attacks).select("user_id")


def _find_attack_participants(
    ratings: DataFrame, min_count: int, max_rating: int
) -> DataFrame:
    attacks = daily_totals(ratings).where(
        (F.col("rating_count") >= min_count) & (mean_of_totals() <= max_rating)
    )
    low_ratings = filter_known_user_and_movie(ratings).where(
        F.col("rating") <= max_rating
    )
    ratings_with_day = low_ratings.withColumn("day", utc_day("event_time"))
    return (
        lookup_join(
            ratings_with_day,
            attacks.select("movie_id", "day"),
            ["movie_id", "day"],
            "semi",
        )
        .select("user_id", F.struct("movie_id", "day").alias("attack"))
        .distinct()
    )
