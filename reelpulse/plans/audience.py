"""Audience analytics plans over the rating archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import similarity
from reelpulse.operators.audience import (
    monthly_audience,
    star_distribution,
    user_profiles,
)
from reelpulse.operators.campaigns import find_attacker_groups
from reelpulse.operators.estimates import estimated_activity
from reelpulse.plans.workspace import Workspace
from reelpulse.sources.tables import read_stored_catalog, read_table, stream_table
from reelpulse.streaming.runner import await_termination
from reelpulse.streaming.sessions import SESSIONS, start_sessions


def monthly_audience_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by movie and calendar month, with distinct and first-time user counts."""
    ratings = read_table(spark, data_dir, "ratings")
    return monthly_audience(ratings, read_stored_catalog(spark, data_dir))


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's star histogram, median and standard deviation to show polarization."""
    return star_distribution(read_table(spark, data_dir, "ratings"))


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's rating activity, for investigating accounts involved in an alert."""
    return user_profiles(read_table(spark, data_dir, "ratings"))


def active_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct user and movie counts per 30-day sliding window."""
    return estimated_activity(read_table(spark, data_dir, "ratings"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by Jaccard similarity of their audiences."""
    return similarity.similar_movies(read_table(spark, data_dir, "ratings"))


def hostile_rater_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that participate in the same bursts of low ratings."""
    return find_attacker_groups(read_table(spark, data_dir, "ratings"))


def user_rating_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize the rating stream by user and return sessions closed by a 7-day inactivity gap."""
    workspace = Workspace(spark, work_dir)
    table = workspace.append_table("sessions", SESSIONS)
    await_termination(
        start_sessions(
            workspace.runner, stream_table(spark, data_dir, "ratings"), table
        )
    )
    return table.read()
