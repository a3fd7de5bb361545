"""Plans for loading, merging and auditing the movie catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse import schemas
from reelpulse.jobs.upkeep import merge_catalog_snapshot
from reelpulse.operators.catalog import (
    audit_catalog,
    deduplicate_catalog,
    find_unlisted_movies,
)
from reelpulse.plans.workspace import Workspace
from reelpulse.sources.catalog_file import read_catalog
from reelpulse.sources.tables import read_stored_catalog, read_table, table_path


def movie_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog file as standard CSV into typed rows."""
    return read_catalog(spark, table_path(data_dir, "movie_lines"))


def movie_catalog_full_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog file into typed rows, treating everything after the year as the title."""
    return read_catalog(spark, table_path(data_dir, "movie_lines"), full_titles=True)


def movie_catalog_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the catalog file into a copy of the stored catalog and return rows with their action."""
    table = Workspace(spark, work_dir).keyed_table(
        "catalog", schemas.CATALOG, ["movie_id"]
    )
    table.replace(
        deduplicate_catalog(read_stored_catalog(spark, data_dir)), batch="copy"
    )
    return merge_catalog_snapshot(table, movie_catalog_load(spark, data_dir))


def unknown_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movies that summaries and alerts drop because they are not in the catalog."""
    ratings = read_table(spark, data_dir, "ratings")
    return find_unlisted_movies(ratings, read_stored_catalog(spark, data_dir))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog entries that would duplicate alerts, break CSV lines or violate constraints."""
    ratings = read_table(spark, data_dir, "ratings")
    return audit_catalog(read_stored_catalog(spark, data_dir), ratings)
