"""Movie catalog operators: title lookups, snapshot diffs and data quality checks.

A catalog has the columns `movie_id`, `year` and `title`, and no enforced primary key. It grows
with the service, so it is never given a broadcast hint. Results are joined to it after
aggregation, when popular movies no longer cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.days import utc_day
from reelpulse.functions.fields import null_if_empty
from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.ranking import top_rows_per_group
from reelpulse.settings import MAX_TITLE_LENGTH


def get_movie_titles(catalog: DataFrame) -> DataFrame:
    """Return each catalog movie's minimum non-null `title`, or null if it has none."""
    return (
        _drop_null_ids(catalog).groupBy("movie_id").agg(F.min("title").alias("title"))
    )


def with_title(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `title` after `movie_id` without duplicating rows, dropping movies not in the catalog."""
    columns = list(df.columns)
    columns.insert(columns.index("movie_id") + 1, "title")
    return df.join(get_movie_titles(catalog), "movie_id").select(columns)


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the first entry per id, ordered by title and then year, with nulls last."""
    sort_order = [F.asc_nulls_last("title"), F.asc_nulls_last("year")]
    return top_rows_per_group(_drop_null_ids(catalog), "movie_id", sort_order, 1).drop(
        "position"
    )


def diff_catalog_snapshots(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the result of upserting `incoming` into `existing`, with each movie's `action`.

    Both catalogs must be unique on `movie_id`. The actions are `inserted`, `updated`, `unchanged`
    and `absent` (missing from `incoming`, but retained).
    """
    entry = F.struct("year", "title")
    joined = existing.select("movie_id", entry.alias("old")).join(
        incoming.select("movie_id", entry.alias("new")), "movie_id", "full"
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "absent")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.withColumns({"entry": F.coalesce(new, old), "action": action})
    return merged.select("movie_id", "entry.year", "entry.title", "action")


def find_unlisted_movies(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize the ratings for each movie id missing from the catalog, including a null id."""
    rated_ids = ratings.select("movie_id").distinct()
    unlisted_ids = rated_ids.join(
        catalog.select("movie_id").distinct(), "movie_id", "anti"
    )
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct("movie_id").alias("movie")
    unmatched_ratings = lookup_join(
        ratings.select("*", join_key), unlisted_ids.select(join_key), ["movie"], "semi"
    )
    return unmatched_ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"),
        F.count_distinct(null_if_empty("user_id")).alias("user_count"),
        utc_day(F.min("event_time")).alias("first_day"),
        utc_day(F.max("event_time")).alias("last_day"),
    )


def audit_catalog(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per movie and failed check, with counts of affected catalog rows and ratings."""
    title = F.col("title")
    checks = {
        "repeated_id": F.when(F.count("*") > 1, F.count("*")),
        "null_title": F.count_if(title.isNull()),
        "long_title": F.count_if(F.length(title) > MAX_TITLE_LENGTH),
        "comma_in_title": F.count_if(title.contains(",")),
    }
    problems = (
        _drop_null_ids(catalog)
        .groupBy("movie_id")
        .agg(*(count.alias(problem) for problem, count in checks.items()))
        .unpivot("movie_id", list(checks), "problem", "catalog_rows")
        .where(F.col("catalog_rows") > 0)
    )
    rating_counts = ratings.groupBy("movie_id").agg(F.count("*").alias("rating_count"))
    return problems.join(rating_counts, "movie_id", "left").fillna({"rating_count": 0})


def _drop_null_ids(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("movie_id").isNotNull())
