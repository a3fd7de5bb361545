"""Maintenance jobs for the catalog, daily totals and serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.days import window_start
from reelpulse.functions.measures import sum_partial_totals
from reelpulse.operators.catalog import (
    diff_catalog_snapshots,
    deduplicate_catalog,
    get_movie_titles,
)
from reelpulse.operators.lookup import LookupJoiner, lookup_join
from reelpulse.operators.serving import append_outcomes
from reelpulse.operators.sliding import daily_totals
from reelpulse.operators.summary import window_totals
from reelpulse.schemas import DAILY_TOTALS, SUMMARY_KEY, SUMMARY_MEASURES
from reelpulse.scratch import materialize, write_scratch_table
from reelpulse.sinks import UpsertTable
from reelpulse.sinks.parquet import AppendTable, KeyedTable

_DAILY_TOTALS_SCHEMA = f"{DAILY_TOTALS}, last_delivery_no int"


def merge_catalog_snapshot(catalog: KeyedTable, snapshot: DataFrame) -> DataFrame:
    """Upsert new and changed movies from a snapshot, and return every movie with its `action`."""
    merged = materialize(
        diff_catalog_snapshots(catalog.read(), deduplicate_catalog(snapshot))
    )
    catalog.upsert(merged.where(F.col("action").isin("inserted", "updated")))
    return merged


def daily_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of totals keyed by day and movie, summed across deliveries."""
    merge_aggs = (
        *sum_partial_totals(),
        F.max("last_delivery_no").alias("last_delivery_no"),
    )
    return KeyedTable(
        spark, path, _DAILY_TOTALS_SCHEMA, ("day", "movie_id"), merge_aggs
    )


def merge_delivery(table: KeyedTable, ratings: DataFrame, delivery_no: int) -> None:
    """Merge one delivery into a `daily_totals_table`. Idempotent per `delivery_no`."""
    totals = daily_totals(ratings).withColumn("last_delivery_no", F.lit(delivery_no))
    table.upsert(totals, batch=f"delivery-{delivery_no}")


def validate_and_append(
    table: UpsertTable, incoming: DataFrame, quarantine: AppendTable
) -> DataFrame:
    """Append rows that satisfy the serving table's constraints and quarantine the rest.

    Returns every incoming row with its `outcome`. Existing rows are never modified.
    """
    validated = materialize(append_outcomes(incoming, table.read()))
    is_accepted = F.col("outcome") == "appended"
    quarantine.append(validated.where(~is_accepted))
    table.upsert(validated.where(is_accepted))
    return validated


def refresh_titles(table: UpsertTable, catalog: DataFrame) -> None:
    """Update serving rows whose catalog title has changed. Titles are never set to null."""
    existing = table.read()
    movie_id = F.col("movie_id").cast(existing.schema["movie_id"].dataType)
    new_titles = (
        get_movie_titles(catalog)
        .dropna()
        .select(movie_id, F.col("title").alias("new_title"))
    )
    outdated = existing.join(new_titles, "movie_id").where(
        ~F.col("title").eqNullSafe(F.col("new_title"))
    )
    table.upsert(outdated.withColumn("title", F.col("new_title")))


def purge_users(
    archive: AppendTable, serving: KeyedTable, users: DataFrame
) -> DataFrame:
    """Remove all ratings by `users` from the archive and from the serving table's totals.

    Returns every serving row with its remaining totals, its `removed_count` and an `action`. Only
    affected rows get new totals. The archive is rewritten last, so an interrupted purge is safe to
    retry, and rerunning a completed purge is a no-op.
    """
    existing = serving.read()
    purge_ids = write_scratch_table(users.select("user_id").distinct())
    archive_joiner = LookupJoiner(archive.read(), ["user_id"])
    flagged = archive_joiner.join(
        purge_ids.select("user_id", F.lit(True).alias("banned")), "left"
    )
    windowed = flagged.withColumn("window_start", window_start("event_time"))
    ratings_in_scope = lookup_join(
        windowed, existing.select("window_start").distinct(), ["window_start"], "semi"
    )
    is_unchanged = F.col("removed_count").isNull()
    recomputed = F.col("fresh")
    is_empty = recomputed["rating_count"] == 0
    action = (
        F.when(is_unchanged, "kept").when(is_empty, "deleted").otherwise("corrected")
    )
    new_measures = {
        name: F.when(is_unchanged, F.col(name)).otherwise(recomputed[name])
        for name in SUMMARY_MEASURES
    }
    joined = existing.join(
        _recompute_affected_totals(ratings_in_scope), list(SUMMARY_KEY), "left"
    )
    count_columns = ["rating_count", "unique_rating_count", "removed_count"]
    updated = joined.withColumns({**new_measures, "action": action}).drop("fresh")
    result = materialize(updated.fillna(0, count_columns))
    any_changed = not result.where("removed_count > 0").isEmpty()
    # The users may also have archived ratings that do not contribute to any serving row.
    if any_changed or not archive_joiner.join(purge_ids, "semi").isEmpty():
        serving.replace(result.where(F.col("action") != "deleted"))
        archive.replace(archive_joiner.join(purge_ids, "anti"))
    return result


def _recompute_affected_totals(ratings: DataFrame) -> DataFrame:
    """Compute `removed_count` and the `fresh` totals per movie and window with `banned` ratings.

    Both come from one aggregation: purged ratings are nulled, so they only affect the row count.
    """
    masked = ratings.withColumn(
        "rating", F.when(F.col("banned").isNull(), F.col("rating"))
    )
    totals = window_totals(masked, F.count("banned").alias("removed_count"))
    return (
        totals.where("removed_count > 0")
        .withColumn("rating_count", F.col("rating_count") - F.col("removed_count"))
        .select(
            *SUMMARY_KEY, "removed_count", F.struct(*SUMMARY_MEASURES).alias("fresh")
        )
    )
