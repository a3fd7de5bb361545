"""Readers for a data folder's Parquet tables, each stored as a file or folder `NAME.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse import schemas
from reelpulse.storage import escape_glob, exists

TABLE_SCHEMAS = {
    "ratings": f"{schemas.RATINGS}, delivery_no int",
    "club_ratings": f"{schemas.RATINGS}, delivery_no int",
    "rating_records": schemas.FEED_RECORDS,
    "rating_lines": "file_name string, line_no bigint, line_text string",
    "movies": "movie_id bigint, release_year int, title string",
    "movie_lines": "line_no bigint, line_text string",
    "movie_ratings": (
        "window_start bigint, movie_id string, title string, "
        "rating_count int, rating_sum int, unique_rating_count int"
    ),
    "alert_records": schemas.FEED_RECORDS,
}

# By default a file stream silently skips new files more than a week older than the latest one seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. The first micro-batch contains all existing data."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or the files that arrive in a folder."""
    if not exists(spark, path):
        raise FileNotFoundError(f"nothing to stream at {path}")
    # Spark can stream a single file only via a glob, so wrap the last character in brackets.
    path = path.rstrip("/")
    pattern = f"{escape_glob(path[:-1])}[{escape_glob(path[-1])}]"
    return (
        spark.readStream.schema(schema)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS | options)
        .parquet(pattern)
    )


def read_stored_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `movies` table with the standard catalog column names."""
    return read_table(spark, data_dir, "movies").withColumnRenamed(
        "release_year", "year"
    )
