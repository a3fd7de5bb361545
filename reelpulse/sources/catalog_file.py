"""Reader for the headerless catalog file, which has one `id,year,title` line per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.fields import parse_integer, null_if_empty

# Read fields as strings and cast afterwards, so a malformed year does not invalidate the whole row.
_FILE_SCHEMA = "movie_id string, year string, title string"


def read_catalog(
    spark: SparkSession, path: str, *, full_titles: bool = False
) -> DataFrame:
    """Read a catalog from a text file, or from the `line_text` column of a `.parquet` table.

    By default lines are parsed as standard CSV, so an unquoted comma ends the title. With
    `full_titles`, the title is the rest of the line and quotes are treated as literal characters.
    """
    if path.rstrip("/").endswith(".parquet"):
        lines = spark.read.schema("line_text string").parquet(path).toDF("value")
    else:
        lines = spark.read.text(path)
    return parse_catalog(lines, full_titles=full_titles)


def parse_catalog(lines: DataFrame, *, full_titles: bool = False) -> DataFrame:
    """Parse each non-blank line in `value` into a typed row. Malformed or empty fields are null."""
    if full_titles:
        parts = F.split("value", ",", 3)
        movie_id, year, title = (F.get(parts, index) for index in range(3))
    else:
        row = F.from_csv("value", _FILE_SCHEMA, {"mode": "PERMISSIVE"})
        movie_id = row["movie_id"]
        year = row["year"]
        title = row["title"]
    return lines.where(F.col("value").rlike(r"\S")).select(
        parse_integer(movie_id, "bigint").alias("movie_id"),
        parse_integer(year, "int").alias("year"),
        null_if_empty(title).alias("title"),
    )
