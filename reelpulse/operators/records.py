"""Decode, parse and validate feed records and rating lines. All functions also support streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.days import start_of_day
from reelpulse.functions.fields import (
    parse_date,
    parse_integer,
    null_if_empty,
    decode_utf8,
)
from reelpulse.functions.measures import is_valid_rating

RATING_COLUMNS = ("event_time", "movie_id", "user_id", "rating")


def decode_records(records: DataFrame) -> DataFrame:
    """Replace a record's binary key and value with the string columns `key` and `value`."""
    decoded_columns = {
        "key": decode_utf8("record_key"),
        "value": decode_utf8("record_value"),
    }
    return records.withColumns(decoded_columns).drop("record_key", "record_value")


def with_date_key(lines: DataFrame) -> DataFrame:
    """Add the message `key` for publishing: the first (date) field of the line in `value`."""
    return lines.withColumn("key", F.substring_index("value", ",", 1))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the four rating columns, read from `value` as `date,movie,user,rating`.

    Quotes mean nothing, further fields are ignored, and a missing or unreadable field is null.
    """
    fields = F.split("value", ",", len(RATING_COLUMNS) + 1)
    day, movie, user, rating = (
        F.get("fields", index) for index in range(len(RATING_COLUMNS))
    )
    parsed = F.struct(
        start_of_day(parse_date(day)).alias("event_time"),
        parse_integer(movie, "bigint").alias("movie_id"),
        user.alias("user_id"),
        parse_integer(rating, "int").alias("rating"),
    )
    # With a plain projection, Spark would copy the parsing into every downstream filter and
    # parse each line again there.
    return lines.withColumn("fields", fields).select(
        *lines.columns, F.inline(F.array(parsed))
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Decode feed records and add the parsed rating columns."""
    return parse_lines(decode_records(records))


def validation_error() -> Column:
    """Return the first validation error of a parsed record, or null if it is valid."""
    return (
        F.when(null_if_empty("value").isNull(), "empty")
        .when(F.col("event_time").isNull(), "bad_date")
        .when(F.col("event_time") > F.col("appended_at"), "future_date")
        .when(F.col("movie_id").isNull(), "bad_movie")
        .when(F.col("rating").isNull(), "bad_rating")
        .when(~is_valid_rating(), "out_of_range")
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Keep only valid records. This also stops future dates from closing windows early."""
    return parsed.where(validation_error().isNull())


def filter_non_null_time_and_column(ratings: DataFrame, column: str) -> DataFrame:
    """Keep ratings where both `event_time` and `column` are non-null."""
    if ratings.isStreaming:
        # Spark would push a separate filter on `column` below the watermark, so dropped rows would
        # no longer advance event time. A single predicate on both columns is not pushed down.
        return ratings.dropna(subset=["event_time", column])
    return ratings.where(F.col("event_time").isNotNull() & F.col(column).isNotNull())


def filter_known_user_and_movie(ratings: DataFrame) -> DataFrame:
    """Keep ratings that have both a movie ID and a user ID. An empty user ID counts as missing."""
    return ratings.where(F.col("movie_id").isNotNull() & (F.col("user_id") != ""))
