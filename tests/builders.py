"""Helpers for building test data and inspecting results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelpulse import schemas


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def lines(spark: SparkSession, *values: str | None) -> DataFrame:
    """Create a DataFrame with a single `value` column and one row per line."""
    return table(spark, "value string", ((value,) for value in values))


def ratings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ratings DataFrame from (ISO timestamp, movie ID, user ID, rating) tuples."""
    return table(
        spark, schemas.RATINGS, ((time and utc(time), *rest) for time, *rest in rows)
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps in UTC."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def as_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(collect_tuples(rows) if isinstance(rows, DataFrame) else rows)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
