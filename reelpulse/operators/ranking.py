"""Ranking and row numbering without moving a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.lookup import lookup_join
from reelpulse.scratch import materialize


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `position`.

    Each task emits only its local top rows.
    """
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))


def top_rows_per_group(
    df: DataFrame, group_column: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with a 1-based `position`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(group_column).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def index_in_partition() -> Column:
    """Return the 0-based index within a partition (low 33 bits of `monotonically_increasing_id`)."""
    return F.monotonically_increasing_id() % 2**33


def with_row_index(
    df: DataFrame, index_column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `index_column`, a consecutive 0-based row index ordered by `order_by`.

    Rows are numbered within each sorted partition, then a per-partition offset is added to get
    the global index.
    """
    position_columns = {"_task": F.spark_partition_id(), "_index": index_in_partition()}
    indexed = materialize(df.orderBy(*order_by).withColumns(position_columns))
    rows_before = F.sum("count").over(Window.orderBy("_task")) - F.col("count")
    offsets = (
        indexed.groupBy("_task").count().select("_task", rows_before.alias("_shift"))
    )
    row_index = F.col("_index") + F.col("_shift")
    return lookup_join(indexed, offsets, ["_task"]).select(
        *df.columns, row_index.alias(index_column)
    )
