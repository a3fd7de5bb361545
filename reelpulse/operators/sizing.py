"""Size partitions by row count, so that more input produces more tasks rather than larger ones.

Spark sizes tasks by compressed bytes, and a rating compresses to only a few. A single task can
therefore receive tens of millions of rows, and must hold them all when sorting or aggregating by
a high-cardinality key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, GroupedData

from reelpulse.scratch import materialize

ROWS_PER_TASK = 500_000


def task_count(df: DataFrame, expansion: int = 1) -> int:
    """Return the number of tasks for `df`, given that each row expands to up to `expansion` rows.

    This triggers a count. Streams cannot be counted, so they use `spark.sql.shuffle.partitions`.
    """
    spark = df.sparkSession
    if df.isStreaming:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = ceil(df.count() * expansion / ROWS_PER_TASK)
    return max(spark.sparkContext.defaultParallelism, required_tasks)


def group_by_high_cardinality(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> GroupedData:
    """Repartition and group by high-cardinality keys, where map-side aggregation helps little."""
    return df.repartition(tasks or task_count(df), *keys).groupBy(*keys)


def run_in_batches(
    num_batches: int, build_batch: Callable[[int], DataFrame]
) -> DataFrame:
    """Materialize `build_batch(0)`, `build_batch(1)` and so on, and union the results.

    Each batch releases its shuffle data before the next one runs.
    """
    return reduce(
        DataFrame.union,
        (materialize(build_batch(index)) for index in range(num_batches)),
    )
