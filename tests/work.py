"""Test helpers for collecting Spark stage metrics and generating synthetic data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StageMetrics(NamedTuple):
    """A stage's input rows, shuffle writes and mean peak execution memory per task in bytes."""

    input_rows: int
    shuffled_rows: int
    shuffled_bytes: int
    memory_per_task: float


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = _next_stage_id(spark)
    yield stages
    for stage_id in range(first_stage_id, _next_stage_id(spark) - 1):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            shuffle_metrics = stage.shuffleWriteRecords(), stage.shuffleWriteBytes()
            memory_per_task = stage.peakExecutionMemory() / max(stage.numTasks(), 1)
            stages.append(
                StageMetrics(stage.inputRecords(), *shuffle_metrics, memory_per_task)
            )


def _next_stage_id(spark: SparkSession) -> int:
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "marker")
    spark.range(1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return (
        max(tracker.getJobInfo(max(tracker.getJobIdsForGroup("marker"))).stageIds) + 1
    )


def make_synthetic_ratings(
    spark: SparkSession, users: int, each: int, movies: int
) -> DataFrame:
    """Generate `each` ratings per user in one partition, spread across movies and dates in 2023."""

    def hash_bucket(salt: str, num_buckets: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), num_buckets)

    return spark.range(users * each, numPartitions=1).select(
        F.timestamp_seconds(1_672_531_200 + 86_400 * hash_bucket("day", 365)).alias(
            "event_time"
        ),
        hash_bucket("movie", movies).alias("movie_id"),
        (F.col("id") % users).cast("string").alias("user_id"),
        (hash_bucket("stars", 5) + 1).cast("int").alias("rating"),
        F.lit(1).alias("delivery_no"),
    )


def make_synthetic_catalog(spark: SparkSession, movies: int) -> DataFrame:
    """Generate a catalog with sequential movie IDs starting at 0."""
    title = F.sha2(F.col("id").cast("string"), 256).alias("title")
    return spark.range(movies).select(F.col("id").alias("movie_id"), title)
