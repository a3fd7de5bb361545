"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its budget. The remainder is sampled
without replacement: documents get exponentially distributed keys, scaled by their quality, and are
selected in key order until the budget is exhausted. Planning uses only DataFrame operations, on
rows that exclude the text column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.ranking import with_row_index
from reelpulse.scratch import materialize


def _identity() -> Column:
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("source", "text").alias("content")
    )


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct("source").alias("source_key")


def measure_documents(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """Materialize each row's `doc_id`, `source`, `size` in words (0 for null text) and `quality`.

    If no expression is given, quality defaults to lexical diversity: the log of the distinct word
    count divided by the log of the total word count, which is largely independent of length.
    """
    words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )
    quality_cols = [] if quality is None else [quality.cast("double").alias("quality")]
    df = docs.select(
        "doc_id",
        "source",
        _identity().alias("identity"),
        words.alias("words"),
        *quality_cols,
    )
    size = F.size("words").cast("long")
    if quality is None:
        diversity = F.try_divide(
            F.log1p(F.size(F.array_distinct("words"))), F.log1p(size)
        )
        df = df.withColumn("quality", diversity)
    return materialize(df.withColumn("size", size).drop("words"))


def cyclic_weights(doc_stats: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = doc_stats.select("source").distinct()
    sources = with_row_index(sources, "place", [F.asc_nulls_last("source")])
    weight = F.get(
        F.lit([float(value) for value in cycle]), F.col("place") % len(cycle)
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each `measure_documents` row to include in the mix.

    A total budget of `share` times the corpus size is allocated by `weights` (source, weight). Each
    `target` is capped at `max_epochs` times its `source_size`, and the excess is redistributed to
    the other sources by weight. `taken` is copies times size. Documents are never split, so a
    source deviates from its target by at most half a document. The result is deterministic for the
    same rows and seed, regardless of partitioning.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Rows without a positive quality are sampled last. Duplicate rows and rows with a null id each
    count as a document, and sampling key ties are broken by id. Empty input yields empty output.
    """
    targets = materialize(_allocate_targets(doc_stats, weights, share, max_epochs))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "identity"), 12) + 0.5
    ) / 2.0**52
    has_valid_quality = (F.col("quality") > 0) & ~F.isnan("quality")
    key = F.when(has_valid_quality, -F.log(uniform) / F.col("quality")).otherwise(
        float("inf")
    )
    order_cols = ["key", "identity"]

    # Compute prefix sums in two levels over range partitions, so no task sorts an entire source.
    keyed = doc_stats.select("*", _source_key(), key.alias("key"))
    partitioned = keyed.repartitionByRange("source", *order_cols).withColumn(
        "piece", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_stats = partitioned.groupBy("source_key", "piece").agg(
        F.sum("size").alias("size")
    )
    partition_stats = partition_stats.withColumn(
        "before_piece", _cumulative_size_before(["source_key"], ["piece"])
    ).drop("size")
    local_offsets = partitioned.withColumn(
        "before", _cumulative_size_before(["source_key", "piece"], order_cols)
    )
    with_offsets = local_offsets.join(
        lookup_join(partition_stats, targets, ["source_key"]), ["source_key", "piece"]
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_budget = F.col("target") - full_epochs * F.col("source_size")
    is_sampled = (
        F.col("before_piece") + F.col("before") + F.col("size") / 2 < remaining_budget
    )
    copies = full_epochs + is_sampled.cast("long")
    return with_offsets.select(
        *doc_stats.columns,
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to its `plan_mix` copies, numbering `epoch` from 1.

    Duplicate rows share a single epoch sequence. An existing `epoch` column is replaced.
    """
    copy_counts = (
        plan.groupBy("identity")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 0")
    )
    keyed = docs.drop("epoch").select(
        _identity().alias("identity"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated = (
        keyed.join(copy_counts, "identity")
        .withColumn("number", row_number)
        .where("number = 1")
    )
    return deduplicated.select(
        "row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch")
    )


def _cumulative_size_before(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _allocate_targets(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate word budgets by water-filling, redistributing any excess to uncapped sources."""
    source_sizes = doc_stats.groupBy(_source_key()).agg(
        F.sum("size").alias("source_size")
    )
    valid_weights = weights.where((F.col("weight") > 0) & ~F.isnan("weight"))
    valid_weights = valid_weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        source_sizes.join(valid_weights, "source_key", "left").fillna({"weight": 0.0})
    )
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = F.least(F.col("weight") * words_per_weight, cap)
            return sources.select("source_key", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight
