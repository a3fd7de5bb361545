"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def passthrough_columns(
    keep: Sequence[str], result_columns: Collection[str]
) -> list[str]:
    """Return the names in `keep` that do not collide with a result column."""
    return [name for name in keep if name.lower() not in result_columns]


def row_key() -> Column:
    """Build a document join key that handles null ids and duplicate ids with different text."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string mod `num_folds` is `fold`. False if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def hash_bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash the columns to a deterministic bucket in `[0, num_buckets)`."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def total_bytes(df: DataFrame, column: str = "text") -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0
