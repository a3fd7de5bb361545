"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and has a known size.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reelpulse import storage
from reelpulse.session import is_local, session_settings

_scoped_folders: ContextVar[list[storage.ManagedFolder] | None] = ContextVar(
    "scoped", default=None
)
# Shuffle files are not read again once the table is written, so delete them to free disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`), which is optional in local mode only."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when its scope or the application exits."""
    return _create_scratch_folder(spark).path


def _create_scratch_folder(spark: SparkSession) -> storage.ManagedFolder:
    folder = storage.ManagedFolder(spark, shared_root(spark), "reelpulse-")
    storage.make_folder(spark, folder.path)
    folder.remove_on_exit()
    scope_folders = _scoped_folders.get()
    if scope_folders is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in long-running jobs."""
    folders: list[storage.ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@dataclass(frozen=True)
class ScratchTable:
    """A DataFrame materialized in a scratch folder."""

    rows: DataFrame
    folder: storage.ManagedFolder
    whole: ScratchTable | None = None

    @property
    def path(self) -> str:
        """The table's storage path."""
        return self.folder.path

    def discard(self) -> None:
        """Delete the table's files. Call only when nothing will read the table again."""
        self.folder.remove()

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast threshold, on disk and in memory."""
        spark = self.rows.sparkSession
        setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        amount, unit = re.fullmatch(
            r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
        ).groups()
        threshold = int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
        disk_bytes = storage.size_in_bytes(spark, self.path)
        return (
            disk_bytes <= threshold
            and (self.whole or self)._bytes_in_memory <= threshold
        )

    @cached_property
    def _bytes_in_memory(self) -> int:
        """The estimated in-memory size, which can be thousands of times the Parquet size."""
        row_size = _estimate_size_bytes(F.struct("*"), self.rows.schema)
        return self.rows.coalesce(1).agg(F.sum(row_size)).first()[0] or 0

    def select(self, *columns: Column | str) -> ScratchTable:
        """Project or regroup columns, using the full table's size as an upper bound."""
        return ScratchTable(self.rows.select(*columns), self.folder, self.whole or self)


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in Spark's row format: an 8-byte slot plus variable-length data."""
    slot = F.lit(8).cast("long")
    match dtype:
        case StructType():
            return sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in dtype
                ),
                slot,
            )
        case MapType():
            keys_size = _estimate_size_bytes(
                F.map_keys(value), ArrayType(dtype.keyType)
            )
            return keys_size + _estimate_size_bytes(
                F.map_values(value), ArrayType(dtype.valueType)
            )
        case ArrayType():
            array_size = F.aggregate(
                value,
                slot,
                lambda acc, item: acc + _estimate_size_bytes(item, dtype.elementType),
            )
            return F.coalesce(array_size, slot)
        case StringType() | BinaryType():
            return F.coalesce(slot + F.octet_length(value), slot)
    return slot


def write_scratch_table(df: DataFrame) -> ScratchTable:
    """Eagerly write `df` to a scratch folder and return the resulting table."""
    spark = df.sparkSession
    folder = _create_scratch_folder(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(folder.path)
    return ScratchTable(spark.read.schema(df.schema).parquet(folder.path), folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch folder and read it back."""
    return write_scratch_table(df).rows
