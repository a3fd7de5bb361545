"""Output sinks: Parquet tables with idempotent batch writes, and databases."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


def sequential_batch_name(sequence_name: str, batch_id: int) -> str:
    """Build a batch name for an increasing sequence, so tables need only track the latest ID."""
    return f"{sequence_name}#{batch_id}"


class UpsertTable(Protocol):
    """A table with one row per key, in which a new row replaces the existing one."""

    def upsert(self, rows: DataFrame, batch: str | None = None) -> None:
        """Upsert rows, which must be unique by key. Replaying the same `batch` is a no-op."""

    def read(self) -> DataFrame:
        """Return the current rows."""
