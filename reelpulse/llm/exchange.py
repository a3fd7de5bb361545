"""Shuffle hundreds of hashed keys per document without the overhead of one row per key.

Documents are hash-partitioned into bundles and keys into buckets, with enough of each to keep the
groups small. Each (bundle, bucket) pair is shuffled as a single row of packed arrays. Keys are
pre-aggregated within each bundle, so a hot key that appears in a third of the corpus causes no more
skew than it would in any partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reelpulse.llm import arrays
from reelpulse.llm.columns import hash_bucket
from reelpulse.llm.texts import TextBatch, to_binary_array

# Spark hash-partitions groups across tasks, which is only balanced when there are many groups.
_MIN_GROUPS = 256


def group_count(total_size: int, target_group_size: int) -> int:
    """Return the number of groups needed to keep each within roughly `target_group_size`."""
    return max(_MIN_GROUPS, total_size // target_group_size + 1)


def assign_buckets(keys: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map each 64-bit hash to a bucket ID, preserving sort order."""
    return ((keys >> 32) * np.asarray(n_buckets, np.uint64) >> 32).view(np.int64)


def pack(group_column: str, group_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack each run of equal `group_ids` into one row, storing each column's slice as binary."""
    offsets = arrays.run_offsets(arrays.is_run_start(group_ids))
    packed = {
        column: to_binary_array(pa.py_buffer(values), offsets * values.itemsize)
        for column, values in columns.items()
    }
    return pa.table({group_column: group_ids[offsets[:-1]], **packed})


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a packed column."""
    packed = TextBatch.of(column)
    return np.frombuffer(packed.data, dtype), packed.offsets // np.dtype(dtype).itemsize


def with_bundle_id(packed: pa.Table, bundle: pa.Table) -> pa.Table:
    """Append the source bundle ID to packed rows so that responses can be routed back."""
    return packed.append_column("bundle", pa.repeat(bundle["bundle"][0], len(packed)))


def deduplicate_rows(table: pa.Table, id_columns: Sequence[str]) -> pa.Table:
    """Return the first row for each distinct value of `id_columns`, sorted by those columns."""
    indexed = table.select(id_columns).append_column(
        "row", pa.array(np.arange(len(table)))
    )
    first_rows = indexed.group_by(id_columns, use_threads=False).aggregate(
        [("row", "min")]
    )
    return table.take(
        first_rows.sort_by([(name, "ascending") for name in id_columns])["row_min"]
    )


class GlobalKeyStats:
    """Corpus-wide statistics for the keys of one bundle.

    Keys are identified by their bucket and a 32-bit fingerprint. A rare collision only makes the
    affected keys appear more frequent, and does so consistently across bundles.
    """

    def __init__(self, stats: pa.Table, n_buckets: int) -> None:
        self._answers, self._buckets = stats, n_buckets
        self._codes = pd.Index(unpack(stats["codes"], np.int64)[0])

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide occurrence count of each key."""
        return self._answer("counts", keys, 1)

    def homes(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's first (bundle, position) as one integer, or -1 if it occurs once."""
        return self._answer("homes", keys, -1)

    def _answer(self, column: str, keys: np.ndarray, default: int) -> np.ndarray:
        values = np.append(unpack(self._answers[column], np.int64)[0], default)
        return values[self._codes.get_indexer(_codes(keys, self._buckets))]


def apply_with_key_stats(
    df: DataFrame,
    id_columns: Sequence[str],
    n_groups: int,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
    transform: Callable[[pa.Table, GlobalKeyStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Count keys across all bundles, then apply `transform` to each bundle and its key statistics.

    `extract_keys` returns a bundle's hashed keys and, if first occurrences are needed, a 16-bit
    position for each. Both callbacks receive the bundle deduplicated and sorted by `id_columns`,
    so results are deterministic across task retries.
    """

    def pre_aggregate(bundle: pa.Table) -> pa.Table:
        return with_bundle_id(
            _partial_key_stats(
                *extract_keys(deduplicate_rows(bundle, id_columns)), n_groups
            ),
            bundle,
        )

    def transform_bundle(bundle: pa.Table, stats: pa.Table) -> pa.Table:
        return transform(
            deduplicate_rows(bundle, id_columns), GlobalKeyStats(stats, n_groups)
        )

    bundles = df.withColumn("bundle", hash_bucket(n_groups, *id_columns)).groupBy(
        "bundle"
    )
    partial_stats = bundles.applyInArrow(
        pre_aggregate,
        "bucket long, prints binary, counts binary, places binary, bundle long",
    )
    global_stats = partial_stats.groupBy("bucket").applyInArrow(
        _answers, "bundle long, codes binary, counts binary, homes binary"
    )
    return bundles.cogroup(global_stats.groupBy("bundle")).applyInArrow(
        transform_bundle, schema
    )


def _codes(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return assign_buckets(keys, n_buckets) << 32 | keys.astype(np.uint32)


def _partial_key_stats(
    keys: np.ndarray, positions: np.ndarray | None, n_buckets: int
) -> pa.Table:
    codes = _codes(keys, n_buckets)
    if positions is None:
        codes, positions = np.sort(codes), np.zeros(len(codes), np.uint16)
    else:
        order = np.argsort(codes)
        codes = codes[order]
        positions = positions.astype(np.uint16)[order]
    runs = arrays.run_offsets(arrays.is_run_start(codes))
    codes = codes[runs[:-1]]
    return pack(
        "bucket",
        codes >> 32,
        prints=codes.astype(np.uint32),
        counts=np.minimum(np.diff(runs), 255).astype(np.uint8),
        places=np.minimum.reduceat(positions, runs[:-1]),
    )


def _answers(claims: pa.Table) -> pa.Table:
    """Merge one bucket's partial aggregates into per-bundle stats for keys seen more than once."""
    fingerprints, offsets = unpack(claims["prints"], np.uint32)
    indexed = np.sort(
        fingerprints.astype(np.uint64) << 32
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    order = indexed.astype(np.uint32)
    runs = arrays.run_offsets(arrays.is_run_start(indexed >> 32))
    totals = np.diff(
        arrays.lengths_to_offsets(unpack(claims["counts"], np.uint8)[0][order])[runs]
    )
    duplicates = np.flatnonzero(totals > 1)
    run_lengths = runs[duplicates + 1] - runs[duplicates]
    entry_idx = order[arrays.concat_ranges(runs[duplicates], run_lengths)]
    bundle_ids = np.repeat(claims["bundle"].to_numpy(), np.diff(offsets))[entry_idx]
    locations = bundle_ids << 16 | unpack(claims["places"], np.uint16)[0][entry_idx]
    first_locations = np.minimum.reduceat(
        locations, arrays.lengths_to_offsets(run_lengths)[:-1]
    )
    input_order = np.argsort(entry_idx)
    return pack(
        "bundle",
        bundle_ids[input_order],
        codes=fingerprints[entry_idx[input_order]].astype(np.int64)
        | claims["bucket"][0].as_py() << 32,
        counts=np.repeat(totals[duplicates], run_lengths)[input_order],
        homes=np.repeat(first_locations, run_lengths)[input_order],
    )
