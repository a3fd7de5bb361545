"""Exact corpus-wide substring deduplication: remove passages that occur in an earlier document.

Duplicates are found with suffix arrays. Longest common prefixes (LCP) are computed from the
Burrows-Wheeler transform in order of length, stopping at the minimum match length (Beller, Gog,
Ohlebusch and Schnattinger, 2013). A corpus is too large for one task, so it is partitioned first:

1. Each window is keyed by its anchor, or minimizer: the minimum hash of its shorter substrings.
   Identical windows therefore have the same anchor.
2. Global key statistics assign a partition key (`home`) to each anchor shared by multiple texts,
   based on its first occurrence. Long runs of a duplicated passage share a partition key and are
   shuffled as a single excerpt.
3. Identical passages are deduplicated, and partitions are bucketed into shards, each with its own
   suffix array.
4. Skewed partitions that exceed the shard size, such as a common footer in many different
   contexts, are repartitioned once with whole windows as anchors, which bounds their size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm import arrays
from reelpulse.llm.burrows_wheeler import WaveletTree, build_suffix_array
from reelpulse.llm.columns import passthrough_columns, hash_bucket, total_bytes
from reelpulse.llm.exchange import GlobalKeyStats, group_count, apply_with_key_stats
from reelpulse.llm.texts import SPANS_TYPE, TextBatch, annotate, sliding_uint64_view
from reelpulse.scratch import materialize

_ID_COLUMNS = ["rank", "key"]
_MAX_RANK = 2**63 - 1
_BUNDLE_ANCHORS = 400_000
# Hash in chunks small enough to fit in the CPU cache.
_HASH_STEP = 1 << 15


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs under a smaller `doc_id`.

    Each output row has `n_bytes`, the maximal removed byte ranges in `spans`, and the remaining
    UTF-8 bytes in `kept`, which is binary because a span may split a character. Matches are found
    in the original text and never cross document boundaries. Repeats within a document are kept.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other,
    so duplicate rows get the same result. Null IDs rank last. Empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("a repeat has at least one byte")
    rows = docs.select(
        F.struct(*passthrough_columns(keep, ("n_bytes", "spans", "kept"))).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64("text").alias("key"),
        "text",
    )
    partitioner = _WindowPartitioner(
        min_length, anchor=min_length - 3 * min_length // 8, home_bytes=2048
    )
    spans = _find_duplicate_spans(rows.drop("row"), partitioner, shard_bytes).groupBy(
        _ID_COLUMNS
    )
    spans = spans.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = f"n_bytes long, spans {SPANS_TYPE}, kept binary"
    deduped = annotate(
        rows.join(spans, _ID_COLUMNS, "left"),
        _remove_spans,
        schema,
        ["row"],
        ["text", "spans"],
    )
    return deduped.select("row.*", "n_bytes", "spans", "kept")


def _remove_spans(batch: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
    texts = TextBatch.of(batch["text"])
    spans = texts.span_lists(*texts.span_ranges(batch["spans"]))
    return [np.diff(texts.offsets), spans, texts.without(spans)]


def _find_duplicate_spans(
    texts: DataFrame, partitioner: _WindowPartitioner, shard_bytes: int
) -> DataFrame:
    """Return byte ranges in `texts` (rank, key, text) whose windows also occur at a lower rank."""
    n_bundles = group_count(
        partitioner.expected_anchors(total_bytes(texts)), _BUNDLE_ANCHORS
    )
    schema = "rank long, key long, offset long, size long, home long, text binary"
    excerpts = apply_with_key_stats(
        texts, _ID_COLUMNS, n_bundles, partitioner.anchors, partitioner.excerpts, schema
    )
    excerpts = materialize(excerpts.withColumn("passage", F.xxhash64("text")))
    passages = excerpts.groupBy("home", F.col("passage").alias("key"), "size", "text")
    passages = materialize(passages.agg(F.min("rank").alias("rank")))

    min_ranks = passages.select(
        "home", F.col("key").alias("passage"), F.col("rank").alias("first")
    )
    duplicates = excerpts.join(min_ranks, ["home", "passage"]).where(
        F.col("rank") > F.col("first")
    )
    passage_spans = _find_passage_duplicates(
        passages, partitioner, shard_bytes
    ).withColumnRenamed("key", "passage")
    spans = duplicates.select(
        *_ID_COLUMNS, "offset", F.lit(0).alias("start"), F.col("size").alias("end")
    )
    spans = spans.union(
        excerpts.join(passage_spans, ["rank", "passage"]).select(spans.columns)
    )
    return spans.select(
        *_ID_COLUMNS,
        *((F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")),
    )


def _find_passage_duplicates(
    passages: DataFrame, partitioner: _WindowPartitioner, shard_bytes: int
) -> DataFrame:
    partition_sizes = materialize(
        passages.groupBy("home").agg(F.sum("size").alias("size"))
    )
    total_size, max_size = (
        value or 0
        for value in partition_sizes.agg(F.sum("size"), F.max("size")).first()
    )

    def search_shards(df: DataFrame) -> DataFrame:
        shards = df.withColumn(
            "shard", hash_bucket(group_count(total_size, shard_bytes // 2), "home")
        )
        return shards.groupBy("shard").applyInArrow(
            lambda shard: _find_shard_duplicates(shard, partitioner.window),
            "rank long, key long, start long, end long",
        )

    if max_size <= shard_bytes or partitioner.anchor == partitioner.window:
        return search_shards(passages)
    skewed_keys = partition_sizes.where(F.col("size") > shard_bytes)
    exact_partitioner = _WindowPartitioner(
        partitioner.window, anchor=partitioner.window, home_bytes=64
    )
    skewed_passages = materialize(
        passages.join(skewed_keys, "home", "semi").select(*_ID_COLUMNS, "text")
    )
    return search_shards(passages.join(skewed_keys, "home", "anti")).union(
        _find_duplicate_spans(skewed_passages, exact_partitioner, shard_bytes)
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Partitions windows by `anchor`-byte minimizers, with one key per `home_bytes` of a bundle."""

    window: int
    anchor: int
    home_bytes: int

    def expected_anchors(self, n_bytes: int) -> int:
        return 2 * n_bytes // (self.window - self.anchor + 2)

    def anchors(self, bundle: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct anchors and their block indices within the bundle."""
        starts, _, text_idx, anchors = self._runs(TextBatch.of(bundle["text"]))
        is_first = ~pd.Index(anchors ^ text_idx.view(np.uint64)).duplicated()
        return anchors[is_first], starts[is_first] // self.home_bytes

    def excerpts(self, bundle: pa.Table, key_stats: GlobalKeyStats) -> pa.Table:
        """Extract the bytes of each maximal run of windows with the same partition key."""
        texts = TextBatch.of(bundle["text"])
        starts, ends, text_idx, anchors = self._runs(texts)
        partition_keys = key_stats.homes(anchors)
        bounds = arrays.run_offsets(arrays.is_run_start(partition_keys, text_idx))
        is_shared = partition_keys[bounds[:-1]] >= 0
        first = bounds[:-1][is_shared]
        last = bounds[1:][is_shared] - 1
        starts, ends, text_idx = (
            starts[first],
            ends[last] + self.window - 1,
            text_idx[first],
        )
        return pa.table(
            {
                **{name: bundle[name].take(text_idx) for name in _ID_COLUMNS},
                "offset": starts - texts.offsets[text_idx],
                "size": ends - starts,
                "home": partition_keys[first],
                "text": texts.excerpts(starts, ends),
            }
        )

    def _runs(
        self, texts: TextBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, end, text index, anchor) for runs of window starts sharing an anchor."""
        stops = np.maximum(texts.offsets[1:] - self.window + 1, texts.offsets[:-1])
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[stops] = True
        uint64_view = sliding_uint64_view(texts.data + bytes(self.window))
        minima = [np.zeros(0, np.uint64)]
        for start in range(0, len(texts.data), _HASH_STEP):
            end = min(start + _HASH_STEP, len(texts.data))
            min_hashes = self._least_hashes(uint64_view[start : end + self.window])[
                : end - start
            ]
            is_boundary[start:end] |= arrays.is_run_start(min_hashes)
            minima.append(min_hashes.compress(is_boundary[start:end]))
        bounds = np.flatnonzero(is_boundary)
        text_idx = arrays.parent_indices(np.searchsorted(bounds, texts.offsets))
        valid_runs = np.flatnonzero(bounds[:-1] < stops[text_idx])
        anchors = arrays.mix64(np.concatenate(minima)[valid_runs])
        return bounds[valid_runs], bounds[valid_runs + 1], text_idx[valid_runs], anchors

    def _least_hashes(self, uint64_view: np.ndarray) -> np.ndarray:
        """Compute each window's minimum hash by doubling the hash length, then the search width."""
        hash_len = min(self.anchor, 8)
        hashes = (uint64_view << 8 * (8 - hash_len)) * arrays.GOLDEN_RATIO_64
        hashes ^= hashes >> 32
        while shift := min(hash_len, self.anchor - hash_len):
            hashes = (
                hashes[:-shift] * (arrays.GOLDEN_RATIO_64 + 2 * hash_len)
            ) + hashes[shift:]
            hash_len += shift
        n_candidates = 1
        while shift := min(n_candidates, self.window - self.anchor + 1 - n_candidates):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            n_candidates += shift
        return hashes


def _find_shard_duplicates(shard: pa.Table, window: int) -> pa.Table:
    """Group suffixes by `window`-byte prefix and return spans above each group's minimum rank."""
    texts = TextBatch.of(shard["text"])
    data = np.frombuffer(texts.data, np.uint8)
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.int16)
    symbols = np.insert(alphabet[data], texts.offsets[1:], 0)
    offsets = texts.offsets + np.arange(len(texts.offsets))
    suffix_array = build_suffix_array(symbols)
    group_starts = np.flatnonzero(
        bounded_lcp(symbols[suffix_array - 1], window) < window
    )
    ranks = np.repeat(shard["rank"].to_numpy(), np.diff(offsets))[suffix_array]
    min_ranks = np.repeat(
        np.minimum.reduceat(ranks, group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    duplicate_starts = suffix_array[ranks > min_ranks]
    starts, ends = arrays.merge_spans(duplicate_starts, duplicate_starts + window)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ids = {name: shard[name].take(text_idx) for name in _ID_COLUMNS}
    return pa.table(
        {**ids, "start": starts - offsets[text_idx], "end": ends - offsets[text_idx]}
    )


def bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each BWT row's common prefix length with the previous row, capped at `limit`.

    The intervals of all strings of a given length are extended backwards together. When a new
    interval ends at a row with no LCP value yet, that row's LCP is the current length. Only those
    intervals are extended further. Each separator is treated as a distinct symbol.
    """
    size = len(bwt)
    n_separators = int((bwt == 0).sum())
    tree = WaveletTree(bwt)
    run_ids = np.cumsum(arrays.is_run_start(bwt), dtype=np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    bounds = np.union1d(np.arange(n_separators), np.cumsum(np.bincount(bwt)))
    lcp[bounds] = 0
    low, high = bounds[:-1], bounds[1:]
    for length in range(1, limit):
        # Most intervals have one distinct symbol and can be LF-mapped without traversing the tree.
        is_mixed = run_ids[low] != run_ids[high - 1]
        mixed = np.flatnonzero(is_mixed)
        uniform = np.flatnonzero(~is_mixed)
        split_low, split_high = tree.extensions(low[mixed], high[mixed])
        low = np.append(lf_mapping[low[uniform]], split_low)
        high = np.append(lf_mapping[high[uniform] - 1] + 1, split_high)
        unvisited = np.flatnonzero(lcp[high] == limit)
        low, high = low[unvisited], high[unvisited]
        lcp[high] = length
    return lcp[:-1]
