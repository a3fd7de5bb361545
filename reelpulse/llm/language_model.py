"""Score texts with a word n-gram model backed by a log-frequency Bloom filter.

Every n-gram in the training data is counted and stored at about 1.5 bytes each, so the filter grows
with the corpus. It is sharded by key hash. A filter within the broadcast threshold is broadcast, so
scoring does not shuffle any text. For a larger filter, lookups are shuffled to the shards instead.
Both strategies produce the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelpulse.llm import arrays
from reelpulse.llm.columns import passthrough_columns, row_key, hash_bucket, total_bytes
from reelpulse.llm.exchange import (
    assign_buckets,
    with_bundle_id,
    group_count,
    pack,
    unpack,
)
from reelpulse.llm.log_frequency_filter import (
    LEVEL_COUNTS,
    LogFrequencyFilter,
    build_shard,
)
from reelpulse.llm.texts import TextBatch, annotate, to_list_array, slice_batches
from reelpulse.scratch import materialize

# Unigram keys are odd and higher-order keys are even. This end token is appended to every text.
_END_TOKEN_HASH = arrays.GOLDEN_RATIO_64
_GROUP_BYTES = 4 << 20
_RESULT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare array<long>, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """Materialized Bloom filter shards, each with the exact counts of its unigrams."""

    shards: DataFrame
    n_shards: int
    order: int
    n_tokens: int
    n_distinct: int
    filter_bytes: int

    @property
    def vocabulary(self) -> DataFrame:
        """The `count` of each hashed `token`."""
        return self.shards.select(F.inline(F.arrays_zip("tokens", "counts"))).toDF(
            "token", "count"
        )

    @property
    def add_one_total(self) -> int:
        """The denominator for add-one smoothing, including the unknown token."""
        return self.n_tokens + self.n_distinct + 1


def fit_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Fit a model by counting all n-grams of up to `order` tokens in the `text` column.

    Texts are split on ASCII whitespace, ASCII case-folded, and terminated with an end token. A null
    or empty text contains only the end token. Duplicate rows are counted each time. Empty input
    produces a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError("an n-gram has at least one token")
    n_shards = group_count(total_bytes(docs) * order // 2, _GROUP_BYTES)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _GROUP_BYTES):
            keys, counts = np.unique(
                _ngram_keys(batch["text"], order)[0], return_counts=True
            )
            shard_ids = assign_buckets(keys, n_shards)
            yield from pack(
                "shard", shard_ids, keys=keys, counts=counts.astype(np.uint32)
            ).to_batches()

    partial_counts = docs.select("text").mapInArrow(
        count_ngrams, "shard long, keys binary, counts binary"
    )
    schema = (
        "shard long, words binary, tokens array<long>, counts array<long>, total long"
    )
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(_build_shard_row, schema)
    )
    totals = shards.agg(
        F.sum("total"), F.sum(F.size("counts")), F.sum(F.length("words"))
    ).first()
    return NgramModel(shards, n_shards, order, *(total or 0 for total in totals))


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    keep: Sequence[str] = ("doc_id",),
    context_weight: float = 0.5,
    context_prior: float = 20.0,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Compute the log10 probability of each row's full text as `score`.

    Each order is interpolated with the next lower order. Its weight approaches `context_weight` as
    the context count grows beyond `context_prior`, and unigrams use add-one smoothing. `base_score`
    is a unigram baseline computed from exact counts, and `n_known` is how many of the `n_tokens`
    were seen in training. Counts of frequent tokens are broadcast, using at most one eighth of
    `broadcast_bytes`; the remaining counts are looked up with a join.

    A null or empty text is scored as just the end token. Duplicate rows and rows with a null ID are
    preserved. Empty input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    frequent_tokens = sc.broadcast(_frequent_tokens(model, broadcast_bytes // 8 // 16))
    scorer = _Scorer(
        model.order, model.add_one_total, context_weight, context_prior, frequent_tokens
    )
    rows = docs.select(
        F.struct(*passthrough_columns(keep, _RESULT_COLUMNS)).alias("row"),
        "doc_id",
        "text",
    )
    probe = _probe_broadcast if model.filter_bytes <= broadcast_bytes else _probe_shards
    scored = probe(rows, model, scorer).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    scored = materialize(scored)

    rare_counts = scored.select("row_no", F.explode("rare").alias("token")).join(
        model.vocabulary, "token"
    )
    rare_counts = rare_counts.groupBy("row_no").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0))
    return scored.join(rare_counts, "row_no", "left").select(
        "row.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * math.log10(model.add_one_total)).alias(
            "base_score"
        ),
        "score",
    )


def _ngram_keys(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys of the n-grams ending at each token (one row per order) and per-text offsets."""
    words = TextBatch.of(texts).words()
    offsets = words.offsets + np.arange(len(words.offsets))
    keys = np.empty((order, offsets[-1]), np.uint64)
    keys[0] = np.insert(words.hashes | 1, words.offsets[1:], _END_TOKEN_HASH)
    for length in range(1, order):
        context_keys = np.roll(keys[length - 1], 1)
        context_keys[offsets[:-1]] = length
        keys[length] = (
            arrays.mix64(context_keys * arrays.GOLDEN_RATIO_64 + keys[0]) << 1
        )
    return keys, offsets


def _build_shard_row(parts: pa.Table) -> pa.Table:
    codes, keys = pd.factorize(unpack(parts["keys"], np.uint64)[0])
    counts = np.bincount(codes, unpack(parts["counts"], np.uint32)[0]).astype(np.int64)
    unigram_idx = np.flatnonzero(keys & 1)
    offsets = np.array([0, len(unigram_idx)])
    return pa.table(
        {
            "shard": parts["shard"][:1],
            "words": [build_shard(keys, counts).tobytes()],
            "tokens": to_list_array(keys[unigram_idx].view(np.int64), offsets),
            "counts": to_list_array(counts[unigram_idx], offsets),
            "total": [counts[unigram_idx].sum()],
        }
    )


def _frequent_tokens(
    model: NgramModel, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their counts for up to `max_tokens` most frequent tokens."""
    count_bin = F.floor(F.log2("count"))
    histogram = model.vocabulary.groupBy(count_bin).count().collect()
    pruned_bins = (
        cutoff
        for cutoff, _ in histogram
        if sum(n for bin_id, n in histogram if bin_id >= cutoff) > max_tokens
    )
    table = model.vocabulary.where(count_bin > max(pruned_bins, default=-1)).toArrow()
    keys = table["token"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["count"].to_numpy()[order]


@dataclass(frozen=True)
class _Scorer:
    order: int
    add_one_total: int
    context_weight: float
    context_prior: float
    frequent: Broadcast

    def columns(
        self,
        texts: pa.Array | pa.ChunkedArray,
        get_levels: Callable[[np.ndarray], np.ndarray],
    ) -> list[np.ndarray | pa.Array]:
        """Compute the `_SCHEMA` columns for a batch of texts."""
        keys, offsets = _ngram_keys(texts, self.order)
        factorized = [pd.factorize(order_keys) for order_keys in keys]
        counts = [
            LEVEL_COUNTS[get_levels(unique_keys)][codes]
            for codes, unique_keys in factorized
        ]
        codes, tokens = factorized[0]
        exact_counts = arrays.look_up(*self.frequent.value, tokens)
        rare_idx = np.flatnonzero((exact_counts == 0)[codes])
        rare_offsets = np.searchsorted(rare_idx, offsets)
        return [
            np.diff(offsets),
            np.diff(offsets - rare_offsets),
            arrays.list_sums(np.log10(exact_counts + 1)[codes], offsets),
            to_list_array(keys[0, rare_idx].view(np.int64), rare_offsets),
            arrays.list_sums(np.log10(self._probabilities(counts, offsets)), offsets),
        ]

    def _probabilities(
        self, counts: list[np.ndarray], offsets: np.ndarray
    ) -> np.ndarray:
        ngram_counts, n_texts = counts[0], counts[0][-1]
        probability = np.minimum((ngram_counts + 1) / self.add_one_total, 1)
        for raw_counts in counts[1:]:
            context_counts = np.roll(ngram_counts, 1)
            context_counts[offsets[:-1]] = n_texts
            # Cap each count at its prefix and suffix counts, which corrects many false positives.
            ngram_counts = np.minimum(
                raw_counts, np.minimum(context_counts, ngram_counts)
            )
            weight_per_count = self.context_weight / (
                context_counts + self.context_prior
            )
            probability += weight_per_count * (
                ngram_counts - context_counts * probability
            )
        return probability


def _probe_broadcast(rows: DataFrame, model: NgramModel, scorer: _Scorer) -> DataFrame:
    """Score rows by broadcasting the entire filter to every executor."""
    shards = [b""] * model.n_shards
    for shard_id, words in model.shards.select("shard", "words").toLocalIterator():
        shards[shard_id] = words
    offsets = arrays.lengths_to_offsets([len(words) // 8 for words in shards])
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(b"".join(shards))

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        bloom_filter = LogFrequencyFilter(
            np.frombuffer(broadcast_filter.value, np.uint64), offsets
        )
        return scorer.columns(batch["text"], bloom_filter.levels)

    return annotate(rows, score_batch, _SCHEMA, ["row"])


def _probe_shards(rows: DataFrame, model: NgramModel, scorer: _Scorer) -> DataFrame:
    """Score rows by shuffling each bundle's distinct keys to their shards and the levels back."""
    n_shards = model.n_shards
    column_names = ["row", *StructType.fromDDL(_SCHEMA).names]

    def get_distinct_keys(bundle: pa.Table) -> np.ndarray:
        keys = np.sort(_ngram_keys(bundle["text"], scorer.order)[0], axis=None)
        return keys.compress(arrays.is_run_start(keys))

    def build_probes(bundle: pa.Table) -> pa.Table:
        keys = get_distinct_keys(bundle)
        return with_bundle_id(
            pack("shard", assign_buckets(keys, n_shards), keys=keys), bundle
        )

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        levels = unpack(responses.sort_by("shard")["levels"], np.uint8)[0]
        get_levels = partial(arrays.look_up, get_distinct_keys(bundle), levels)
        return pa.table(
            [bundle["row"], *scorer.columns(bundle["text"], get_levels)],
            names=column_names,
        )

    bundle_id = hash_bucket(group_count(total_bytes(rows), _GROUP_BYTES), row_key())
    bundles = rows.withColumn("bundle", bundle_id).groupBy("bundle")
    probes = bundles.applyInArrow(
        build_probes, "shard long, keys binary, bundle long"
    ).groupBy("shard")
    responses = probes.cogroup(model.shards.select("shard", "words").groupBy("shard"))
    responses = responses.applyInArrow(
        _answer_probes, "shard long, bundle long, levels binary"
    )
    schema = StructType([rows.schema["row"], *StructType.fromDDL(_SCHEMA)])
    return bundles.cogroup(responses.groupBy("bundle")).applyInArrow(
        score_bundle, schema
    )


def _answer_probes(probes: pa.Table, shard: pa.Table) -> pa.Table:
    words, (keys, offsets) = unpack(shard["words"], np.uint64)[0], unpack(
        probes["keys"], np.uint64
    )
    levels = LogFrequencyFilter(words, np.array([0, len(words)])).levels(keys)
    packed = pack("probe", arrays.parent_indices(offsets), levels=levels)
    return probes.select(["shard", "bundle"]).append_column("levels", packed["levels"])
