"""Benchmark decontamination using one FM-index per shard (Ferragina and Manzini, 2000).

Each task builds a word-level index of its documents one shard at a time and searches it for the
benchmark's phrases, so the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm import arrays
from reelpulse.llm.burrows_wheeler import WaveletTree, build_suffix_array
from reelpulse.llm.columns import passthrough_columns, hash_bucket, total_bytes
from reelpulse.llm.texts import ALPHANUMERIC, SPANS_TYPE, TextBatch, WordBatch, annotate
from reelpulse.scratch import materialize

_SAMPLE_INTERVAL = 16
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "clean_text")
_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}, clean_text string"


class FMIndex:
    """A word-level FM-index of one shard. Matches never cross document boundaries."""

    def __init__(self, words: WordBatch) -> None:
        codes, vocabulary = pd.factorize(words.hashes)
        symbols = np.insert(codes.astype(np.int32) + 1, words.offsets[1:], 0)
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self._vocabulary = pd.Index(vocabulary)
        self._tree = WaveletTree(bwt)
        self._separators = np.flatnonzero(symbols == 0)
        # Also sample the start of each document, so `locate` never has to cross a separator.
        self._sampled_rows = np.flatnonzero(
            (suffix_array % _SAMPLE_INTERVAL == 0) | (bwt == 0)
        )
        self._sampled_starts = suffix_array[self._sampled_rows]

    def search(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each phrase `hashes[start:start + length]`."""
        symbols = self._vocabulary.get_indexer(hashes) + 1
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._separators[-1] + 1)
        for offset in reversed(range(lengths.max(initial=0))):
            active = np.flatnonzero((offset < lengths) & (low < high))
            symbol = symbols[starts[active] + offset]
            low[active] = self._tree.extend(low[active], symbol)
            high[active] = np.where(
                symbol > 0, self._tree.extend(high[active], symbol), low[active]
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the starting word index of each row by LF-mapping back to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_INTERVAL):
            sample = arrays.look_up(self._sampled_rows, self._sampled_starts, rows, -1)
            positions[pending] = sample + steps
            pending = pending[sample < 0]
            rows = self._tree.step_back(rows[sample < 0])
        return positions - np.searchsorted(self._separators, positions)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find every n-gram of `window` words shared with a `benchmark` (item_id, text) item.

    Words are runs of ASCII letters, digits and any non-ASCII characters. Matching ignores ASCII
    case only. An item shorter than the window must match in full. Each row of `docs` gets:

    - `n_words`, the word count, and `n_hit`, the number of words covered by a match;
    - `item_ids`, the distinct ids of the matched items, as sorted strings;
    - `spans`, the byte ranges of the maximal runs of matched words;
    - `clean_text`, the text with those spans removed.

    The benchmark is broadcast in blocks of about `block_bytes`, with one corpus pass per block.

    Null or empty text has no words and is left unchanged. Duplicate rows and rows with a null id
    are processed like any other. Items with no words match nothing; matches of an item with a null
    id are removed but not listed. An empty benchmark leaves all text unchanged, and empty `docs`
    gives an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    num_blocks = total_bytes(items) // block_bytes + 1
    passthrough = passthrough_columns(keep, _RESULT_COLUMNS)
    input_columns = list(dict.fromkeys([*passthrough, "text"]))
    empty_matches = {
        "item_ids": F.array().cast("array<string>"),
        "spans": F.array().cast(SPANS_TYPE),
    }
    annotated = docs.select(input_columns).withColumns(empty_matches)
    for remaining in reversed(range(num_blocks)):
        block = items.where(
            hash_bucket(num_blocks, "item_id", "text") == remaining
        ).toArrow()
        search = partial(
            _search_shard,
            docs.sparkSession.sparkContext.broadcast(_extract_phrases(block, window)),
        )
        columns = input_columns if remaining else passthrough
        annotated = annotate(
            annotated, search, _SCHEMA, columns, ["text", *empty_matches], shard_bytes
        )
        annotated = materialize(annotated) if remaining else annotated
    return annotated


def _extract_phrases(items: pa.Table, window: int) -> dict[str, np.ndarray]:
    """Return the items' word hashes and the start, length and item id of every n-gram."""
    words = TextBatch.of(items["text"]).words(ALPHANUMERIC)
    word_counts = np.diff(words.offsets)
    lengths = np.minimum(word_counts, window)
    phrase_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    return {
        "hashes": words.hashes,
        "starts": arrays.concat_ranges(words.offsets[:-1], phrase_counts),
        "lengths": np.repeat(lengths, phrase_counts),
        "item_ids": np.repeat(items["item_id"].to_numpy(), phrase_counts),
    }


def _search_shard(
    phrases: Broadcast, shard: pa.RecordBatch
) -> list[np.ndarray | pa.Array]:
    """Search a shard for one benchmark block and merge in the matches from previous blocks."""
    texts = TextBatch.of(shard["text"])
    words = texts.words(ALPHANUMERIC)
    starts, ends, doc_items = _find_occurrences(words, phrases.value)
    prev_starts, prev_ends = np.searchsorted(
        words.starts, texts.span_ranges(shard["spans"])
    )
    starts = np.append(starts, prev_starts)
    ends = np.append(ends, prev_ends)
    starts, ends = arrays.merge_spans(starts, ends)
    hits = arrays.concat_ranges(starts, ends - starts)
    hit_offsets = np.searchsorted(hits, words.offsets)
    is_start = arrays.is_run_start(
        hits - np.arange(len(hits)), arrays.parent_indices(hit_offsets)
    )
    spans = texts.span_lists(
        words.starts[hits[is_start]], words.ends[hits[np.roll(is_start, -1)]]
    )

    item_ids = shard["item_ids"].to_pylist()
    for doc_index, matched_ids in doc_items.dropna().groupby("doc")["item_id"]:
        item_ids[doc_index] = sorted({*item_ids[doc_index], *matched_ids})
    null_mask = shard["text"].is_null().to_numpy(zero_copy_only=False)
    clean_text = texts.without(spans).take(
        pa.array(np.arange(len(shard)), mask=null_mask)
    )
    return [
        np.diff(words.offsets),
        np.diff(hit_offsets),
        pa.array(item_ids, pa.list_(pa.string())),
        spans,
        clean_text.view(pa.string()),
    ]


def _find_occurrences(
    words: WordBatch, phrases: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Return the word ranges of all matches and the matching (`doc`, `item_id`) pairs."""
    index = FMIndex(words)
    rows, counts = index.search(
        phrases["hashes"], phrases["starts"], phrases["lengths"]
    )
    matched = np.flatnonzero(counts)
    # Deduplicate phrases shared by several items so each is located only once.
    intervals = np.stack([rows, counts, phrases["lengths"]])[:, matched]
    (rows, counts, lengths), phrase_ids = np.unique(
        intervals, axis=1, return_inverse=True
    )
    starts = index.locate(arrays.concat_ranges(rows, counts))
    match_phrase_ids = arrays.parent_indices(arrays.lengths_to_offsets(counts))
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    phrase_docs = pd.DataFrame(
        {"phrase": match_phrase_ids, "doc": doc_indices}
    ).drop_duplicates()
    phrase_items = pd.DataFrame(
        {"phrase": phrase_ids, "item_id": phrases["item_ids"][matched]}
    )
    return (
        starts,
        starts + lengths[match_phrase_ids],
        phrase_docs.merge(phrase_items, on="phrase"),
    )
