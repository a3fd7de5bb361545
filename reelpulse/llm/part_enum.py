"""PartEnum signatures for sets of word shingles (Arasu, Ganti and Kaushik, 2006).

A Jaccard threshold bounds the Hamming distance between two sets of a given size. The shingle
domain is split into more than half that many partitions, and each partition into three parts. A
signature hashes a set's shingles in two of the three parts. Changing all signatures of a partition
takes at least two differences, so sets that meet the threshold share at least one signature.

The partitioning depends on the size band, and band bounds double from one band to the next. A pair
is matched in the band of its larger set, so each set gets signatures for every band that could
contain an equal-sized or larger match.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelpulse.llm import arrays
from reelpulse.llm.exchange import assign_buckets
from reelpulse.llm.texts import TextBatch

_PARTS = 3
_BAND_UPPER_BOUNDS = 64 << np.arange(32)
# Use more partitions than the guarantee requires, so a set can skip its most frequent signatures.
_PARTITIONS_PER_DIFFERENCE = 0.65
_SPARE_PARTITIONS = 24


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the per-text offsets into them."""
    words = TextBatch.of(texts).words()
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
    padded_offsets = words.offsets + (width - 1) * np.arange(len(words.offsets))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(width):
        rolling_hashes *= arrays.GOLDEN_RATIO_64
        rolling_hashes += padded[i : i + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = arrays.mix64(
        rolling_hashes[arrays.concat_ranges(padded_offsets[:-1], shingle_counts)]
    )
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_idx = np.flatnonzero(
        arrays.is_run_start(shingles, arrays.parent_indices(offsets))
    )
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets: one list per set and band, with `offsets` into `values`."""

    values: np.ndarray
    is_empty: np.ndarray
    offsets: np.ndarray
    set_no: np.ndarray
    max_differences: np.ndarray

    @classmethod
    def of(
        cls, shingles: np.ndarray, set_offsets: np.ndarray, threshold_pct: int
    ) -> Signatures:
        """Compute signatures of `shingle_sets` output for a Jaccard threshold given in percent."""

        def hamming_bound(combined_size: np.ndarray) -> np.ndarray:
            return combined_size * (100 - threshold_pct) // (100 + threshold_pct)

        sizes = np.diff(set_offsets)
        max_match_size = sizes * 100 // threshold_pct
        first_band, last_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, [sizes, max_match_size]
        )
        n_bands = np.where(sizes > 0, last_band - first_band + 1, 0)
        set_no = arrays.parent_indices(arrays.lengths_to_offsets(n_bands))
        band = arrays.concat_ranges(first_band, n_bands)
        size = sizes[set_no]
        band_max_size = _BAND_UPPER_BOUNDS[band]
        n_partitions = (
            hamming_bound(2 * band_max_size) * _PARTITIONS_PER_DIFFERENCE
        ).astype(np.int64)
        n_parts = _PARTS * (n_partitions + _SPARE_PARTITIONS)
        offsets = arrays.lengths_to_offsets(n_parts)

        members = shingles[arrays.concat_ranges(set_offsets[set_no], size)]
        part_idx = assign_buckets(members, np.repeat(n_parts, size)) + np.repeat(
            offsets[:-1], size
        )
        part_sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(part_sums, part_idx, members)
        complement_sums = (
            np.repeat(sum(part_sums[i::_PARTS] for i in range(_PARTS)), _PARTS)
            - part_sums
        )
        values = complement_sums + arrays.concat_ranges(band << 48, n_parts).view(
            np.uint64
        )
        max_differences = hamming_bound(
            size + np.minimum(band_max_size, max_match_size[set_no])
        )
        return cls(
            arrays.mix64(values), complement_sums == 0, offsets, set_no, max_differences
        )

    def to_join(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures to use as join keys and their sets, given corpus-wide `counts`.

        Applies prefix filtering: each set selects signatures in ascending frequency order until
        changing them all would require too many differences. Two similar sets therefore both select
        their rarest shared signature, while boilerplate and empty signatures are rarely selected.
        Signatures that occur only once cannot match and are dropped.
        """
        counts = np.where(self.is_empty, np.iinfo(np.int64).max, counts)
        n_singletons = sum(
            (counts[i::_PARTS] == 1).view(np.int8) for i in range(_PARTS)
        )
        min_differences = arrays.list_sums(
            (n_singletons + 1) // 2, self.offsets // _PARTS
        )
        candidates = np.flatnonzero(min_differences <= self.max_differences)
        lengths = np.diff(self.offsets)[candidates]
        signature_idx = arrays.concat_ranges(self.offsets[candidates], lengths)
        list_idx = np.repeat(candidates, lengths)
        order = np.lexsort(
            (self.values[signature_idx], counts[signature_idx], list_idx)
        )
        # One difference can change two of a partition's signatures; the third requires another.
        ranks = np.argsort(order).reshape(-1, _PARTS)
        cost = np.zeros(len(signature_idx), np.int64)
        cost[ranks.min(axis=1)] = cost[ranks.max(axis=1)] = 1
        prefix_cost = arrays.lengths_to_offsets(cost)
        prefix_cost = prefix_cost[:-1] - np.repeat(
            prefix_cost[arrays.lengths_to_offsets(lengths)[:-1]], lengths
        )
        signature_idx = signature_idx[order]
        is_selected = (prefix_cost <= self.max_differences[list_idx]) & (
            counts[signature_idx] > 1
        )
        return (
            self.values[signature_idx[is_selected]],
            self.set_no[list_idx[is_selected]],
        )
