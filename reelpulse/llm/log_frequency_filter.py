"""A log-frequency Bloom filter for approximate counts (Talbot and Osborne, 2007).

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level up
to that one. A lookup probes successive levels until the first miss. It never underestimates the
level, and the probability of overestimating by `d` is the false-positive rate to the power of `d`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reelpulse.llm import arrays
from reelpulse.llm.exchange import assign_buckets

# Minimum count for each level: 0, 1, 2, 3, 4, 6, 8, 12, 18, ..., growing by a factor of 1.5.
_LEVEL_STARTS = np.append(0, np.ceil(1.5 ** np.arange(100)))
LEVEL_COUNTS = (_LEVEL_STARTS[:-1] + _LEVEL_STARTS[1:] - 1) / 2
# Allocate 10 bits per entry and set 5 in one 64-bit word: under 2% false positives, one cache miss.
_BITS_PER_ENTRY, _BITS_SET = 10, 5


def quantize(counts: np.ndarray) -> np.ndarray:
    """Map each count to its level. `LEVEL_COUNTS` maps a level back to its midpoint count."""
    return np.searchsorted(_LEVEL_STARTS, counts, "right") - 1


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter shard sized for the given keys and counts, as an array of 64-bit words."""
    levels = quantize(counts)
    words = np.zeros(levels.sum() * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    hashes, masks = _hash_entries(
        np.repeat(keys, levels), arrays.concat_ranges(1, levels)
    )
    np.bitwise_or.at(words, assign_buckets(hashes, len(words)), masks)
    return words


def _hash_entries(
    keys: np.ndarray, levels: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash that selects each entry's word and the bitmask to set in that word."""
    hashes = arrays.mix64(keys + np.asarray(levels, np.uint64))
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_SET):
        masks |= 1 << (hashes >> 6 * bit & 63)
    return hashes, masks


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Concatenated filter shards, one per key hash range. Shards may be empty."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the stored level of each key, or 0 if it is not found."""
        shard_ids = assign_buckets(keys, len(self.offsets) - 1)
        shard_starts = self.offsets[shard_ids]
        shard_sizes = np.diff(self.offsets)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_idx = np.flatnonzero(shard_sizes)
        for level in range(1, len(LEVEL_COUNTS)):
            hashes, masks = _hash_entries(keys[active_idx], level)
            words = self.words[
                shard_starts[active_idx]
                + assign_buckets(hashes, shard_sizes[active_idx])
            ]
            active_idx = active_idx.compress(words & masks == masks)
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels
