"""The Burrows-Wheeler transform (BWT) of one shard, with vectorized rank queries.

A shard is an array of symbols in which every text ends with the separator 0. A row is an index
into its suffix array, so the separators' rows come first.
"""

from __future__ import annotations

import numpy as np

from reelpulse.llm import arrays


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the rows that are still tied."""
    size = len(symbols)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    suffix_array = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    rows, starts = np.arange(size), np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = starts = starts[sort_order]
        is_group_start = arrays.is_run_start(keys[sort_order])
        rank[starts] = np.maximum.accumulate(rows * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows, starts = rows[tied], starts[tied]
        keys = (
            rank[starts] * (size + 1) + rank[np.minimum(starts + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


class _WaveletLevel:
    """One wavelet tree level: a packed bit vector with cumulative popcounts per 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones_before[-1]

    def bit(self, rows: np.ndarray) -> np.ndarray:
        return (self._words[rows >> 6] >> (rows & 63).astype(np.uint64)) & 1

    def children(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map rows to their positions on the next level, for a 0 bit and for a 1 bit."""
        word_index = rows >> 6
        mask = (1 << (rows & 63).astype(np.uint64)) - 1
        rank1 = self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )
        return rows - rank1, self._zeros + rank1


class WaveletTree:
    """A wavelet tree over a BWT, stored as a wavelet matrix (Claude and Navarro, 2012).

    Levels start from the least significant bit, so the leaves are in symbol order. A descent from
    row `i` with symbol `c` therefore ends at `count(symbols < c) + rank(c, i)`, which is one step
    of backward search.
    """

    def __init__(self, bwt: np.ndarray) -> None:
        self._levels = []
        for level in range(int(bwt.max()).bit_length()):
            bits = (bwt & (1 << level)).astype(bool)
            self._levels.append(_WaveletLevel(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def extend(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the new interval bounds after prepending a symbol to each pattern."""
        for bit_index, level in enumerate(self._levels):
            zero_rows, one_rows = level.children(rows)
            rows = np.where((symbols >> bit_index) & 1, one_rows, zero_rows)
        return rows

    def step_back(self, rows: np.ndarray) -> np.ndarray:
        """Return the rows of the suffixes that start one symbol earlier (LF mapping)."""
        for level in self._levels:
            zero_rows, one_rows = level.children(rows)
            rows = np.where(level.bit(rows), one_rows, zero_rows)
        return rows

    def extensions(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-empty intervals reachable from `low:high` by prepending one symbol."""
        for level in self._levels:
            low = np.concatenate(level.children(low))
            high = np.concatenate(level.children(high))
            non_empty = np.flatnonzero(low < high)
            low, high = low[non_empty], high[non_empty]
        return low, high
