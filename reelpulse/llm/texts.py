"""Batches of texts inside a task: their bytes, their words and spans of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelpulse.llm import arrays
from reelpulse.llm.columns import passthrough_columns

# Tables for `bytes.translate` that map the bytes of words to 1 and all others to 0.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view whose element `i` holds the bytes from `i` on, with zeros past the end."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts: byte ranges, 64-bit hashes, and the offsets of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """The UTF-8 bytes of some texts, end to end. A null is an empty text."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Take over a string or binary column."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if not len(values):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def words(self, word_bytes: bytes = NOT_SPACE) -> WordBatch:
        """The maximal runs of `word_bytes`. Their hashes ignore the case of A to Z."""
        inside = np.frombuffer(self.data.translate(word_bytes), bool)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[self.offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        hashes = _hash_ranges(self.data.lower(), starts, ends - starts)
        return WordBatch(starts, ends, hashes, np.searchsorted(starts, self.offsets))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The given byte ranges as a binary column."""
        bounds = zip(starts.tolist(), ends.tolist())
        return pa.array([self.data[start:end] for start, end in bounds], pa.binary())

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Byte ranges of the batch as a column of merged `SPANS`, counted within each text."""
        # One unused position between texts keeps spans of neighbours from merging.
        text = np.searchsorted(self.offsets, starts, "right") - 1
        starts, ends = arrays.merge_spans(starts + text, ends + text)
        spaced = self.offsets + np.arange(len(self.offsets))
        offsets = np.searchsorted(starts, spaced)
        origin = spaced[arrays.parent_indices(offsets)]
        spans = pa.StructArray.from_arrays(
            [starts - origin, ends - origin], ["start", "end"]
        )
        return to_list_array(spans, offsets)

    def span_ranges(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """A column of `SPANS` as byte ranges of the batch."""
        origin = np.repeat(
            self.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = spans.flatten().flatten()
        return starts.to_numpy() + origin, ends.to_numpy() + origin

    def without(self, spans: pa.ListArray) -> pa.Array:
        """What is left of each text outside its merged `spans`, as a binary column."""
        starts, ends = self.span_ranges(spans)
        left = self.excerpts(
            np.append(0, ends), np.append(starts, len(self.data))
        ).buffers()[2]
        removed = arrays.lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return to_binary_array(left, self.offsets - removed)


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time. Most words need only the first step."""
    loads = sliding_uint64_view(data)
    heads = loads[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = arrays.mix64(heads + lengths.astype(np.uint64) * arrays.GOLDEN_RATIO_64)
    long = np.flatnonzero(lengths > 8)
    steps = (lengths[long] - 1) // 8
    word = np.repeat(long, steps)
    skipped = 8 * arrays.concat_ranges(1, steps)
    rest = (
        loads[starts[word] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    )
    np.add.at(hashes, word, arrays.mix64(rest ^ arrays.mix64(skipped)))
    return hashes


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Flat values as an array column."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Flat bytes as a binary column."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each has at most `slice_bytes` of text and one row more."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_no = arrays.lengths_to_offsets(lengths)[:-1] // slice_bytes
        for start, end in pairwise(arrays.run_offsets(arrays.is_run_start(slice_no))):
            yield batch.slice(start, end - start)


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[np.ndarray | pa.Array]],
    schema: str,
    keep: Sequence[str],
    reads: Sequence[str] = ("text",),
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """The `keep` columns and those of `schema`, which `compute` gives for each slice of rows."""
    added = StructType.fromDDL(schema)
    kept = passthrough_columns(keep, added.names)
    names = [*kept, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*batch.select(kept).columns, *compute(batch)], names=names
            )

    inputs = docs.select(*dict.fromkeys([*kept, *reads]))
    return inputs.mapInArrow(
        run, StructType([*(inputs.schema[name] for name in kept), *added])
    )
