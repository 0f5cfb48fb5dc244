"""Vectorized tokenization and hashing of Arrow text columns using flat byte buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.llm.common import arrays

# Approximate input size per kernel call. Kernels use dozens of bytes of memory per byte of text.
BATCH_BYTES = 2**19
_BYTES_PER_ROW = 16
# Mask n selects the first n bytes of a little-endian 64-bit value.
_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes, or zero for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def text_batch_slices(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a column into row slices of about `limit` bytes and at most `limit / 16` rows."""
    return arrays.batch_slices(byte_lengths(column) + _BYTES_PER_ROW, limit)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, limit: int = BATCH_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `kernel` to each batch in chunks of about `limit` bytes."""

    @F.arrow_udf(return_type)
    def apply_kernel(column: pa.Array) -> pa.Array:
        slices = list(text_batch_slices(column, limit)) or [slice(0)]
        return pa.concat_arrays([kernel(column[rows]) for rows in slices])

    # Stop the optimizer from re-evaluating the UDF for each filter that uses its result.
    return apply_kernel.asNondeterministic()


@dataclass(frozen=True)
class Texts:
    """A flat UTF-8 buffer of texts, each newline-terminated so tokens never cross texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from a string or binary column, treating nulls as empty strings."""
        filled = column.cast(pa.binary()).fill_null(b"")
        terminated = pc.binary_join_element_wise(filled, b"", b"\n")
        if isinstance(terminated, pa.ChunkedArray):
            terminated = terminated.combine_chunks()
        offsets = arrays.lengths_to_offsets(byte_lengths(terminated))
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

    def packed(
        self, starts: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a little-endian integer."""
        return self._eight_bytes[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) < 5)

    def starts_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return self.data & 0xC0 != 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return arrays.segment_reduce(np.add, mask, self.offsets, np.int64)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes in `mask`, which must exclude newlines between texts."""
        bounds = np.flatnonzero(np.diff(mask, prepend=False))
        return Spans(self, bounds[::2].copy(), bounds[1::2] - bounds[::2])

    def words(self) -> Spans:
        """Split all texts on whitespace and return the word spans in order."""
        return self.runs(~self.is_space())


@dataclass(frozen=True)
class Spans:
    """Ordered, non-overlapping byte ranges in a `Texts` buffer."""

    texts: Texts
    starts: np.ndarray
    lengths: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first span, followed by the total span count."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def values(self) -> pa.Array:
        """Return the bytes of each span."""
        bounds = np.zeros(2 * len(self.starts) + 1, np.int64)
        bounds[1::2], bounds[2::2] = self.starts, self.starts + self.lengths
        return arrays.to_binary_array(self.texts.data, bounds).take(
            np.arange(1, len(bounds) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        hashes = self.texts.packed(self.starts, self.lengths)
        long_spans = np.flatnonzero(self.lengths > 8)
        n_extra = (self.lengths[long_spans] - 1) >> 3
        span_idx = np.repeat(long_spans, n_extra)
        offset = arrays.concat_ranges(1, n_extra) << 3
        blocks = self.texts.packed(
            self.starts[span_idx] + offset, self.lengths[span_idx] - offset
        )
        np.add.at(
            hashes,
            span_idx,
            arrays.mix64(blocks + offset.view(np.uint64) * arrays.GOLDEN_GAMMA),
        )
        return arrays.mix64(hashes + self.lengths.view(np.uint64) * arrays.GOLDEN_GAMMA)


def hash_phrases(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Combine `lengths` consecutive word hashes from each start index into a phrase hash."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(int(np.max(lengths, initial=0))):
        extended = arrays.mix64(hashes) + word_hashes.take(starts + offset, mode="clip")
        hashes = np.where(offset < lengths, extended, hashes)
    return arrays.mix64(hashes)
