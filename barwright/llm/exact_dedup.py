"""Exact deduplication, using a Bloom filter to avoid shuffling unique documents.

The first pass sets a few bits for each text's hash and records which bits are set more than once.
All of a duplicated text's bits are in that set. The second pass groups only these candidate rows
by their full SHA-256; all other rows bypass the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import arrays
from barwright.llm.common.bundles import Bundles, ShuffleRouter, get_shuffle_partitions
from barwright.llm.common.columns import (
    PassthroughColumns,
    id_to_rank,
    stored,
    text_or_empty,
)
from barwright.llm.common.groups import aggregate_by_key

MAX_FILTER_BYTES = 128 * 2**20

_RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")
# Matches any whitespace run other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SET_BITS_SCHEMA = pa.schema({"bit": pa.int64(), "twice": pa.bool_()})
_N_PROBES = 3
_BITS_PER_ROW = 64
_ROWS_PER_SLICE = 2**20


def mark_exact_duplicates(
    docs: DataFrame, with_text: bool = True, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Mark texts that are identical after collapsing each whitespace run to a single space.

    Returns every row with `keep_id` (the smallest id in its group), `group_size`, `kept` and
    `text_sha256`. Exactly one row per group is marked as kept, even if several share that id.
    `keep_id` is null if all ids in the group are null. If `with_text` is false, the text column is
    dropped and is neither stored nor shuffled.

    The broadcast filter is capped at `max_filter_bytes` and needs three bytes per duplicated text
    to keep false positives low. With less, more unique rows are shuffled but the result is the same.
    """
    passthrough = PassthroughColumns(
        docs, without=_RESULT_COLUMNS if with_text else (*_RESULT_COLUMNS, "text")
    )
    digest = F.sha2(
        F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )
    sort_key = F.struct(
        id_to_rank().alias("rank"),
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
    )
    hashed = stored(passthrough.beside(text_sha256=digest, place=sort_key))
    is_candidate = is_duplicate_candidate(
        hashed, F.xxhash64("text_sha256"), max_filter_bytes
    )

    unique = hashed.filter(~is_candidate).withColumns(
        {"first": F.col("place"), "group_size": F.lit(1)}
    )
    candidates = hashed.filter(is_candidate)
    candidate_keys = hashed.select("text_sha256", "place").filter(is_candidate)
    groups = aggregate_by_key(
        candidate_keys,
        "text_sha256",
        F.min("place").alias("first"),
        F.count("*").alias("group_size"),
    )
    return passthrough.restored(
        unique.unionByName(candidates.join(groups, "text_sha256")),
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("first.row") == F.col("place.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates`, with the original columns of `docs`."""
    passthrough = PassthroughColumns(docs)
    df = passthrough.beside(doc_id=F.col("doc_id"), text=F.col("text"))
    return passthrough.restored(
        mark_exact_duplicates(df, with_text=False).filter("kept")
    )


def is_duplicate_candidate(
    df: DataFrame, value_hash: Column, max_filter_bytes: int
) -> Column:
    """Build a predicate matching every row with a duplicate 64-bit hash, with few false positives.

    Tasks build sparse filters that are merged slice by slice, so the full filter can be any size.
    Only bits set more than once are collected, folded into a bitmap capped at `max_filter_bytes`.
    """
    spark = df.sparkSession
    n_rows = max(df.count(), 1)
    n_slices = max(-(-n_rows // _ROWS_PER_SLICE), get_shuffle_partitions(spark))
    bloom = _BloomFilter(n_slices, -(-n_rows * _BITS_PER_ROW // n_slices))
    set_bits = Bundles.from_rows(
        df.select(value_hash), bloom.fill, _SET_BITS_SCHEMA, ShuffleRouter(n_slices)
    )

    n_words = -(-min(n_rows, max_filter_bytes) // 8)
    folded = (
        set_bits.to_rows(_find_bits_set_twice, "bit long")
        .groupBy((F.shiftright("bit", 6) % n_words).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    bitmap_bc = spark.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def all_bits_set_twice(hashes: pa.Array) -> pa.Array:
        bits = bloom.bits_of(hashes)
        return pa.array(
            (bitmap_bc.value[(bits >> 6) % n_words] >> (bits & 63) & 1).all(axis=1)
        )

    return all_bits_set_twice(value_hash)


@dataclass(frozen=True)
class _BloomFilter:
    """Layout of a distributed Bloom filter whose slices are merged in separate tasks."""

    n_slices: int
    bits_per_slice: int

    def bits_of(self, hashes: pa.Array) -> np.ndarray:
        """Return the bit positions to probe, with one row per hash."""
        probes = np.arange(_N_PROBES, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        probe_hashes = arrays.mix64(hashes.to_numpy().view(np.uint64)[:, None] + probes)
        return (probe_hashes % np.uint64(self.n_slices * self.bits_per_slice)).view(
            np.int64
        )

    def fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield the bits set by each chunk of a task's hashes, flagging those set repeatedly."""
        buffered: list[pa.Array] = []
        for batch in batches:
            buffered.append(batch[0])
            if sum(map(len, buffered)) >= _ROWS_PER_SLICE:
                yield self._set_by(pa.concat_arrays(buffered))
                buffered = []
        if buffered:
            yield self._set_by(pa.concat_arrays(buffered))

    def _set_by(self, hashes: pa.Array) -> pa.Table:
        bits, counts = np.unique(self.bits_of(hashes), return_counts=True)
        return pa.table(
            {"to": bits // self.bits_per_slice, "bit": bits, "twice": counts > 1}
        )


def _find_bits_set_twice(set_bits: pa.Table) -> Iterator[pa.Table]:
    bits, is_set_twice = arrays.columns_of(set_bits, "bit", "twice")
    distinct_bits, counts = np.unique(bits, return_counts=True)
    yield pa.table({"bit": np.union1d(distinct_bits[counts > 1], bits[is_set_twice])})
