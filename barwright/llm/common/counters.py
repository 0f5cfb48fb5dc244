"""Corpus-wide counts aggregated into a fixed-size array."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.common.texts import text_batch_slices
from barwright.runtime.shipping import ship_package

_BLOCK_SCHEMA = "first long, n_bytes long, content binary"
_SLOTS_PER_BLOCK = 2**15


def count_slots(
    texts_df: DataFrame,
    slot_fn: Callable[[pa.Array], np.ndarray],
    n_slots: int,
    fan_in: int = 1024,
) -> np.ndarray:
    """Count how often `slot_fn` returns each of the `n_slots` indices across a text column.

    Each partition builds its own count array. The arrays are summed block by block in a two-level
    tree aggregation: first over groups of `fan_in` partitions, then over the subtotals. Tasks
    accumulate blocks incrementally, so each holds at most one array regardless of partition count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for batch in batches:
            for batch_slice in text_batch_slices(batch[0]):
                np.add.at(counts, slot_fn(batch[0][batch_slice]), 1)
        for first in range(0, n_slots, _SLOTS_PER_BLOCK):
            if (block := counts[first : first + _SLOTS_PER_BLOCK]).any():
                yield _compress_block(first, block)

    ship_package(texts_df.sparkSession)
    partition_group = F.floor(F.spark_partition_id() / fan_in)
    blocks_df = texts_df.mapInArrow(count_partition, _BLOCK_SCHEMA).withColumn(
        "lane", partition_group
    )
    subtotals_df = blocks_df.repartition("first", "lane").mapInArrow(
        _sum_blocks, _BLOCK_SCHEMA
    )
    totals_df = subtotals_df.repartition("first").mapInArrow(_sum_blocks, _BLOCK_SCHEMA)

    total_counts = np.zeros(n_slots, np.int64)
    for first, block in _decompress_blocks(totals_df.toArrow().to_batches()):
        total_counts[first : first + len(block)] = block
    return total_counts


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for first, block in _decompress_blocks(batches):
        totals[first] += block
    return starmap(_compress_block, totals.items())


def _compress_block(first: int, block: np.ndarray) -> pa.RecordBatch:
    compressed = pa.compress(block.tobytes(), "zstd", asbytes=True)
    return pa.record_batch(
        {"first": [first], "n_bytes": [block.nbytes], "content": [compressed]}
    )


def _decompress_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            decompressed = pa.decompress(
                row["content"], row["n_bytes"], "zstd", asbytes=True
            )
            yield row["first"], np.frombuffer(decompressed, np.int64)
