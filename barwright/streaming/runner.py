"""Helpers for reading landing folders as streams and running a job on each micro-batch."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barwright.store import Store

MAX_BATCH_BYTES = 16 * 2**30


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a folder as a stream.

    Regardless of backlog, each micro-batch holds at most `max_batch_bytes`, or a single file.
    """
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(folder)


def land_in_batches(
    archive: DataFrame, arrival_col: str, folder: str, n_batches: int
) -> Iterator[int]:
    """Replay an archive into a landing folder in `arrival_col` order, yielding after each batch."""
    probabilities = [batch_index / n_batches for batch_index in range(1, n_batches)]
    bounds = archive.approxQuantile(arrival_col, probabilities, 0.01) or [0] * len(
        probabilities
    )
    for batch_index, (lower, upper) in enumerate(
        pairwise([-math.inf, *bounds, math.inf])
    ):
        batch = archive.filter(
            (F.col(arrival_col) > lower) & (F.col(arrival_col) <= upper)
        )
        batch.write.parquet(folder, mode="append", compression="zstd")
        yield batch_index


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, resuming from the store's checkpoint for `name`.

    If `every` is a trigger interval such as '1 minute', the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", f"{store.location}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
