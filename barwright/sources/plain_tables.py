"""Publish tables as plain Parquet directories that any tool can read, using a full refresh.

Publishing never deletes files. Part files have fixed names and are overwritten in place, and any
surplus files are rewritten with zero rows. A marker file identifies directories managed this way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.runtime.files import Location, resolve_arrow_path
from barwright.runtime.scratch import checkpointed
from barwright.runtime.shipping import ship_package

PUBLISH_MARKER = "_published"
ROWS_PER_FILE = 2_000_000


def publish_table(rows: DataFrame, folder: str, *order: str) -> DataFrame:
    """Overwrite `folder` with `rows` sorted by `order`, and read the published table back.

    The directory must be new, empty or previously published. The rows are materialized before any
    file is modified, but the write is not atomic, so avoid concurrent reads. Rerun if interrupted.
    """
    spark = rows.sparkSession
    target = Location(rows.sparkSession, folder)
    names = [
        name for name in target.names() if not name.startswith(f"{PUBLISH_MARKER}.")
    ]
    if names and PUBLISH_MARKER not in names:
        raise FileExistsError(f"{folder} holds files that weren't published there")
    rows = checkpointed(rows)
    if not names:
        Location(spark, f"{folder}/{PUBLISH_MARKER}").create("")

    existing_part_ids = (
        int(name.split("-")[1].split(".")[0])
        for name in names
        if name.startswith("part-")
    )
    n_files = 1 + max(rows.count() // ROWS_PER_FILE, *existing_part_ids, 0)
    write = partial(_write_file, folder=target.uri, schema=to_arrow_schema(rows.schema))
    ship_package(spark)
    sorted_df = rows.repartitionByRange(n_files, *order).sortWithinPartitions(*order)
    n_written = sorted_df.mapInArrow(partial(write, first=0), "file string").count()
    if n_written < n_files:
        surplus_parts = spark.range(0, n_files - n_written, 1, n_files - n_written)
        surplus_parts.mapInArrow(
            lambda _: write(iter(()), first=n_written), "file string"
        ).count()
    return spark.read.parquet(folder)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema, first: int
) -> Iterator[pa.RecordBatch]:
    name = f"part-{first + TaskContext.get().partitionId():06d}.parquet"
    filesystem, path = resolve_arrow_path(f"{folder}/{name}")
    table = pa.Table.from_batches((batch.cast(schema) for batch in batches), schema)
    pq.write_table(table, path, filesystem=filesystem)
    yield pa.record_batch({"file": [name]})
