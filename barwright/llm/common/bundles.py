"""Batched shuffles for records too small and numerous to be individual Spark rows.

With only a few bytes per word of a corpus, row overhead would dominate. Each task therefore packs
its records for one group into a bundle: a single row holding a compressed Arrow batch. Spark
groups and shuffles these rows. With very many groups, a multi-stage shuffle keeps the bundles
large; see `ShuffleRouter`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.llm.common import arrays
from barwright.llm.common.texts import text_batch_slices
from barwright.runtime.scratch import checkpointed
from barwright.runtime.shipping import ship_package

SHARD_BYTES = 16 * 2**20
FAN_OUT = 4096

# A step yields tables of records. If they are shuffled, column `to` holds the destination group.
Step = Callable[..., Iterable[pa.Table]]

_BUNDLE_SCHEMA = "group long, sender long, n_bytes long, records binary"
_BUNDLE_ARROW_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "sender": pa.int64(),
        "n_bytes": pa.int64(),
        "records": pa.binary(),
    }
)
_SENDER = pa.field("sender", pa.int64())
_RECEIVER = pa.field("receiver", pa.int64())
_COMPRESSION_LEVEL = 3


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records among about `n_groups` groups, each writing to at most `fan_out` groups.

    In a direct all-to-all shuffle, the bundle count would grow quadratically with corpus size
    until each bundle held one record. Records are instead partitioned one digit at a time, as in
    a radix sort: each relay's group ID uses one more digit of the receiver hash and one fewer of
    the sender hash. The result is independent of `fan_out`. By default, one relay stage supports
    16 million groups.
    """

    n_groups: int = 1
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def n_relays(self) -> int:
        """The number of intermediate relay stages, each of which costs one shuffle."""
        return next(n for n in count() if self.fan_out ** (n + 1) >= self.n_groups)

    def sent(
        self, tables: Iterable[pa.Table], schema: pa.Schema, sender: int
    ) -> Iterator[pa.RecordBatch]:
        """Bundle records for the first hop toward their destination `to`. Runs inside a task."""
        if not self.n_relays:
            yield from _serialize_bundles(tables, schema, sender)
            return
        for table in filter(len, tables):
            tagged = (
                table.select(schema.names)
                .append_column(_SENDER, [np.full(len(table), sender)])
                .append_column(_RECEIVER, table["to"].cast(_RECEIVER.type))
            )
            yield from _serialize_bundles(
                self._forwarded(tagged, 0), self._schema_at(0, schema), sender
            )

    def delivered(self, df: DataFrame, schema: pa.Schema) -> Bundles:
        """Shuffle the bundle rows produced by `sent` through all relay stages."""
        bundles = Bundles(df, self._schema_at(0, schema))
        for hop in range(1, self.n_relays + 1):
            forward = partial(self._forwarded, stop=hop)
            bundles = bundles.grouped(forward, self._schema_at(hop, schema))
        return bundles.routed(self)

    def _schema_at(self, stop: int, schema: pa.Schema) -> pa.Schema:
        if stop < self.n_relays:
            return schema.append(_SENDER).append(_RECEIVER)
        return schema.append(_SENDER) if self.n_relays else schema

    def _forwarded(self, records: pa.Table, stop: int) -> Iterator[pa.Table]:
        src_ids, dest_ids = arrays.columns_of(records, "sender", "receiver")
        if stop < self.n_relays:
            radix = ceil(self.n_groups ** (1 / (self.n_relays + 1)))
            n_dest_buckets = radix ** (stop + 1)
            n_src_buckets = radix ** (self.n_relays - stop)
            dest_hash, src_hash = (
                arrays.mix64(ids.astype(np.uint64)) for ids in (dest_ids, src_ids)
            )
            dest_ids = (
                dest_hash % n_dest_buckets * n_src_buckets + src_hash % n_src_buckets
            )
        yield records.append_column("to", [dest_ids])


@dataclass(frozen=True)
class Bundles:
    """Records with a common schema, bundled by destination and source group.

    `route` determines how the output of subsequent steps is shuffled.
    """

    rows: DataFrame
    schema: pa.Schema
    route: ShuffleRouter = ShuffleRouter()

    @classmethod
    def shards(cls, docs: DataFrame, text_column: str, shard_bytes: int) -> Bundles:
        """Split documents into shards of about `shard_bytes` of text, without a shuffle.

        Shards are checkpointed, so each document's shard and position are stable across retries.
        """
        ship_package(docs.sparkSession)
        schema = to_arrow_schema(docs.schema)

        def shard_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = schema.empty_table()
            for batch in filter(len, batches):
                buffer = pa.concat_tables([buffer, pa.table(batch).cast(schema)])
                *full_shards, remainder = text_batch_slices(
                    buffer[text_column], shard_bytes
                )
                yield from (
                    _build_bundle_batch([0], 0, [_whole(buffer[shard])])
                    for shard in full_shards
                )
                buffer = buffer[remainder]
            if len(buffer):
                yield _build_bundle_batch([0], 0, [_whole(buffer)])

        id_columns = dict.fromkeys(("group", "sender"), F.monotonically_increasing_id())
        return cls(
            docs.mapInArrow(shard_partition, _BUNDLE_SCHEMA).withColumns(id_columns),
            schema,
        ).checkpointed()

    @classmethod
    def from_rows(
        cls,
        df: DataFrame,
        step: Step,
        schema: pa.Schema,
        router: ShuffleRouter = ShuffleRouter(),
    ) -> Bundles:
        """Apply `step` to each partition's Arrow batches and bundle the output."""
        ship_package(df.sparkSession)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return router.sent(step(batches), schema, TaskContext.get().partitionId())

        return router.delivered(
            df.mapInArrow(process_partition, _BUNDLE_SCHEMA), schema
        )

    def routed(self, router: ShuffleRouter) -> Bundles:
        """Return a copy that uses `router` to shuffle the output of subsequent steps."""
        return replace(self, route=router)

    def checkpointed(self) -> Bundles:
        """Return a checkpointed copy, so the records are computed only once."""
        return replace(self, rows=checkpointed(self.rows))

    def each(self, step: Step, schema: pa.Schema) -> Bundles:
        """Apply `step` to each bundle without shuffling the input, and bundle the output."""
        input_schema, router = self.schema, self.route

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, group in enumerate(batch["group"].to_pylist()):
                    records = _deserialize_bundles(batch.slice(i, 1), input_schema)
                    with _release_arrow_memory():
                        yield from router.sent(step(records), schema, group)

        return router.delivered(
            self.rows.mapInArrow(process_partition, _BUNDLE_SCHEMA), schema
        )

    def grouped(self, step: Step, schema: pa.Schema, *others: Bundles) -> Bundles:
        """Apply `step` to each group, cogrouped with `others`, and bundle the output.

        `step` receives one table for this instance and one for each of `others`. Each table has an
        additional `sender` column and is sorted by it.
        """
        router = self.route

        def process_group(group: int, tables: list[pa.Table]) -> pa.Table:
            with _release_arrow_memory():
                return pa.Table.from_batches(
                    router.sent(step(*tables), schema, group), _BUNDLE_ARROW_SCHEMA
                )

        return router.delivered(
            self._applied(process_group, _BUNDLE_SCHEMA, others), schema
        )

    def to_rows(
        self, step: Step, schema: StructType | str, *others: Bundles
    ) -> DataFrame:
        """Apply `step` as in `grouped`, but return its output as regular DataFrame rows."""
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

        def process_group(_: int, tables: list[pa.Table]) -> pa.Table:
            with _release_arrow_memory():
                outputs = (
                    table.select(arrow_schema.names).cast(arrow_schema)
                    for table in step(*tables)
                )
                return pa.concat_tables([arrow_schema.empty_table(), *outputs])

        return self._applied(process_group, schema, others)

    def _applied(
        self,
        func: Callable[[int, list[pa.Table]], pa.Table],
        output_schema: StructType | str,
        others: tuple[Bundles, ...],
    ) -> DataFrame:
        input_schema = self.schema
        other_schemas = [other.schema for other in others]

        def apply_to_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            return func(key[0].as_py(), [_deserialize_bundles(rows, input_schema)])

        def apply_to_cogroup(
            key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table
        ) -> pa.Table:
            tables = (
                _deserialize_bundles(right.filter(pc.field("kind") == i), s)
                for i, s in enumerate(other_schemas)
            )
            return func(
                key[0].as_py(), [_deserialize_bundles(left, input_schema), *tables]
            )

        if not others:
            return self.rows.groupBy("group").applyInArrow(
                apply_to_group, output_schema
            )
        tagged_dfs = (
            other.rows.withColumn("kind", F.lit(i)) for i, other in enumerate(others)
        )
        grouped_others = reduce(DataFrame.union, tagged_dfs).groupBy("group")
        return (
            self.rows.groupBy("group")
            .cogroup(grouped_others)
            .applyInArrow(apply_to_cogroup, output_schema)
        )


@contextmanager
def _release_arrow_memory() -> Iterator[None]:
    """Release unused Arrow pool memory before and after a step, so NumPy and the JVM can use it."""
    pa.default_memory_pool().release_unused()
    yield
    pa.default_memory_pool().release_unused()


def _whole(records: pa.Table) -> pa.RecordBatch:
    return records.combine_chunks().to_batches()[0]


def _build_bundle_batch(
    groups: Iterable[int], sender: int, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    codec = pa.Codec("zstd", _COMPRESSION_LEVEL)
    sizes = []
    payloads = []
    for batch in batches:
        serialized = batch.serialize()
        sizes.append(serialized.size)
        payloads.append(codec.compress(serialized, asbytes=True))
    return pa.record_batch(
        [groups, [sender] * len(sizes), sizes, payloads], _BUNDLE_ARROW_SCHEMA
    )


def _serialize_bundles(
    tables: Iterable[pa.Table], schema: pa.Schema, sender: int
) -> Iterator[pa.RecordBatch]:
    """Bundle records by the destination column `to`, preserving order within each group."""
    for table in filter(len, tables):
        order = pc.sort_indices(table["to"].combine_chunks())
        groups = table["to"].take(order).to_numpy().astype(np.int64)
        records = _whole(table.select(schema.names).cast(schema)).take(order)
        starts = np.flatnonzero(arrays.run_start_mask(groups))
        batches = map(records.slice, starts, np.diff(starts, append=len(groups)))
        yield _build_bundle_batch(groups[starts], sender, batches)


def _deserialize_bundles(
    rows: pa.Table | pa.RecordBatch, schema: pa.Schema
) -> pa.Table:
    senders, sizes = arrays.columns_of(rows, "sender", "n_bytes")
    order = np.argsort(senders, kind="stable")
    codec = pa.Codec("zstd")
    payloads = [payload.as_buffer() for payload in rows["records"]]
    decompressed = (codec.decompress(payloads[i], sizes[i]) for i in order.tolist())
    batches = [pa.ipc.read_record_batch(buffer, schema) for buffer in decompressed]
    records = pa.Table.from_batches(batches, schema).combine_chunks()
    if _SENDER.name in schema.names:
        return records.sort_by(_SENDER.name)
    record_senders = np.repeat(
        senders[order], np.array([len(batch) for batch in batches], np.int64)
    )
    return records.append_column(_SENDER, [record_senders])
