"""A directory of tables, with key-based write operations that keep them consistent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import merge
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import run_concurrently
from barwright.store import checks, tables
from barwright.store.batch import ValidatedBatch
from barwright.store.table import (
    DEFAULT_PARTITION_GRAIN,
    PARTITION_GRAIN_DAYS,
    Table,
    TableSpec,
    detect_partition_grain,
)


class Store:
    """A collection of tables under one root location.

    Every write is atomic and idempotent, so a failed job can be recovered by rerunning it.
    `grain` is the date partition granularity, which is the unit of partition pruning and
    compaction. It only applies to a new store; an existing store keeps its original grain.
    """

    def __init__(
        self, spark: SparkSession, location: str, grain: str = DEFAULT_PARTITION_GRAIN
    ) -> None:
        if grain not in PARTITION_GRAIN_DAYS:
            raise ValueError(
                f"grain must be one of {', '.join(PARTITION_GRAIN_DAYS)}, not {grain!r}"
            )
        self.spark = spark
        self.location = location.rstrip("/")
        self.grain = detect_partition_grain(spark, self.location) or grain

    @property
    def exists(self) -> bool:
        """Whether any table has been created at this location."""
        return detect_partition_grain(self.spark, self.location) is not None

    def table(self, spec: TableSpec) -> Table:
        """Return the table at its latest version."""
        return Table(self.spark, f"{self.location}/{spec.name}", spec, self.grain)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current snapshot. Later writes don't affect the returned DataFrame."""
        return self.table(spec).read()

    def create(self) -> None:
        """Create any of the four core tables that don't exist yet."""
        for spec in tables.CORE_TABLES:
            self.table(spec).create()

    def insert_ignore(
        self, spec: TableSpec, rows: DataFrame, now: datetime | None = None
    ) -> None:
        """Insert rows, skipping existing keys. For sorted input, ids are assigned in sort order."""
        batch = ValidatedBatch.prepare(
            self.table(spec), rows, self._tickers_for(spec), now
        )
        if batch.extent:
            new_rows = merge.get_new_rows(batch.rivals(), batch.rows, spec.key)
            batch.table.write(
                merge.align_to_schema(new_rows, spec.schema), next_id=batch.next_id
            )

    def upsert(
        self,
        spec: TableSpec,
        rows: DataFrame,
        now: datetime | None = None,
        newer_by: str | None = None,
    ) -> DataFrame:
        """Insert new keys and update existing ones, preserving their id and `created_at`.

        With `newer_by`, a row is only updated if the incoming value in that column is greater. Only
        new or changed rows are written. Returns all input rows, without id and `created_at`, so
        that downstream steps don't have to recompute them.
        """
        batch = ValidatedBatch.prepare(
            self.table(spec), rows, self._tickers_for(spec), now
        )
        preserved_cols = (spec.id_column, "created_at")
        if batch.extent:
            changes = merge.get_upserted_rows(
                batch.rivals(), batch.rows, spec.key, preserved_cols, newer_by
            )
            batch.table.write(changes, next_id=batch.next_id)
        return batch.rows.select(
            [name for name in batch.rows.columns if name not in preserved_cols]
        )

    def bulk_load(self, spec: TableSpec, rows: DataFrame) -> None:
        """Load rows with preassigned ids into an empty table. No-op if the table has data.

        Ids must be non-null and unique, and every row must reference a registered ticker.
        """
        table = self.table(spec)
        if not table.read().isEmpty():
            return
        tickers = None if spec is tables.TICKERS else self.read(tables.TICKERS)
        aggregates = [F.max(spec.id_column).alias("highest_id")]
        stats, _ = run_concurrently(
            self.spark,
            lambda: checks.validate_batch(
                spec, rows, tickers, [spec.id_column], aggregates
            ),
            lambda: checks.validate_ids(spec, rows),
        )
        _bulk_load_table(table, rows, stats["highest_id"])

    def load_judged(self, spec: TableSpec, validated_rows: DataFrame) -> None:
        """Bulk load the rows that passed `checks.validate_rows`, without revalidating them."""
        table = self.table(spec)
        rows = validated_rows.filter(F.col("verdict") == "loaded").drop("verdict")
        if table.read().isEmpty():
            _bulk_load_table(table, rows, rows.agg(F.max(spec.id_column)).first()[0])

    def set_aside(self, spec: TableSpec, rows: DataFrame) -> None:
        """Append rejected rows to a quarantine table, deduplicating on `seq` across all writes."""
        table = self.table(spec)
        rows = checkpointed(rows.dropDuplicates(["seq"]))
        min_seq = rows.agg(F.min("seq")).first()[0]
        if min_seq is not None:
            existing_rows = table.read().filter(F.col("seq") >= min_seq)
            table.write(merge.get_new_rows(existing_rows, rows, ["seq"]))

    def _tickers_for(self, spec: TableSpec) -> DataFrame | None:
        return self.read(tables.TICKERS) if spec.checks_ticker else None


def _bulk_load_table(table: Table, rows: DataFrame, max_id: int | None) -> None:
    next_id = max(table.next_id(), (max_id or 0) + 1)
    table.write(merge.align_to_schema(rows, table.spec.schema), next_id=next_id)
