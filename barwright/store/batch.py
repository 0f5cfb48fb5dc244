"""Prepare a batch for merging into a table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators import ids, joins
from barwright.operators.constraints import all_not_null, with_defaults
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import run_concurrently
from barwright.schemas import DEFAULT_SOURCE
from barwright.store import checks
from barwright.store.table import PartitionScope, Table


@dataclass(frozen=True)
class ValidatedBatch:
    """Rows that satisfy their table's constraints, with defaults applied and new ids assigned."""

    table: Table
    rows: DataFrame
    extent: PartitionScope
    next_id: int
    has_few_keys: bool

    @classmethod
    def prepare(
        cls,
        table: Table,
        rows: DataFrame,
        tickers: DataFrame | None,
        now: datetime | None,
    ) -> ValidatedBatch:
        """Checkpoint the rows, then validate them and collect stats in one pass over their keys."""
        spec = table.spec
        input_columns = [
            c for c in spec.schema.names if c in rows.columns and c != spec.id_column
        ]
        staged_df, first_id = run_concurrently(
            table.spark,
            lambda: checkpointed(ids.with_slots(rows.select(input_columns))),
            table.next_id,
        )
        can_broadcast = joins.fits_broadcast(staged_df.select(*spec.key).schema).alias(
            "has_few_keys"
        )
        aggregates = [*table.extent_aggregates(), *ids.slot_aggregates(), can_broadcast]
        stats = checks.validate_batch(
            spec, staged_df, tickers, ids.SLOT_COLUMNS, aggregates
        )

        id_block = ids.IdBlock.measured(stats, first_id)
        defaults = {
            "source": F.lit(DEFAULT_SOURCE),
            "created_at": F.lit(now) if now else F.current_timestamp(),
            spec.id_column: id_block.id_of_slot(),
        }
        prepared_df = with_defaults(staged_df, spec.schema, defaults)
        return cls(
            table,
            prepared_df,
            PartitionScope.measured(stats),
            id_block.end,
            stats["has_few_keys"],
        )

    def rivals(self) -> DataFrame:
        """Return the existing rows whose keys may conflict with the batch.

        If the batch keys fit in a broadcast, a semi join finds exact matches without a shuffle.
        Otherwise, just exclude rows with a null in the key, since any number may share such a key.
        """
        key = [*self.table.spec.key]
        existing_df = self.table.read(self.extent)
        if self.has_few_keys:
            return existing_df.join(
                F.broadcast(self.rows.select(key)), key, "left_semi"
            )
        return existing_df.filter(all_not_null(key))
