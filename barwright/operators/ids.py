"""Generate unique ids without moving all rows to a single partition.

Each row is first tagged with a slot: its partition id and row index within that partition. Once a
checkpoint has materialized the slots, an id block covering all of them is reserved and each row
derives its id from its slot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barwright.runtime.scratch import checkpointed

SLOT_COLUMNS = ("_partition", "_place")

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def with_slots(df: DataFrame) -> DataFrame:
    """Add the slot columns. Checkpoint the result, as a task retry may assign different slots."""
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return df.withColumns({"_partition": F.spark_partition_id(), "_place": row_index})


def slot_aggregates() -> list[Column]:
    """Return the aggregates over the slot columns that are needed to size an `IdBlock`."""
    return [
        F.max("_partition").alias("last_partition"),
        F.max("_place").alias("last_place"),
    ]


@dataclass(frozen=True)
class IdBlock:
    """An id range from `start`, sized for `n_partitions` partitions of up to `n_places` rows."""

    start: int
    n_partitions: int
    n_places: int

    @classmethod
    def measured(cls, row: Row, start: int) -> IdBlock:
        """Create a block sized from a row of `slot_aggregates` results."""
        return cls(
            start, (row["last_partition"] or 0) + 1, (row["last_place"] or 0) + 1
        )

    @property
    def end(self) -> int:
        """The exclusive upper bound of the block."""
        return self.start + self.n_partitions * self.n_places

    def id_of_slot(self) -> Column:
        """Return the id for a row's slot. Ids follow row order; smaller partitions leave gaps."""
        return (
            F.col("_partition").cast("long") * self.n_places
            + F.col("_place")
            + self.start
        )


def assign_unique_ids(df: DataFrame, id_column: str, start: int) -> DataFrame:
    """Materialize `df` and assign each row a unique id greater than or equal to `start`."""
    slotted_df = checkpointed(with_slots(df))
    block = IdBlock.measured(slotted_df.agg(*slot_aggregates()).first(), start)
    return slotted_df.select(*df.columns, block.id_of_slot().alias(id_column))
