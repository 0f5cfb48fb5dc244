"""Helpers for the operators' standard input columns and for passthrough columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.runtime.scratch import new_scratch_path

MAX_RANK = 2**63 - 1


def id_to_rank(id_column: str = "doc_id") -> Column:
    """Convert an ID column to a numeric sort key with nulls last."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(MAX_RANK))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared scratch directory and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


class PassthroughColumns:
    """Gives the caller's columns temporary positional aliases to avoid name collisions."""

    def __init__(self, docs: DataFrame, without: Iterable[str] = ()) -> None:
        self._docs = docs
        self._numbers = [f"_{i}" for i in range(len(docs.columns))]
        excluded = {name.lower() for name in without}
        alias_pairs = zip(self._numbers, docs.columns)
        self._names = {
            alias: name for alias, name in alias_pairs if name.lower() not in excluded
        }

    def number_of(self, name: str) -> str:
        """Return the temporary alias of a passthrough column, given its lowercase name."""
        return next(
            alias for alias, original in self._names.items() if original.lower() == name
        )

    def beside(self, **inputs: Column) -> DataFrame:
        """Select the aliased passthrough columns, followed by the operator's `inputs`."""
        aliased_df = self._docs.select("*", *inputs.values()).toDF(
            *self._numbers, *inputs
        )
        return aliased_df.select(*self._names, *inputs)

    def restored(self, rows: DataFrame, *result_columns: Column | str) -> DataFrame:
        """Select the passthrough columns under their original names, then `result_columns`."""
        selected_df = rows.select(*self._names, *result_columns)
        return selected_df.toDF(
            *self._names.values(), *selected_df.columns[len(self._names) :]
        )
