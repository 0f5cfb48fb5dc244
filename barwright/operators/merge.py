"""Deduplicate rows by key and upsert the resulting batch into a target table."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

IS_UPDATE = "is_update"


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Column | str = "seq"
) -> DataFrame:
    """Return the row with the lowest `order` per key. Tied rows must be exact duplicates."""
    return _one_per_key(df, key, order, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Column | str = "seq"
) -> DataFrame:
    """Return the row with the highest `order` per key. Tied rows must be exact duplicates."""
    return _one_per_key(df, key, order, F.max_by)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Column | str,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    # Unlike a ranking window, an aggregate shuffles at most one row per key from each task.
    value_cols = [name for name in df.columns if name not in key]
    if isinstance(order, str):
        return df.groupBy(*key).agg(
            *(agg_fn(name, order).alias(name) for name in value_cols)
        )
    # Use one struct: each aggregate shuffles its own copy of the sort key, and a composite sort
    # key is larger than the value.
    deduped = df.groupBy(*key).agg(agg_fn(F.struct(*value_cols), order).alias("_row"))
    return deduped.select(*key, "_row.*")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema`, adding any missing ones as typed nulls."""
    missing = {
        c.name: F.lit(None).cast(c.dataType) for c in schema if c.name not in df.columns
    }
    return df.withColumns(missing).select(*schema.names)


def get_new_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `source` rows whose key is not in `target`."""
    return source.join(target.select(*key), [*key], "left_anti")


def get_changed_rows(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `source` rows that are new or differ from `target`. Value comparison is null-safe."""
    join_conditions = [
        (
            F.col(f"new.{name}") == F.col(f"old.{name}")
            if name in key
            else F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
        )
        for name in source.columns
    ]
    return source.alias("new").join(target.alias("old"), join_conditions, "left_anti")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    preserve: Collection[str | None] = (),
    newer_by: str | None = None,
) -> DataFrame:
    """Return `target` with the rows of `source` upserted. Source keys must be unique.

    Updates use the source values, including nulls, except for columns in `preserve` or missing
    from the source. If `newer_by` is set, a row is updated only when the target's value in that
    column is null or lower than the source's. Keys containing a null never match.
    """
    return _merged(target, source, key, preserve, newer_by, "full_outer").select(
        *target.columns
    )


def get_upserted_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    preserve: Collection[str | None] = (),
    newer_by: str | None = None,
) -> DataFrame:
    """Return only the rows `upsert` inserts or modifies, flagging the latter with `is_update`."""
    merged = _merged(target, source, key, preserve, newer_by, "right_outer")
    return merged.filter(F.isnull("old") | F.col(IS_UPDATE)).drop("old")


def _merged(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    preserve: Collection[str | None],
    newer_by: str | None,
    how: str,
) -> DataFrame:
    value_cols = [name for name in target.columns if name not in key]
    source_cols = [name for name in value_cols if name in source.columns]
    joined = target.select(*key, F.struct(*value_cols).alias("old")).join(
        source.select(*key, F.struct(*source_cols).alias("new")), [*key], how
    )
    is_insert, should_overwrite = F.isnull("old"), F.isnotnull("new")
    if newer_by:
        old_version = F.col(f"old.{newer_by}")
        new_version = F.col(f"new.{newer_by}")
        should_overwrite &= old_version.isNull() | (new_version > old_version)
    unchanged = (
        f"old.`{name}` <=> new.`{name}`" for name in source_cols if name not in preserve
    )
    is_update = (
        ~is_insert & should_overwrite & ~F.expr(" AND ".join(["true", *unchanged]))
    )

    def merge_column(name: str) -> Column:
        old_value = F.col(f"old.{name}")
        if name not in source_cols:
            return old_value
        use_source = is_insert if name in preserve else should_overwrite
        return F.when(use_source, F.col(f"new.{name}")).otherwise(old_value).alias(name)

    columns = (name if name in key else merge_column(name) for name in target.columns)
    return joined.select(*columns, "old", is_update.alias(IS_UPDATE))
