"""Per-group aggregates and running sums that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 9


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute per-key aggregates to join back to `df`.

    Adaptive query execution only splits a skewed key if each side of the join has its own shuffle.
    Deriving the key from an aggregate hides the result's existing partitioning from the planner.
    """
    grouped = df.groupBy(F.col(key).alias("_group"))
    return grouped.agg(F.first(key).alias(key), *aggregates).drop("_group")


def exclusive_running_sum(
    weight: Column | str, keys: Sequence[str], *order_by: Column | str
) -> Column:
    """Sum `weight` over the preceding rows in each window partition. Use only for small groups."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight).over(window), F.lit(0))


def with_shuffled_offsets(
    df: DataFrame,
    output_column: str,
    keys: Sequence[str],
    order_hash: Column,
    weight: Column,
) -> DataFrame:
    """Add an exclusive running sum of `weight` per key, with rows ordered by a 64-bit hash.

    To avoid processing a whole key in one task, the hash's leading bits split it into buckets
    (sectors) and sub-buckets (cells). A row's offset is the total weight of the preceding sectors,
    the preceding cells in its sector and the preceding rows in its cell.
    """
    bucketed_df = df.withColumn(
        "_cell", F.shiftright(order_hash, 64 - 2 * _BUCKET_BITS)
    )
    cell_keys = [*keys, "_cell"]
    sector_keys = [*keys, "_sector"]
    cell_weights_df = (
        bucketed_df.groupBy(cell_keys)
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_sector", F.shiftright("_cell", _BUCKET_BITS))
    )
    sector_offsets_df = (
        cell_weights_df.groupBy(sector_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *sector_keys,
            exclusive_running_sum("_weight", keys, "_sector").alias("_before")
        )
    )
    cell_offset = F.col("_before") + exclusive_running_sum(
        "_weight", sector_keys, "_cell"
    )
    cell_offsets_df = cell_weights_df.join(sector_offsets_df, sector_keys).select(
        *cell_keys, cell_offset.alias("_before")
    )
    return (
        bucketed_df.join(cell_offsets_df, cell_keys)
        .withColumn(
            output_column,
            F.col("_before") + exclusive_running_sum(weight, cell_keys, order_hash),
        )
        .drop("_cell", "_before")
    )
