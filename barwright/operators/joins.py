"""Join helpers that handle growing lookup tables and skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from barwright.runtime.scratch import checkpointed

MAX_BROADCAST_BYTES = 8 * 2**20
# Estimated hash table size per value, excluding string contents.
_BYTES_PER_VALUE = 32


def fits_broadcast(columns: StructType) -> Column:
    """Return an aggregate that checks whether these scalar columns fit the broadcast size limit."""
    string_cols = (
        field.name for field in columns if isinstance(field.dataType, StringType)
    )
    string_bytes = sum(
        F.coalesce(F.sum(F.octet_length(name)), F.lit(0)) for name in string_cols
    )
    return (
        F.count("*") * (len(columns) * _BYTES_PER_VALUE) + string_bytes
        <= MAX_BROADCAST_BYTES
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Run a job to check whether a DataFrame of scalar columns is small enough to broadcast."""
    return df.agg(fits_broadcast(df.schema)).first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its estimated size is within the limit."""
    return F.broadcast(df) if is_broadcastable(df) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table for joining to a much larger table.

    A small lookup is broadcast to avoid shuffling the large side. Otherwise the checkpoint enables
    skew join handling: AQE only splits a skewed partition if neither join side has an aggregate.
    """
    return broadcast_if_small(checkpointed(df))


def with_membership(
    rows: DataFrame, members: DataFrame, id_column: str, flag: str
) -> DataFrame:
    """Add a `flag` column showing whether each integer id is in `members`. Null ids never match.

    Member ids are packed into a bitmap of 64-bit words, so up to 64 times as many can be
    broadcast, which avoids shuffling `rows`.
    """
    word_index = F.shiftright(id_column, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_column, 64).cast("int")
    )
    bitmap = members.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_member = F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))
    joined = rows.withColumn("_word", word_index).join(
        materialize_lookup(bitmap), "_word", "left"
    )
    return joined.select(*rows.columns, is_member.alias(flag))
