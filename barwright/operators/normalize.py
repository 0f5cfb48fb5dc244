"""Normalize raw provider deliveries (one row per bar) into typed daily bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from barwright.days import DayRange
from barwright.functions.dates import leading_date
from barwright.functions.numbers import fits_int64, fill_zero
from barwright.functions.text import first_matching_label
from barwright.schemas import MEASURES, PRICE_COLUMNS, PROVIDER_HEADERS

_STANDARD_NAMES = {"Date": "bar_date"} | {
    header: name for name, header in PROVIDER_HEADERS.items()
}


def standardize_columns(raw_df: DataFrame) -> DataFrame:
    """Rename the provider's headers to the standard delivery column names.

    A two-level header arrives as a struct and is flattened to its first field. For duplicate names
    the first column is kept. Missing measures are added as nulls, and other columns pass through.
    Matching is case-sensitive: an unmapped header that differs from a measure name only in case
    is dropped.
    """
    positional_df = raw_df.toDF(*(f"_{i}" for i in range(len(raw_df.columns))))
    columns: dict[str, Column] = {}
    for i, field in enumerate(raw_df.schema):
        name, column = _STANDARD_NAMES.get(field.name, field.name), F.col(f"_{i}")
        if isinstance(field.dataType, StructType):
            column = column.getField(field.dataType.names[0])
        if name == "bar_date":
            if isinstance(field.dataType, TimestampType):
                raise TypeError(
                    "an instant has no trading day; convert it to exchange time first"
                )
            column = column.cast("string")
        if name in MEASURES:
            columns.setdefault(name, column.cast("double"))
        elif name.lower() not in MEASURES:
            columns.setdefault(name, column)
    for measure in MEASURES:
        columns.setdefault(measure, F.lit(None).cast("double"))
    return positional_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def filter_by_date_range(deliveries: DataFrame, days: DayRange) -> DataFrame:
    """Return the deliveries whose bar date falls within `days`.

    ISO dates sort lexicographically, so the raw column is filtered to allow predicate pushdown.
    """
    raw_date = F.col("bar_date")
    in_range = (raw_date >= days.first.isoformat()) & (raw_date < days.end.isoformat())
    return deliveries.filter(in_range & leading_date(raw_date).isNotNull())


def has_failed() -> Column:
    """Return a predicate that is true if the download failed or its volume does not fit int64."""
    return F.isnotnull("error_text") | ~fits_int64(fill_zero("volume"))


def failure_reason() -> Column:
    """Return the reason a delivery failed, or null if it succeeded."""
    download_error = F.concat(F.lit("download error: "), "error_text")
    return F.coalesce(download_error, F.when(has_failed(), "volume out of range"))


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add the parsed date `dt` and a `status` of 'undated', 'failed' or 'ok' to each delivery.

    Measures are cast as in `get_valid_bars` for 'ok' rows and null otherwise. Duplicates are kept.
    """
    fault_conditions = {"undated": F.isnull("dt"), "failed": has_failed()}
    is_ok = F.col("status") == "ok"
    return (
        deliveries.withColumn("dt", leading_date(F.col("bar_date")))
        .withColumn("status", first_matching_label(fault_conditions, "ok"))
        .withColumns(
            {name: F.when(is_ok, value) for name, value in _cast_measures().items()}
        )
    )


def get_valid_bars(deliveries: DataFrame) -> DataFrame:
    """Return successful deliveries that have a valid date, replacing `bar_date` with `dt`.

    Missing measures are filled with 0 and volume is truncated to an integer. Duplicates are kept.
    """
    return (
        deliveries.filter(~has_failed())
        .withColumns({"dt": leading_date(F.col("bar_date")), **_cast_measures()})
        .filter(F.isnotnull("dt"))
        .drop("bar_date", "error_text")
    )


def get_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the raw deliveries that `get_valid_bars` excludes, with a rejection `reason`."""
    date_error = F.when(leading_date(F.col("bar_date")).isNull(), "unreadable date")
    with_reason = deliveries.withColumn(
        "reason", F.coalesce(date_error, failure_reason())
    )
    return with_reason.filter(F.isnotnull("reason"))


def _cast_measures() -> dict[str, Column]:
    prices = {price: fill_zero(price) for price in PRICE_COLUMNS}
    return {**prices, "volume": fill_zero("volume").try_cast("long")}
