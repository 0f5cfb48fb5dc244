"""Unique, not-null and ticker foreign key constraints, and column defaults, for DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.functions.numbers import is_finite
from barwright.functions.text import first_matching_label
from barwright.operators.merge import last_per_key
from barwright.schemas import BAR_KEY, FORECAST_KEY


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(operator.and_, map(F.isnotnull, columns), F.lit(True))


def with_known_ticker(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add a `known_ticker` flag indicating whether the row's `ticker_id` is registered."""
    known_tickers = tickers.select("ticker_id", F.lit(True).alias("known_ticker"))
    return df.join(known_tickers, "ticker_id", "left").fillna({"known_ticker": False})


def with_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str | None, Column]
) -> DataFrame:
    """Select and cast the `schema` columns, using `defaults` for those missing from `df`.

    Missing columns with no default are omitted. Existing nulls are preserved.
    """
    exprs = {**defaults, **{name: F.col(name) for name in df.columns}}
    return df.select(
        *(
            exprs[c.name].cast(c.dataType).alias(c.name)
            for c in schema
            if c.name in exprs
        )
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `n_rows`, ignoring keys that contain a null."""
    key_counts = (
        df.filter(all_not_null(key)).groupBy(*key).agg(F.count("*").alias("n_rows"))
    )
    return key_counts.filter(F.col("n_rows") > 1)


def count_nulls(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return `n_rows`, `n_null` and a `passed` flag for each required column, in a single scan."""
    null_counts = (F.count_if(F.isnull(name)).alias(name) for name in required_columns)
    return (
        df.agg(F.count("*").alias("n_rows"), *null_counts)
        .unpivot("n_rows", [*required_columns], "column_name", "n_null")
        .select(
            "column_name", "n_rows", "n_null", (F.col("n_null") == 0).alias("passed")
        )
    )


def find_unknown_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the unregistered ticker IDs in `df` with their row count and `dt` range."""
    return (
        df.filter(F.isnotnull("ticker_id"))
        .groupBy("ticker_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .join(tickers, "ticker_id", "left_anti")
    )


@dataclass(frozen=True)
class ValidationResult:
    """A staged batch split into the latest valid row per key and rejected rows with a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def screen_bars(staged: DataFrame, tickers: DataFrame) -> ValidationResult:
    """Validate that staged bars have a date and a known ticker. Measures are not checked."""
    return _validate_batch(
        staged, tickers, BAR_KEY, {f"null_{c}": F.isnull(c) for c in BAR_KEY}
    )


def screen_forecasts(staged: DataFrame, tickers: DataFrame) -> ValidationResult:
    """Validate staged forecasts: non-null key and `dt`, known ticker and finite `y_pred`."""
    return _validate_batch(staged, tickers, FORECAST_KEY, _forecast_reject_conditions())


def is_valid_forecast() -> Column:
    """Check whether a staged forecast passes row-level validation, without the ticker lookup."""
    return first_matching_label(_forecast_reject_conditions(), None).isNull()


def _forecast_reject_conditions() -> dict[str, Column]:
    null_checks = {f"null_{c}": F.isnull(c) for c in (*FORECAST_KEY, "dt", "y_pred")}
    return {**null_checks, "y_pred_not_finite": ~is_finite("y_pred")}


def _validate_batch(
    staged: DataFrame,
    tickers: DataFrame,
    key: Sequence[str],
    reject_conditions: Mapping[str, Column],
) -> ValidationResult:
    valid_df = staged.filter(first_matching_label(reject_conditions, None).isNull())
    accepted_df = (
        last_per_key(valid_df, key).drop("seq").join(tickers, "ticker_id", "left_semi")
    )
    reason = first_matching_label(
        {**reject_conditions, "unknown_ticker": ~F.col("known_ticker")}, None
    )
    checked_df = with_known_ticker(staged, tickers).select(
        *staged.columns, reason.alias("reason")
    )
    return ValidationResult(accepted_df, checked_df.filter(F.isnotnull("reason")))
