"""Constraint checks that run before a batch is written, since Parquet enforces no constraints."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barwright.functions.text import first_matching_label
from barwright.operators.constraints import (
    all_not_null,
    find_duplicate_keys,
    with_known_ticker,
)
from barwright.operators.joins import materialize_lookup, with_membership
from barwright.store.table import TableSpec


class ConstraintError(ValueError):
    """Raised when a batch violates a table constraint. None of its rows are written."""


def validate_batch(
    spec: TableSpec,
    batch: DataFrame,
    tickers: DataFrame | None,
    extra_columns: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> Row:
    """Validate required columns, key uniqueness and, if `tickers` is given, the ticker foreign key.

    The same pass computes and returns `aggregates`, which may use the key and `extra_columns`.
    """
    key_stats = batch.groupBy(*spec.key).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~all_not_null(spec.required)).alias("n_incomplete"),
        *(F.max(name).alias(name) for name in extra_columns),
    )
    n_rows = F.col("n_rows")
    violations = {
        f"lack one of {spec.required}": F.col("n_incomplete"),
        f"share their key {spec.key}": F.when(
            all_not_null(spec.key) & (n_rows > 1), n_rows
        ),
    }
    if tickers is not None:
        key_stats = with_known_ticker(key_stats, tickers)
        is_unknown_ticker = F.isnotnull("ticker_id") & ~F.col("known_ticker")
        violations["have an unknown ticker"] = F.when(is_unknown_ticker, n_rows)
    results = key_stats.agg(*map(F.sum, violations.values()), *aggregates).first()
    errors = [
        f"{count} rows {violation}"
        for violation, count in zip(violations, results)
        if count
    ]
    if errors:
        raise ConstraintError(f"cannot write to {spec.name}: {'; '.join(errors)}")
    return results


def validate_ids(spec: TableSpec, batch: DataFrame) -> None:
    """Validate that a batch's preassigned ids are non-null and unique."""
    validate_batch(
        replace(spec, key=(spec.id_column,), required=(spec.id_column,)), batch, None
    )


def validate_rows(
    spec: TableSpec, rows: DataFrame, tickers: DataFrame | None
) -> DataFrame:
    """Validate rows with preassigned ids individually, unlike the all-or-nothing `validate_batch`.

    The `verdict` column is the first match among 'null_id', 'repeated_id', 'null_value',
    'repeated_key', 'unknown_ticker' and 'loaded'. All rows that share an id or key are rejected.
    """
    flagged = (
        rows
        if tickers is None
        else with_membership(rows, tickers, "ticker_id", "known")
    )
    for flag, key in {
        "repeated_id": [spec.id_column],
        "repeated_key": [*spec.key],
    }.items():
        duplicate_keys = find_duplicate_keys(rows, key).select(
            *key, F.lit(True).alias(flag)
        )
        flagged = flagged.join(materialize_lookup(duplicate_keys), key, "left")
    violations = {
        "null_id": F.isnull(spec.id_column),
        "repeated_id": F.col("repeated_id"),
        "null_value": ~all_not_null(spec.required),
        "repeated_key": F.col("repeated_key"),
        "unknown_ticker": F.lit(False) if tickers is None else ~F.col("known"),
    }
    verdict = first_matching_label(violations, "loaded").alias("verdict")
    return flagged.select(*rows.columns, verdict)
