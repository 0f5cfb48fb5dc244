"""Order-insensitive row comparison with a floating-point tolerance."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barwright import schemas

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(rows: Rows) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float values first and then by floats."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, including duplicates. Null and NaN each match only themselves."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if math.isnan(expected):
        return math.isnan(actual)
    return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
