"""Upsert bars into an external relational database directly from the executors."""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.runtime.scratch import checkpointed
from barwright.runtime.shipping import ship_package
from barwright.schemas import BAR_KEY, DATE, DOUBLE, LONG, PRICE_TYPES, STRING, struct

EXPORT_SCHEMA = struct(
    ticker_id=LONG, dt=DATE, **PRICE_TYPES, volume=LONG, source=STRING
)
SQL_TYPES = {LONG: "BIGINT", DATE: "DATE", DOUBLE: "DOUBLE PRECISION", STRING: "TEXT"}
SQLITE_LOCK_TIMEOUT_SECONDS = 600


@dataclass(frozen=True)
class Database:
    """A bar table in a database that supports `ON CONFLICT`.

    `connect` opens a DB-API connection on an executor, and `placeholder` is that client's bind
    parameter marker. `connections` is the maximum number of concurrent writers.
    """

    connect: Callable[[], Any]
    placeholder: str = "%s"
    table: str = "ohlcv_daily"
    rows_per_statement: int = 1000
    connections: int = 8

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+)?", self.table):
            raise ValueError(f"not a plain table name: {self.table!r}")

    @classmethod
    def at(cls, url: str, **options: Any) -> Database:
        """Build from a `postgresql://` URL (needs `psycopg2`) or a SQLite file on a shared mount."""
        parts = urlparse(url)
        if parts.scheme in ("postgres", "postgresql"):
            return cls(partial(_connect_to_postgres, url), "%s", **options)
        if parts.scheme in ("", "file"):
            Path(parts.path).parent.mkdir(parents=True, exist_ok=True)
            connect = partial(
                sqlite3.connect, parts.path, timeout=SQLITE_LOCK_TIMEOUT_SECONDS
            )
            return cls(connect, "?", **options)
        raise ValueError(f"cannot open a database on {parts.scheme!r}")

    def upsert_bars(self, bars: DataFrame) -> DataFrame:
        """Upsert bars with unique keys, then read those keys back through new connections.

        Each statement is idempotent and committed separately, so task retries are safe. No two
        connections write the same key, so they can't deadlock.
        """
        ship_package(bars.sparkSession)
        self._create_table()
        written_keys = checkpointed(
            bars.select(*EXPORT_SCHEMA.names)
            .withColumn("dt", bars["dt"].cast("string"))
            .repartition(self.connections, *BAR_KEY)
            .sortWithinPartitions(*BAR_KEY)
            .mapInArrow(self._send, "ticker_id long, dt string")
        )
        return checkpointed(written_keys.mapInArrow(self._fetch, EXPORT_SCHEMA))

    def _create_table(self) -> None:
        columns = ", ".join(f"{c.name} {SQL_TYPES[c.dataType]}" for c in EXPORT_SCHEMA)
        key = ", ".join(BAR_KEY)
        with closing(self.connect()) as connection:
            connection.cursor().execute(
                f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}, PRIMARY KEY ({key}))"
            )
            connection.commit()

    def _upsert_statement(self, n_rows: int) -> str:
        names = EXPORT_SCHEMA.names
        row = _format_sql_tuple(self.placeholder, len(names))
        updates = ", ".join(
            f"{name} = excluded.{name}" for name in names if name not in BAR_KEY
        )
        return (
            f"INSERT INTO {self.table} ({', '.join(names)}) VALUES {', '.join([row] * n_rows)} "
            f"ON CONFLICT ({', '.join(BAR_KEY)}) DO UPDATE SET {updates}"
        )

    def _select_statement(self, n_keys: int) -> str:
        # SQLite won't use the index for an IN list of pairs, so also filter on `ticker_id` alone.
        return (
            f"SELECT {', '.join(EXPORT_SCHEMA.names)} FROM {self.table} "
            f"WHERE ticker_id IN {_format_sql_tuple(self.placeholder, n_keys)} "
            f"AND (ticker_id, dt) IN {_format_sql_tuple(_format_sql_tuple(self.placeholder, 2), n_keys)}"
        )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            for page in self._pages(batches):
                cursor.execute(
                    self._upsert_statement(len(page)), list(chain.from_iterable(page))
                )
                connection.commit()
                ticker_ids, dates, *_ = zip(*page)
                yield pa.record_batch({"ticker_id": ticker_ids, "dt": dates})

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(EXPORT_SCHEMA)
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            for keys in self._pages(batches):
                parameters = [
                    *(ticker_id for ticker_id, _ in keys),
                    *chain.from_iterable(keys),
                ]
                cursor.execute(self._select_statement(len(keys)), parameters)
                if arrays := [pa.array(column) for column in zip(*cursor.fetchall())]:
                    yield pa.RecordBatch.from_arrays(arrays, schema.names).cast(schema)

    def _pages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        while page := list(islice(rows, self.rows_per_statement)):
            yield page


def flag_altered_bars(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add `is_altered` to flag exported bars whose database values differ from the source.

    For example, SQLite stores NaN as null. A bar missing from the database has only its key set.
    """
    mismatched_df = source_df.select(target_df.columns).subtract(target_df)
    altered_keys = mismatched_df.select(*BAR_KEY, F.lit(True).alias("is_altered"))
    return target_df.join(altered_keys, [*BAR_KEY], "full").fillna(
        {"is_altered": False}
    )


def _format_sql_tuple(item: str, length: int) -> str:
    return f"({', '.join([item] * length)})"


def _connect_to_postgres(url: str) -> Any:
    import psycopg2

    return psycopg2.connect(url)
