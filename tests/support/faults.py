"""Context managers for injecting failures, counting written rows and overriding Spark config."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from barwright.store import Store, Table, TableSpec


@contextmanager
def stopped_before_commit(spec: TableSpec, after: int = 0) -> Iterator[None]:
    """Inject a failure between a table's write and its commit, and assert that the block raises.

    The first `after` changes are committed normally.
    """
    original_commit, changes = Table._commit, []

    def failing_commit(table: Table, **fields: object) -> None:
        if table.spec is spec and fields:
            changes.append(fields)
            if len(changes) > after:
                raise RuntimeError("stopped by the test")
        original_commit(table, **fields)

    with patch.object(Table, "_commit", failing_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def counting_written_rows(store: Store) -> Iterator[Counter[str]]:
    """Count the rows written to each table of a local store. The counter is populated on exit."""
    root, row_counts = Path(store.location), Counter()
    existing_files = set(root.glob("*/data/**/*.parquet"))
    yield row_counts
    for file in set(root.glob("*/data/**/*.parquet")) - existing_files:
        row_counts[file.relative_to(root).parts[0]] += pq.read_metadata(file).num_rows


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
