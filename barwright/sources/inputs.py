"""Read Parquet inputs with their declared schemas, and the manually maintained symbol list."""

from __future__ import annotations

from dataclasses import dataclass

import yaml
from pyspark.sql import DataFrame, SparkSession

from barwright import schemas
from barwright.runtime.files import Location
from barwright.runtime.session import create_local_dataframe


@dataclass(frozen=True)
class Inputs:
    """A directory that stores each input as `<name>.parquet`, either a file or a subdirectory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named input."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named input with its schema from `schemas.INPUT_SCHEMAS`."""
        return self.spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
            self.path(name)
        )


def read_symbol_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the symbols to load from a Parquet table or a YAML config file with a `tickers` list.

    YAML entries are read as strings, so `ON` and `005930` aren't coerced to a boolean and a number.
    An empty file or a missing list yields no symbols.
    """
    if not path.endswith((".yaml", ".yml")):
        return spark.read.schema(schemas.SYMBOL_LIST).parquet(path)
    config = yaml.load(Location(spark, path).read_text(), _StringScalarLoader) or {}
    symbols = (config.get("tickers") or []) if isinstance(config, dict) else None
    if not isinstance(symbols, list):
        raise ValueError(f"{path} must list its symbols under the key 'tickers'")
    entries = (
        {"list_pos": index, "symbol": symbol} for index, symbol in enumerate(symbols)
    )
    return create_local_dataframe(spark, entries, schemas.SYMBOL_LIST)


class _StringScalarLoader(yaml.SafeLoader):
    """A YAML loader that reads all non-null scalars as strings."""


for _kind in ("bool", "int", "float", "timestamp"):
    _StringScalarLoader.add_constructor(
        f"tag:yaml.org,2002:{_kind}", yaml.SafeLoader.construct_scalar
    )
