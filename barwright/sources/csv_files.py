"""Read and write CSV files with the provider's columns. Each file is parsed by its own header."""

from __future__ import annotations

import csv
import io
import re
import zlib
from collections.abc import Iterator
from itertools import zip_longest
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.functions.text import first_matching_label
from barwright.operators.joins import materialize_lookup
from barwright.operators.merge import align_to_schema
from barwright.operators.normalize import standardize_columns
from barwright.runtime.shipping import ship_package
from barwright.schemas import (
    DELIVERIES,
    DOUBLE,
    FRAMES,
    LONG,
    MEASURES,
    PROVIDER_HEADERS,
    STRING,
    struct,
)

CSV_SCHEMA = struct(
    seq=LONG,
    symbol=STRING,
    Date=STRING,
    **dict.fromkeys(PROVIDER_HEADERS.values(), DOUBLE),
)

# Symbols round-trip exactly, even if they contain padding, quotes or line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

# Multiline CSV files are not splittable across tasks, so keep them small.
MAX_RECORDS_PER_FILE = 1_000_000

_DOWNLOAD_FILENAME_PATTERN = re.compile(r"(?P<seq>-?[0-9]{1,19})_(?P<symbol>.*)\.csv")


def write_csv(deliveries: DataFrame, folder: str) -> None:
    """Append successful deliveries to a CSV directory, leaving their values unchanged."""
    (
        deliveries.where(F.col("error_text").isNull())
        .select("seq", "symbol", "bar_date", *MEASURES)
        .toDF(*CSV_SCHEMA.names)
        .write.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE)
        .csv(folder, mode="append")
    )


def read_csv(spark: SparkSession, folder: str, max_columns: int = 24) -> DataFrame:
    """Read all CSV files in `folder` as deliveries, leaving their values unchanged.

    Columns may appear in any order. Extra columns are ignored, duplicate columns resolve to the
    first occurrence, and missing measures are null. A missing `symbol` column defaults to the file
    name, and a missing `seq` to the file modification time plus the row offset. A record becomes a
    failed delivery if it has an unparseable number, or if its file has no `Date` column or may have
    measures beyond `max_columns`.
    """
    raw_schema = struct(**{f"_{index}": STRING for index in range(max_columns + 1)})
    raw_df = spark.read.options(**CSV_OPTIONS | {"header": False}).csv(
        folder, schema=raw_schema
    )
    records = raw_df.select(
        *(f"_metadata.file_{field}" for field in ("path", "name", "modification_time")),
        F.monotonically_increasing_id().alias("place"),
        F.array(*raw_schema.names).alias("cells"),
    )
    column_aliases = {"seq": ["seq"], "symbol": ["symbol"], "Date": ["Date"]}
    column_aliases |= {
        column: [column, measure] for measure, column in PROVIDER_HEADERS.items()
    }
    header = F.min_by("cells", "place")

    def find_column_index(names: list[str]) -> Column:
        matches = F.transform(header, lambda column: column.isin(*names))
        return F.array_position(matches, True).cast("int") - 1

    file_layouts = (
        records.where(F.array_contains("cells", "Date"))
        .groupBy("file_path")
        .agg(
            F.min("place").alias("header_place"),
            F.get(header, max_columns).isNotNull().alias("is_too_wide"),
            *(
                find_column_index(names).alias(column)
                for column, names in column_aliases.items()
            ),
        )
    )
    cells = {column: F.get("cells", F.col(column)) for column in column_aliases}
    measures = {
        column: cells[column].try_cast("double") for column in PROVIDER_HEADERS.values()
    }
    error_conditions = {
        "the file has no Date column": F.isnull("Date"),
        "the file has too many columns": F.col("is_too_wide")
        & (F.least(*measures) < 0),
        **{
            f"unreadable {name}": cells[name].isNotNull() & measures[name].isNull()
            for name in measures
        },
    }
    mtime_seq = F.unix_micros("file_modification_time") * 1000 + F.expr(
        "place - header_place"
    )
    file_stem = F.regexp_replace("file_name", r"\.csv(\.\w+)?$", "")
    symbol = F.when(
        F.col("symbol") >= 0, F.coalesce(cells["symbol"], F.lit(""))
    ).otherwise(file_stem)
    parsed_df = (
        records.join(materialize_lookup(file_layouts), "file_path", "left")
        .where(~cells["Date"].eqNullSafe("Date"))
        .select(
            F.coalesce(cells["seq"].try_cast("long"), mtime_seq, "place").alias("seq"),
            symbol.alias("symbol"),
            cells["Date"].alias("Date"),
            *(value.alias(column) for column, value in measures.items()),
            first_matching_label(error_conditions, None).alias("error_text"),
        )
    )
    return align_to_schema(standardize_columns(parsed_df), DELIVERIES)


def read_provider_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read provider downloads as one row per file, keeping cell values as strings.

    Files must be named `<seq>_<symbol>.csv`, with the symbol percent-encoded. A file that is
    misnamed or isn't valid UTF-8 CSV is returned as a failed download.
    """
    ship_package(spark)
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files.select("path", "content").mapInArrow(_parse_download_batches, FRAMES)


def _parse_download_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        downloads = [_parse_download_file(**file) for file in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(downloads, to_arrow_schema(FRAMES))


def _parse_download_file(path: str, content: bytes) -> dict[str, Any]:
    name = path.rpartition("/")[2]
    match = _DOWNLOAD_FILENAME_PATTERN.fullmatch(name)
    if not (match and -(2**63) <= int(match["seq"]) < 2**63):
        return {
            "seq": -(2**62) - zlib.crc32(name.encode()),
            "error_text": f"misnamed file {name}",
        }
    metadata = {"seq": int(match["seq"]), "symbol": unquote(match["symbol"])}
    try:
        csv.field_size_limit(len(content) + 1)
        records = filter(
            None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        )
        series = [
            {"header": [header], "cells": cells}
            for header, *cells in zip_longest(*records)
        ]
    except (UnicodeError, csv.Error) as error:
        return metadata | {"error_text": f"unreadable file: {error}"}
    null_dates = [None] * len(series[0]["cells"]) if series else []
    dates = next(
        (column["cells"] for column in series if column["header"] == ["Date"]),
        null_dates,
    )
    return metadata | {"bar_dates": dates, "series": series}
