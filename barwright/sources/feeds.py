"""Feeds that supply deliveries to load jobs, from landed files or a live provider."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barwright import schemas
from barwright.days import ONE_DAY, DayRange
from barwright.functions.dates import leading_date
from barwright.operators.ids import assign_unique_ids
from barwright.operators.merge import last_per_key, get_new_rows
from barwright.operators.normalize import filter_by_date_range
from barwright.runtime.files import Location
from barwright.runtime.scratch import checkpointed
from barwright.runtime.shipping import ship_package
from barwright.schemas import DEFAULT_SOURCE, DOUBLE, MEASURES, PROVIDER_HEADERS, STRING

# Downloads a symbol's bars for the half-open range [first, end), indexed by date.
DownloadFn = Callable[..., pd.DataFrame | None]

_DOWNLOAD_SCHEMA = schemas.struct(
    symbol=STRING, bar_date=STRING, **dict.fromkeys(MEASURES, DOUBLE), error_text=STRING
)


class Feed(Protocol):
    """A source of rows that conform to `schemas.DELIVERIES`."""

    def deliveries(self, symbols: DataFrame, days: DayRange) -> DataFrame:
        """Return all deliveries for `symbols` and `days`. Load jobs ignore any extra rows."""


@dataclass(frozen=True)
class LandedFeed:
    """A feed backed by an existing table of deliveries."""

    landed: DataFrame

    def deliveries(self, symbols: DataFrame, days: DayRange) -> DataFrame:
        """Return all landed rows without filtering."""
        return self.landed


def download_from_yfinance(symbol: str, first: date, end: date) -> pd.DataFrame:
    """Download unadjusted daily bars and adjusted close. Executors need the optional `yfinance`."""
    import yfinance

    return yfinance.Ticker(symbol).history(
        start=first, end=end, auto_adjust=False, actions=False
    )


@dataclass(frozen=True)
class LiveFeed:
    """A feed that downloads on the executors and lands results and failures as Parquet.

    `connections` caps concurrent downloads, which providers limit. Symbols are landed in batches
    of about `symbols_per_task` per connection, so little is downloaded again after a task failure
    or interruption. `arguments` optionally holds extra arguments for `download`, keyed by `symbol`.
    """

    landing_folder: str
    download: DownloadFn = download_from_yfinance
    source: str = DEFAULT_SOURCE
    connections: int = 8
    attempts: int = 3
    first_pause_seconds: float = 1.0
    symbols_per_task: int = 100
    arguments: DataFrame | None = None

    def deliveries(self, symbols: DataFrame, days: DayRange) -> DataFrame:
        """Download every symbol once and return the landed rows.

        If the last run for this date range was interrupted, resume it with the remaining symbols.
        A symbol that exhausts its retries produces one error row for each day in `days`.
        """
        spark = symbols.sparkSession
        ship_package(spark)
        runs_path = f"{self.landing_folder}/_runs/{days.first}_{days.last}"
        run_start_ns = int(max(Location(spark, runs_path).names(), default=0))
        if (
            not run_start_ns
            or Location(spark, f"{runs_path}/{run_start_ns}/finished").exists()
        ):
            run_start_ns = time.time_ns()
        progress_path = f"{runs_path}/{run_start_ns}/landed"
        symbols = symbols.select("symbol")
        if Location(spark, progress_path).exists():
            symbols = get_new_rows(
                spark.read.schema(symbols.schema).parquet(progress_path),
                symbols,
                ["symbol"],
            )

        symbols = checkpointed(symbols)
        n_batches = max(
            1, math.ceil(symbols.count() / self.connections / self.symbols_per_task)
        )
        for batch_index in range(n_batches):
            symbol_batch = symbols.where(
                F.pmod(F.xxhash64("symbol"), n_batches) == batch_index
            )
            self._downloaded(symbol_batch, days).write.parquet(
                self.landing_folder, mode="append"
            )
            symbol_batch.write.parquet(progress_path, mode="append")
        Location(spark, f"{runs_path}/{run_start_ns}/finished").create("")
        landed = spark.read.schema(schemas.DELIVERIES).parquet(self.landing_folder)
        return landed.where(F.col("seq") >= run_start_ns)

    def _downloaded(self, symbols: DataFrame, days: DayRange) -> DataFrame:
        if self.arguments is not None:
            symbols = symbols.join(self.arguments, "symbol", "left")
        download = _with_retries(self.download, self.attempts, self.first_pause_seconds)
        downloaded = (
            symbols.repartition(self.connections, "symbol")
            .mapInArrow(
                partial(_fetch_symbols, download=download, days=days), _DOWNLOAD_SCHEMA
            )
            .withColumns(
                {"source": F.lit(self.source), "fetched_at": F.current_timestamp()}
            )
        )
        # A timestamp-based `seq` orders these rows after earlier runs without reading their output.
        return assign_unique_ids(downloaded, "seq", time.time_ns()).select(
            *schemas.DELIVERIES.names
        )


def create_replay_feed(
    landing_folder: str, recorded: DataFrame, days: DayRange
) -> LiveFeed:
    """Create a `LiveFeed` that replays recorded deliveries, for testing a load offline.

    Each symbol returns its latest delivery per day. If any of those failed, its download fails.
    """
    in_range_df = filter_by_date_range(recorded, days).withColumn(
        "dt", leading_date(F.col("bar_date"))
    )
    responses = (
        last_per_key(in_range_df, schemas.DELIVERY_KEY)
        .groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("bar_date", *MEASURES))).alias("bars"),
            F.min_by(
                "error_text", F.when(F.isnotnull("error_text"), F.col("seq"))
            ).alias("error"),
        )
    )
    return LiveFeed(
        landing_folder, _replay_download, attempts=1, arguments=checkpointed(responses)
    )


def _replay_download(
    symbol: str, first: date, end: date, bars: list[dict] | None, error: str | None
) -> pd.DataFrame | None:
    if error is not None:
        raise ConnectionError(error)
    if not bars:
        return None
    pdf = pd.DataFrame(bars).set_index("bar_date").rename(columns=PROVIDER_HEADERS)
    pdf.columns = pd.MultiIndex.from_product([pdf.columns, [symbol]])
    return pdf[(pdf.index >= first.isoformat()) & (pdf.index < end.isoformat())]


def _with_retries(
    download: DownloadFn, max_attempts: int, backoff_seconds: float
) -> DownloadFn:
    def download_with_retries(*args: object, **kwargs: object) -> pd.DataFrame | None:
        for attempt in range(max_attempts - 1):
            try:
                return download(*args, **kwargs)
            except ImportError:
                raise
            except Exception:
                time.sleep(backoff_seconds * 2**attempt)
        return download(*args, **kwargs)

    return download_with_retries


def _fetch_symbols(
    batches: Iterator[pa.RecordBatch], download: DownloadFn, days: DayRange
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_DOWNLOAD_SCHEMA)
    all_dates = [str(days.first + ONE_DAY * offset) for offset in range(days.n_days)]
    for kwargs in chain.from_iterable(batch.to_pylist() for batch in batches):
        symbol = kwargs.pop("symbol")
        try:
            pdf = download(symbol, days.first, days.end, **kwargs)
            if pdf is None or pdf.empty:
                continue
            columns = _extract_bar_columns(pdf)
        except ImportError:
            # A missing client library is a deployment error, not a per-symbol failure.
            raise
        except Exception as error:
            columns = {
                "bar_date": all_dates,
                "error_text": [repr(error)] * len(all_dates),
            }
        n_rows = len(columns["bar_date"])
        null_columns = dict.fromkeys(schema.names, [None] * n_rows)
        yield pa.RecordBatch.from_pydict(
            null_columns | {"symbol": [symbol] * n_rows} | columns, schema
        )


def _extract_bar_columns(pdf: pd.DataFrame) -> dict[str, Sequence]:
    """Extract the date index as local-time strings and the first column for each measure present."""
    headers = list(pdf.columns.get_level_values(0))
    columns = {"bar_date": pdf.index.astype(str).to_numpy()}
    for measure, header in PROVIDER_HEADERS.items():
        indices = [
            index for index, name in enumerate(headers) if name in (header, measure)
        ]
        if indices:
            columns[measure] = pdf.iloc[:, indices[0]].to_numpy(
                "float64", na_value=math.nan
            )
    return columns
