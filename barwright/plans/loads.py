"""Jobs that ingest symbols and bars into the store."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.days import DayRange
from barwright.operators import frames, loading, normalize, symbols
from barwright.operators.constraints import screen_bars
from barwright.operators.joins import is_broadcastable
from barwright.operators.merge import first_per_key
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import run_concurrently
from barwright.schemas import BAR_KEY, DEFAULT_SOURCE, DELIVERY_KEY, MEASURES
from barwright.sources.csv_files import read_provider_files
from barwright.sources.feeds import Feed
from barwright.store import Store, tables

BACKFILL_YEARS = 3

logger = logging.getLogger(__name__)


def register_symbols(store: Store, entries: DataFrame) -> DataFrame:
    """Insert new symbols from the already deduplicated `entries` and return all tickers.

    Ids are assigned in `list_pos` order if that column is present. Existing tickers are never
    updated, even to fill in missing attributes.
    """
    new_entries = entries.join(store.read(tables.TICKERS), "symbol", "left_anti")
    if "list_pos" in entries.columns:
        new_entries = new_entries.orderBy("list_pos")
    store.insert_ignore(tables.TICKERS, new_entries)
    return store.read(tables.TICKERS)


def register_listed_symbols(store: Store, symbol_list: DataFrame) -> DataFrame:
    """Initialize the store, register the listed symbols and return each with its `ticker_id`.

    Fails if any symbol has no id after registration.
    """
    store.create()
    listed = symbols.clean_symbols(symbol_list)
    tickers = register_symbols(store, listed)
    return checkpointed(symbols.resolve_ticker_ids(listed.select("symbol"), tickers))


def backfill(
    store: Store,
    symbol_list: DataFrame,
    feed: Feed,
    today: date | None = None,
    years: int = BACKFILL_YEARS,
) -> DataFrame:
    """Backfill history for listed symbols that have no bars yet and return the load report.

    Symbols with existing bars are not requested. The first delivery of each bar is kept. All bars
    are committed atomically, since later backfills would skip a partially loaded symbol.
    """
    days = DayRange.backfill(today or datetime.now(UTC).date(), years)
    listed = register_listed_symbols(store, symbol_list)
    scope = checkpointed(loading.build_backfill_scope(listed, store.read(tables.BARS)))
    pending_symbols = scope.filter(~F.col("skipped")).drop("skipped")
    deliveries = feed.deliveries(pending_symbols, days)
    if is_broadcastable(pending_symbols):
        # Usually few symbols lack history, so filter early to avoid shuffling other deliveries.
        deliveries = deliveries.join(
            F.broadcast(pending_symbols), "symbol", "left_semi"
        )
    incoming = checkpointed(
        loading.deduplicate_deliveries(deliveries, days, F.min_by).join(
            pending_symbols, "symbol"
        )
    )
    store.insert_ignore(tables.BARS, loading.select_bars_to_load(incoming))
    return _log_load(
        store, "backfill", days, loading.build_load_report(scope, incoming)
    )


def daily_upsert(
    store: Store,
    symbol_list: DataFrame,
    feed: Feed,
    logical_date: date,
    source: str = DEFAULT_SOURCE,
    lookback_days: int = 1,
) -> DataFrame:
    """Upsert the listed symbols' bars for the day before `logical_date` and return the load report.

    The last delivery of each bar overwrites the stored bar, which may have been provisional.
    """
    days = DayRange.daily(logical_date, lookback_days)
    return _upsert_date_range(
        store, "daily", symbol_list, feed, days, source, loading.SYMBOL_GRAIN
    )


def catch_up(
    store: Store,
    symbol_list: DataFrame,
    feed: Feed,
    logical_dates: DayRange,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Apply the daily upserts for all `logical_dates` in one merge and return the load report."""
    days = DayRange.daily(logical_dates.last, lookback_days=logical_dates.n_days)
    return _upsert_date_range(
        store, "catch_up", symbol_list, feed, days, source, loading.DAY_GRAIN
    )


def upsert_frames(
    store: Store,
    symbol_list: DataFrame,
    downloads: DataFrame,
    source: str = DEFAULT_SOURCE,
) -> None:
    """Upsert the listed symbols' bars from parseable downloads and log the failed downloads."""
    listed, parsed = run_concurrently(
        store.spark,
        lambda: register_listed_symbols(store, symbol_list),
        lambda: validate_frames(store, downloads),
    )
    _upsert_frame_bars(
        store, frames.get_latest_frame_bars(parsed).join(listed, "symbol"), source
    )


def load_provider_files(
    store: Store, folder: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Upsert bars from a folder of downloaded CSV files, registering each file's symbol.

    Returns each loaded bar as it is now stored, with `status` 'loaded' and its source `seq` and
    `row_no`. An empty or unreadable file is logged and produces one row with its status and
    `row_no` 0.
    """
    store.create()
    parsed = checkpointed(frames.parse_frames(read_provider_files(store.spark, folder)))
    failed = frames.summarize_frame_status(parsed).filter(F.col("status") != "ok")
    tickers, _ = run_concurrently(
        store.spark,
        lambda: register_symbols(store, parsed.select("symbol").dropna().distinct()),
        lambda: store.set_aside(tables.FAILED_DOWNLOADS, failed),
    )
    latest = checkpointed(
        symbols.resolve_ticker_ids(frames.get_latest_frame_bars(parsed), tickers)
    )
    _upsert_frame_bars(store, latest, source)

    bars = store.table(tables.BARS)
    stored = latest.drop(*MEASURES).join(
        bars.read(bars.extent_of(latest)).drop("seq"), [*BAR_KEY]
    )
    lineage_cols = ("seq", "row_no", "symbol", "status")
    loaded = stored.withColumn("status", F.lit("loaded")).select(
        *lineage_cols, "dt", *MEASURES
    )
    rejected = failed.withColumn("row_no", F.lit(0)).select(*lineage_cols)
    return loaded.unionByName(rejected, allowMissingColumns=True)


def validate_frames(store: Store, downloads: DataFrame) -> DataFrame:
    """Parse the downloads, log failures and return all results, including the failures."""
    parsed = checkpointed(frames.parse_frames(downloads))
    failed = frames.summarize_frame_status(parsed).filter(
        ~F.col("status").isin("ok", "empty")
    )
    store.set_aside(tables.FAILED_DOWNLOADS, failed)
    return parsed


def insert_missing_bars(store: Store, deliveries: DataFrame) -> None:
    """Insert the first valid delivery of each missing bar for registered tickers."""
    valid_bars = normalize.get_valid_bars(deliveries).select(
        *DELIVERY_KEY, "seq", *MEASURES
    )
    earliest = first_per_key(valid_bars, DELIVERY_KEY)
    store.insert_ignore(
        tables.BARS, earliest.join(store.read(tables.TICKERS), "symbol")
    )


def apply_corrections(store: Store, staged: DataFrame) -> None:
    """Upsert typed corrections into the bar table, including nulls, and quarantine invalid ones."""
    validated = screen_bars(staged, store.read(tables.TICKERS))
    run_concurrently(
        store.spark,
        lambda: store.upsert(tables.BARS, validated.accepted),
        lambda: store.set_aside(tables.REJECTED_BARS, validated.rejected),
    )


def _upsert_frame_bars(store: Store, bars: DataFrame, source: str) -> None:
    """Upsert bars without `seq`, since downloads and deliveries use separate sequences."""
    store.upsert(
        tables.BARS, bars.select(*BAR_KEY, *MEASURES, F.lit(source).alias("source"))
    )


def _upsert_date_range(
    store: Store,
    job: str,
    symbol_list: DataFrame,
    feed: Feed,
    days: DayRange,
    source: str,
    grain: tuple[str, ...],
) -> DataFrame:
    listed = register_listed_symbols(store, symbol_list)
    deliveries = feed.deliveries(listed, days)
    latest = loading.deduplicate_deliveries(deliveries, days, F.max_by, grain)
    incoming = checkpointed(latest.join(listed, "symbol"))
    store.upsert(
        tables.BARS,
        loading.select_bars_to_load(incoming).withColumn("source", F.lit(source)),
    )
    report = loading.build_load_report(
        listed.withColumn("skipped", F.lit(False)), incoming
    )
    return _log_load(store, job, days, report)


def _log_load(store: Store, job: str, days: DayRange, report: DataFrame) -> DataFrame:
    audit_cols = {
        "job": F.lit(job),
        "logged_at": F.current_timestamp(),
        "first_day": F.lit(days.first),
        "last_day": F.lit(days.last),
    }
    store.table(tables.LOAD_LOG).write(report.withColumns(audit_cols))
    logger.info(
        "%s of %s is done; see %s for each symbol", job, days, tables.LOAD_LOG.name
    )
    return report
