"""Queries that run the bar load and correction jobs and return the resulting stored data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators.constraints import screen_bars
from barwright.operators.symbols import TICKER_ATTRIBUTES
from barwright.plans import loads, maintenance, training_table
from barwright.queries import scenario
from barwright.queries.scenario import (
    BAR_VALUE_COLUMNS,
    TODAY,
    TRAINING_VALUE_COLUMNS,
    SandboxStore,
)
from barwright.runtime.files import Location
from barwright.runtime.scratch import new_scratch_path
from barwright.sources.database import Database, flag_altered_bars
from barwright.sources.feeds import LandedFeed
from barwright.sources.inputs import Inputs
from barwright.store import TableSpec
from barwright.store.tables import BARS, CORE_TABLES, FORECASTS, TICKERS, TRAINING


def ticker_register(spark: SparkSession, folder: str) -> DataFrame:
    """Register new symbols from the symbol list and return the ticker table."""
    store = SandboxStore(spark, folder, TICKERS)
    loads.register_listed_symbols(store, _read_symbol_list(store))
    is_new = F.isnull("kept_id").alias("is_new")
    return store.with_kept_ids(TICKERS).select(
        "symbol", "ticker_id", *TICKER_ATTRIBUTES, is_new
    )


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill three years for each listed symbol without bars and return the bar table."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    loads.backfill(store, _read_symbol_list(store), _create_feed(store), TODAY)
    return store.by_symbol(store.read(BARS), *BAR_VALUE_COLUMNS)


def daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the previous day's bars and return the bar table."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    loads.daily_upsert(store, _read_symbol_list(store), _create_feed(store), TODAY)
    return store.by_symbol(store.with_kept_ids(BARS), *BAR_VALUE_COLUMNS, "kept_id")


def daily_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up on two months of daily loads in one batch and return the bar table."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    loads.catch_up(
        store, _read_symbol_list(store), _create_feed(store), scenario.CATCH_UP_DAYS
    )
    return store.by_symbol(store.read(BARS), *BAR_VALUE_COLUMNS)


def first_run_to_training(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty store, run one daily load, then build and return the training table."""
    store = SandboxStore(spark, folder)
    symbol_list = _read_symbol_list(store)
    feed = _create_feed(store)
    loads.backfill(store, symbol_list, feed, scenario.FIRST_RUN_DAY)
    loads.daily_upsert(store, symbol_list, feed, TODAY)
    training_table.build_training_table(store)
    return store.by_symbol(store.read(TRAINING), *TRAINING_VALUE_COLUMNS)


def frames_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert bars from the listed symbols' parseable downloads and return the bar table."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    loads.upsert_frames(
        store, _read_symbol_list(store), store.inputs.read("provider_frames")
    )
    return store.by_symbol(store.read(BARS), *BAR_VALUE_COLUMNS)


def bars_insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing bars from all deliveries and return the table. Existing bars are unchanged."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    loads.insert_missing_bars(store, store.inputs.read("provider_bars"))
    return store.with_kept_ids(BARS).select("ticker_id", *BAR_VALUE_COLUMNS, "kept_id")


def bars_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the valid staged corrections and return the bar table."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    loads.apply_corrections(store, store.inputs.read("staged_bars"))
    return store.with_kept_ids(BARS).select("ticker_id", *BAR_VALUE_COLUMNS, "kept_id")


def bars_database_export(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the valid staged bars into a SQLite file in the shared folder and read them back."""
    read = Inputs(spark, folder).read
    database = Database.at(
        Location(spark, f"{new_scratch_path(spark, 'export')}/bars.sqlite").uri
    )
    valid_bars = screen_bars(read("staged_bars"), read("tickers")).accepted
    return flag_altered_bars(database.upsert_bars(valid_bars), valid_bars)


def store_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load a new store, rerun its initialization and summarize each core table."""
    store = SandboxStore(spark, folder)
    seed_tables = (TICKERS, BARS, FORECASTS)
    maintenance.bulk_load(
        store, {spec.name: store.inputs.read(spec.name) for spec in seed_tables}
    )
    store.create()

    def summarize_table(spec: TableSpec) -> DataFrame:
        df = store.read(spec).drop("seq")
        date_col = F.col("dt") if "dt" in df.columns else F.lit(None).cast("date")
        return df.agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.count("*").alias("n_rows"),
            F.count_distinct("ticker_id").alias("n_tickers"),
            F.min(date_col).alias("first_dt"),
            F.max(date_col).alias("last_dt"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, CORE_TABLES))


def _read_symbol_list(store: SandboxStore) -> DataFrame:
    return store.inputs.read("symbol_universe")


def _create_feed(store: SandboxStore) -> LandedFeed:
    return LandedFeed(store.inputs.read("provider_bars"))
