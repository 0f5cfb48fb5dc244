"""Ingestion queries for the symbol list, provider deliveries, downloaded frames and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.days import DayRange
from barwright.functions.dates import leading_date
from barwright.operators import frames, loading, normalize, symbols
from barwright.operators.joins import materialize_lookup
from barwright.plans import loads
from barwright.queries.scenario import BACKFILL_DAYS, CATCH_UP_DAYS, TODAY, SandboxStore
from barwright.runtime.scratch import new_scratch_path
from barwright.schemas import MEASURES
from barwright.sources import csv_files
from barwright.sources.feeds import create_replay_feed
from barwright.sources.inputs import Inputs


def clean_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate the manually maintained symbol list used by all loads."""
    return _load_listed_symbols(Inputs(spark, folder)).select(
        "symbol", "list_pos", "n_entries"
    )


def normalize_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct delivery into a typed bar, or flag it as undated or failed."""
    classified = normalize.classify_deliveries(
        Inputs(spark, folder).read("provider_bars")
    )
    return classified.select("seq", "symbol", "dt", "status", *MEASURES).distinct()


def normalize_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Extract typed bars from every parseable download, regardless of its column layout."""
    return frames.explode_frame_bars(
        frames.parse_frames(Inputs(spark, folder).read("provider_frames"))
    )


def fetch_isolate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each download's validation status. Failures are logged without blocking the rest."""
    store = SandboxStore(spark, folder)
    return frames.summarize_frame_status(
        loads.validate_frames(store, store.inputs.read("provider_frames"))
    )


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the valid bars from both provider layouts, adding ticker ids and provenance."""
    read = Inputs(spark, folder).read
    return frames.union_feeds(
        read("provider_bars"), read("provider_frames"), read("tickers")
    )


def landed_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deliveries to CSV and read back the backfill date range for the listed symbols."""
    inputs = Inputs(spark, folder)
    landing_path = new_scratch_path(spark, "csv")
    csv_files.write_csv(inputs.read("provider_bars"), landing_path)
    records = normalize.filter_by_date_range(
        csv_files.read_csv(spark, landing_path), BACKFILL_DAYS
    )
    listed_records = records.join(
        materialize_lookup(_load_listed_symbols(inputs).select("symbol")),
        "symbol",
        "left_semi",
    )
    return listed_records.select(
        "seq", "symbol", leading_date(F.col("bar_date")).alias("dt"), *MEASURES
    )


def provider_fetch_live(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch two months of deliveries for all listed symbols by replaying recorded responses."""
    inputs = Inputs(spark, folder)
    landing_path = new_scratch_path(spark, "landing")
    feed = create_replay_feed(landing_path, inputs.read("provider_bars"), CATCH_UP_DAYS)
    deliveries = feed.deliveries(_load_listed_symbols(inputs), CATCH_UP_DAYS)
    return deliveries.select("symbol", "bar_date", *MEASURES, "error_text")


def backfill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a backfill and report the outcome for each listed symbol."""
    inputs = Inputs(spark, folder)
    listed_symbols = symbols.with_ticker_ids(
        _load_listed_symbols(inputs).select("symbol"), inputs.read("tickers")
    )
    scope = loading.build_backfill_scope(listed_symbols, inputs.read("ohlcv_daily"))
    deliveries = loading.deduplicate_deliveries(
        inputs.read("provider_bars"), BACKFILL_DAYS
    )
    is_new = F.isnull("ticker_id").alias("is_new")
    report = loading.build_load_report(scope, deliveries)
    return loading.with_total_attempted(
        report.select("symbol", is_new, "status", "rows_attempted")
    )


def daily_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the dates that a daily run with a 7-day lookback would load for each listed symbol."""
    inputs = Inputs(spark, folder)
    date_range = DayRange.daily(TODAY, lookback_days=7)
    scope = _load_listed_symbols(inputs).select("symbol", F.lit(False).alias("skipped"))
    deliveries = loading.deduplicate_deliveries(
        inputs.read("provider_bars"), date_range
    )
    report = loading.build_load_report(scope, deliveries).drop("failed_dates", "reason")
    return loading.with_total_attempted(report)


def _load_listed_symbols(inputs: Inputs) -> DataFrame:
    return symbols.clean_symbols(inputs.read("symbol_universe"))
