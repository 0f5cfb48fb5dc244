"""Audits of the stored bars, the provider's feed and the stored forecasts."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import (
    bar_audits,
    forecast_audits,
    frames,
    prices,
    revisions,
    sessions,
)
from barwright.operators.normalize import get_valid_bars
from barwright.queries.scenario import BACKFILL_DAYS
from barwright.sources.inputs import Inputs


def ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's bar count and its lag behind the latest stored date."""
    read = Inputs(spark, folder).read
    return bar_audits.ticker_coverage(read("tickers"), read("ohlcv_daily"))


def blocked_backfills(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickers with older provider history that backfills skip because a bar already exists."""
    read = Inputs(spark, folder).read
    return bar_audits.blocked_backfills(
        read("tickers"), read("ohlcv_daily"), read("provider_bars"), BACKFILL_DAYS
    )


def missing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing trading days, which feature computation silently ignores."""
    read = Inputs(spark, folder).read
    return sessions.missing_sessions(
        read("ohlcv_daily"), read("tickers"), read("market_holidays")
    )


def bar_sanity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bars with null, zero-filled or invalid values."""
    return bar_audits.bar_faults(Inputs(spark, folder).read("ohlcv_daily"))


def adjustment_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find spurious jumps in stored adjusted closes, e.g. from splits that were never restated."""
    read = Inputs(spark, folder).read
    bars = prices.restated_closes(
        read("ohlcv_daily"), read("tickers"), read("corporate_actions")
    )
    return prices.adjustment_breaks(bars)


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find the provider's latest bars that are missing or have different values in the bar table."""
    read = Inputs(spark, folder).read
    return bar_audits.feed_differences(
        read("provider_bars"), read("tickers"), read("ohlcv_daily")
    )


def bar_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revision history of each bar delivered by the provider."""
    return revisions.build_revision_history(
        get_valid_bars(Inputs(spark, folder).read("provider_bars"))
    )


def frame_layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize download column layouts to detect schema drift before it causes zero prices."""
    return frames.summarize_frame_layouts(Inputs(spark, folder).read("provider_frames"))


def forecast_timing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored forecasts that were created too late or don't target the next bar."""
    read = Inputs(spark, folder).read
    return forecast_audits.timing_faults(read("predictions_daily"), read("ohlcv_daily"))


def forecast_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of tickers with a bar that also have a forecast, per model and trading day."""
    read = Inputs(spark, folder).read
    return forecast_audits.forecast_coverage(
        read("predictions_daily"), read("ohlcv_daily")
    )
