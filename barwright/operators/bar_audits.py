"""Data quality audits of the bar table: coverage, invalid values and provider reconciliation."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.days import DayRange
from barwright.functions.numbers import is_finite, is_priced
from barwright.functions.text import first_matching_label, label_if_true
from barwright.operators.merge import last_per_key
from barwright.operators.normalize import filter_by_date_range, get_valid_bars
from barwright.operators.symbols import with_symbols, with_ticker_ids
from barwright.schemas import BAR_KEY, DELIVERY_KEY, MEASURES, PRICE_COLUMNS


def ticker_coverage(tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each ticker's bar count, date range and lag in days behind the latest stored bar."""
    latest_dt = bars.agg(F.max("dt")).scalar()
    return tickers.join(_get_ticker_date_ranges(bars), "ticker_id", "left").select(
        "ticker_id",
        "symbol",
        F.isnotnull("n_bars").alias("has_bars"),
        F.coalesce("n_bars", F.lit(0)).alias("n_bars"),
        "first_dt",
        "last_dt",
        F.datediff(latest_dt, "last_dt").alias("days_behind"),
    )


def blocked_backfills(
    tickers: DataFrame, bars: DataFrame, deliveries: DataFrame, days: DayRange
) -> DataFrame:
    """Find tickers that a backfill of `days` skips as already loaded, despite older deliveries."""
    stored_ranges = with_symbols(
        _get_ticker_date_ranges(bars), tickers
    ).withColumnsRenamed({"first_dt": "first_stored", "n_bars": "n_stored"})
    delivered_keys = (
        get_valid_bars(filter_by_date_range(deliveries, days))
        .select(*DELIVERY_KEY)
        .distinct()
    )
    return (
        delivered_keys.join(stored_ranges, "symbol")
        .filter(F.col("dt") < F.col("first_stored"))
        .groupBy("ticker_id", "symbol", "first_stored", "n_stored")
        .agg(F.min("dt").alias("first_missed"), F.count("*").alias("n_missed"))
    )


def bar_faults(bars: DataFrame) -> DataFrame:
    """Return one row per bar and `fault`: a missing, zero-filled or invalid value."""

    def any_matches(
        columns: Sequence[str], predicate: Callable[[Column], Column]
    ) -> Column:
        return reduce(operator.or_, (predicate(F.col(name)) for name in columns))

    high, low = F.col("high"), F.col("low")
    has_ohlc = reduce(operator.and_, map(is_priced, ("open", "high", "low", "close")))
    is_out_of_range = any_matches(
        ("open", "close"), lambda price: ~price.between(low, high)
    )
    fault_conditions = {
        "null_measure": any_matches(MEASURES, F.isnull),
        "not_finite": any_matches(PRICE_COLUMNS, lambda price: ~is_finite(price)),
        "zero_price": any_matches(PRICE_COLUMNS, lambda price: price == 0),
        "negative": any_matches(MEASURES, lambda measure: measure < 0),
        "high_below_low": has_ohlc & (high < low),
        "outside_range": has_ohlc & (high >= low) & is_out_of_range,
    }
    fault = F.explode(F.array(label_if_true(fault_conditions))).alias("fault")
    return bars.select(*BAR_KEY, fault, "source").filter(F.isnotnull("fault"))


def feed_differences(
    deliveries: DataFrame, tickers: DataFrame, bars: DataFrame
) -> DataFrame:
    """Find the provider's latest bars that are missing, or stored with `differing` measures."""
    delivered = get_valid_bars(deliveries).select(*DELIVERY_KEY, "seq", *MEASURES)
    latest = with_ticker_ids(last_per_key(delivered, DELIVERY_KEY), tickers)
    stored = bars.select(*BAR_KEY, F.struct(*MEASURES).alias("stored"))

    is_stored = F.isnotnull("stored")
    mismatches = {
        m: is_stored & ~F.col(m).eqNullSafe(F.col(f"stored.{m}")) for m in MEASURES
    }
    differing = F.concat_ws(",", *label_if_true(mismatches))
    missing_conditions = {
        "unknown_symbol": F.isnull("ticker_id"),
        "not_stored": ~is_stored,
    }
    return (
        latest.join(stored, [*BAR_KEY], "left")
        .select(
            *DELIVERY_KEY,
            "seq",
            first_matching_label(missing_conditions, "differs").alias("status"),
            differing.alias("differing"),
        )
        .filter((F.col("status") != "differs") | (F.col("differing") != ""))
    )


def _get_ticker_date_ranges(bars: DataFrame) -> DataFrame:
    return bars.groupBy("ticker_id").agg(
        F.count("*").alias("n_bars"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
