"""Registry of read-only store reports: audits, model evaluations and views."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from barwright.days import DayRange
from barwright.models import validation
from barwright.models.examples import finite_examples
from barwright.operators import (
    bar_audits,
    features,
    forecast_audits,
    incremental,
    indicators,
    prices,
    scoring,
    sessions,
    trading,
)
from barwright.plans.loads import BACKFILL_YEARS
from barwright.sources.inputs import Inputs
from barwright.store import Store, TableSpec
from barwright.store.tables import BARS, FORECASTS, TICKERS, TRAINING

Operator = Callable[..., DataFrame]


def _chain_operators(first: Operator, second: Operator) -> Operator:
    return lambda *tables: second(first(*tables))


def _find_blocked_backfills_today(
    tickers: DataFrame, bars: DataFrame, deliveries: DataFrame
) -> DataFrame:
    date_range = DayRange.backfill(datetime.now(UTC).date(), BACKFILL_YEARS)
    return bar_audits.blocked_backfills(tickers, bars, deliveries, date_range)


# Maps each report name to (operator, *sources). A source is a store table or an input name.
REPORTS: dict[str, tuple] = {
    "ticker_coverage": (bar_audits.ticker_coverage, TICKERS, BARS),
    "bar_sanity_audit": (bar_audits.bar_faults, BARS),
    "blocked_backfills": (
        _find_blocked_backfills_today,
        TICKERS,
        BARS,
        "provider_bars",
    ),
    "feed_reconciliation": (
        bar_audits.feed_differences,
        "provider_bars",
        TICKERS,
        BARS,
    ),
    "missing_sessions": (sessions.missing_sessions, BARS, TICKERS, "market_holidays"),
    "adjustment_breaks": (
        _chain_operators(prices.restated_closes, prices.adjustment_breaks),
        *(BARS, TICKERS, "corporate_actions"),
    ),
    "stale_training_rows": (incremental.stale_training_rows, TRAINING, BARS),
    "training_strict_warmup": (features.warmed_up_training_rows, BARS),
    "stock_price_view": (prices.price_history, BARS, TICKERS, "corporate_actions"),
    "monthly_bars": (prices.monthly_bars, BARS),
    "technical_indicators": (indicators.recursive_indicators, BARS),
    "ma_crossovers": (indicators.average_crossovers, BARS),
    "volume_spike_leaders": (indicators.volume_spike_leaders, BARS),
    "forecast_timing_audit": (forecast_audits.timing_faults, FORECASTS, BARS),
    "forecast_coverage": (forecast_audits.forecast_coverage, FORECASTS, BARS),
    "model_rmse": (
        _chain_operators(scoring.scored_forecasts, scoring.model_errors),
        FORECASTS,
        BARS,
    ),
    "model_vs_last_price": (scoring.against_last_price, FORECASTS, BARS),
    "forecast_trading_backtest": (trading.trading_backtest, FORECASTS, BARS),
    "walk_forward_backtest": (
        _chain_operators(finite_examples, validation.walk_forward),
        BARS,
    ),
}


def report(store: Store, name: str, inputs: Inputs | None = None) -> DataFrame:
    """Run the named report from `REPORTS`. `inputs` is required for sources outside the store."""
    operator, *sources = REPORTS[name]

    def read_source(source: TableSpec | str) -> DataFrame:
        if isinstance(source, TableSpec):
            return store.read(source)
        if inputs is None:
            raise ValueError(f"{name} needs a folder of inputs with {source}.parquet")
        return inputs.read(source)

    return operator(*map(read_source, sources))
