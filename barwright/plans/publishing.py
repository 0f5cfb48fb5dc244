"""Jobs that rebuild derived tables from the core tables. Each returns the data it wrote.

Tables for external consumers are plain Parquet directories under the `place` path, which defaults
to the store's `published` directory. Features and run outcomes remain store-managed tables.
"""

from functools import partial

from pyspark.sql import DataFrame

from barwright.operators import experiments, features, prices, scoring, views
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import run_concurrently
from barwright.sources.plain_tables import publish_table
from barwright.store import Store, TableSpec
from barwright.store.tables import (
    BARS,
    FEATURES,
    FORECASTS,
    RUN_OUTCOMES,
    RUNS,
    TICKERS,
)

PRICES = "stock_price"
PREDICTIONS = "stock_pred"
EVALUATION = "stock_pred_eval"
DASHBOARD = "dashboard_snapshot"


def publish_all(
    store: Store, actions: DataFrame, place: str | None = None
) -> dict[str, DataFrame]:
    """Publish the four tables for external consumers and return them keyed by name.

    `actions` contains the dividends and splits. Forecasts are read and joined to actual prices
    once, then reused across tables.
    """
    forecasts = checkpointed(store.read(FORECASTS).select(*views.FORECAST_COLUMNS))
    paired = checkpointed(scoring.join_actual_close(forecasts, store.read(BARS)))
    jobs = {
        PRICES: partial(publish_prices, store, actions, place),
        PREDICTIONS: partial(publish_forecasts, store, place, forecasts),
        EVALUATION: partial(publish_evaluation, store, place, paired),
        DASHBOARD: partial(publish_dashboard, store, place, forecasts, paired),
    }
    return dict(zip(jobs, run_concurrently(store.spark, *jobs.values())))


def publish_prices(
    store: Store, actions: DataFrame, place: str | None = None
) -> DataFrame:
    """Publish the stored bars by symbol, with each day's dividend and split."""
    df = prices.price_history(store.read(BARS), store.read(TICKERS), actions)
    return publish_table(df, _get_publish_path(store, place, PRICES), "date", "ticker")


def publish_forecasts(
    store: Store, place: str | None = None, forecasts: DataFrame | None = None
) -> DataFrame:
    """Publish the stored forecasts by symbol. Pass `forecasts` to avoid reading them again."""
    df = views.forecasts_by_symbol(
        _get_or_read_forecasts(store, forecasts), store.read(TICKERS)
    )
    return publish_table(
        df, _get_publish_path(store, place, PREDICTIONS), "date", "forecast_id"
    )


def publish_evaluation(
    store: Store, place: str | None = None, paired: DataFrame | None = None
) -> DataFrame:
    """Publish stored forecasts with their actual close. Pass `paired` to reuse an existing join."""
    forecasts = _get_or_read_forecasts(store, paired)
    df = views.evaluate_forecasts(forecasts, store.read(BARS), store.read(TICKERS))
    return publish_table(
        df, _get_publish_path(store, place, EVALUATION), "date", "forecast_id"
    )


def publish_dashboard(
    store: Store,
    place: str | None = None,
    forecasts: DataFrame | None = None,
    paired: DataFrame | None = None,
) -> DataFrame:
    """Publish each ticker's latest price, best model and latest forecast."""
    forecasts = _get_or_read_forecasts(store, forecasts)
    df = views.build_dashboard(store.read(TICKERS), store.read(BARS), forecasts, paired)
    return publish_table(df, _get_publish_path(store, place, DASHBOARD), "ticker_id")


def publish_features(store: Store) -> DataFrame:
    """Publish the features of every stored bar, without labels."""
    return _overwrite_table(
        store, FEATURES, features.compute_daily_features(store.read(BARS))
    )


def publish_run_outcomes(store: Store) -> DataFrame:
    """Publish each training run with its parameters and realized forecast error."""
    df = experiments.run_outcomes(
        store.read(RUNS), store.read(FORECASTS), store.read(BARS)
    )
    return _overwrite_table(store, RUN_OUTCOMES, df)


def _get_or_read_forecasts(store: Store, forecasts: DataFrame | None) -> DataFrame:
    return store.read(FORECASTS) if forecasts is None else forecasts


def _get_publish_path(store: Store, place: str | None, name: str) -> str:
    return f"{place or store.location + '/published'}/{name}"


def _overwrite_table(store: Store, spec: TableSpec, rows: DataFrame) -> DataFrame:
    table = store.table(spec)
    table.replace_all(rows)
    return table.read()
