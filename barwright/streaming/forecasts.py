"""Streaming jobs that generate and evaluate forecasts as bars arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.models.examples import Model, can_forecast
from barwright.operators import merge
from barwright.operators.constraints import is_valid_forecast
from barwright.operators.features import FEATURE_INPUTS, compute_recent_features
from barwright.operators.joins import broadcast_if_small
from barwright.operators.normalize import get_valid_bars
from barwright.operators.symbols import with_symbols
from barwright.operators.views import PUBLIC_COLUMN_NAMES, absolute_error
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import run_concurrently
from barwright.schemas import DELIVERY_KEY, FEATURES, FORECAST_KEY
from barwright.store import Store, tables
from barwright.streaming import runner

_RECENT_BAR_COLUMNS = ("dt", "seq", *FEATURE_INPUTS)
_TICKER_DATE_KEY = ("ticker", "date")


def start_live_forecasts(
    store: Store, deliveries: DataFrame, model: Model, every: str | None = None
) -> StreamingQuery:
    """Maintain a forecast from each symbol's latest bar, bootstrapping from the stored bars.

    Bars are never deleted, so those older than a symbol's long lookback window are never needed
    again. That window is stored with each forecast, so micro-batches never read the bar table.
    """
    spec = tables.LIVE_FORECASTS
    if not store.table(spec).exists:
        stored_bars = with_symbols(store.read(tables.BARS), store.read(tables.TICKERS))
        store.table(spec).replace_all(_forecast_from_recent_bars(stored_bars, model))

    def process_batch(batch: DataFrame) -> None:
        incoming_bars = checkpointed(merge.last_per_key(batch, DELIVERY_KEY))
        symbols = broadcast_if_small(incoming_bars.select("symbol"))
        affected_forecasts = store.read(spec).join(symbols, "symbol", "left_semi")
        existing_bars = affected_forecasts.select("symbol", F.inline("recent_bars"))
        bars = merge.upsert(existing_bars, incoming_bars, DELIVERY_KEY, newer_by="seq")
        store.upsert(spec, _forecast_from_recent_bars(bars, model))

    stream = get_valid_bars(deliveries).select("symbol", *_RECENT_BAR_COLUMNS)
    return runner.start(store, "live_forecasts", stream, process_batch, every)


def live_forecasts(store: Store) -> DataFrame:
    """Return the current forecast for each symbol whose latest bar is eligible for one."""
    return (
        store.read(tables.LIVE_FORECASTS)
        .filter(F.isnotnull("y_pred"))
        .drop("recent_bars")
    )


def start_live_evaluation(
    store: Store, forecasts: DataFrame, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join staged forecasts to actual prices, handling any arrival order and late corrections."""
    combined_stream = forecasts.select(F.struct("*").alias("forecast")).unionByName(
        get_valid_bars(deliveries).select(
            F.struct("symbol", "dt", "seq", "adj_close").alias("bar")
        ),
        allowMissingColumns=True,
    )

    def upsert_forecasts(staged: DataFrame) -> DataFrame:
        latest_forecasts = merge.last_per_key(
            staged.filter(is_valid_forecast()), FORECAST_KEY
        )
        ledger_rows = with_symbols(
            latest_forecasts, store.read(tables.TICKERS)
        ).withColumnsRenamed(PUBLIC_COLUMN_NAMES)
        store.upsert(tables.FORECAST_LEDGER, ledger_rows, newer_by="seq")
        return ledger_rows.select(*_TICKER_DATE_KEY)

    def upsert_prices(bars: DataFrame) -> DataFrame:
        spec = tables.PRICE_LEDGER
        latest_prices = merge.last_per_key(bars, DELIVERY_KEY).toDF(*spec.schema.names)
        store.upsert(spec, latest_prices, newer_by="seq")
        return latest_prices.select(*_TICKER_DATE_KEY)

    def process_batch(batch: DataFrame) -> None:
        forecast_keys, price_keys = run_concurrently(
            store.spark,
            lambda: upsert_forecasts(
                batch.filter(F.isnotnull("forecast")).select("forecast.*")
            ),
            lambda: upsert_prices(batch.filter(F.isnotnull("bar")).select("bar.*")),
        )
        affected_keys = checkpointed(forecast_keys.union(price_keys))
        store.upsert(
            tables.LIVE_EVALUATION, _join_forecasts_to_prices(store, affected_keys)
        )

    return runner.start(store, "live_evaluation", combined_stream, process_batch, every)


def _forecast_from_recent_bars(bars: DataFrame, model: Model) -> DataFrame:
    """Return each symbol's long lookback window, with `y_pred` if its latest bar is eligible."""
    latest_features = (
        compute_recent_features(bars.select("symbol", *_RECENT_BAR_COLUMNS), ["symbol"])
        .groupBy("symbol")
        .agg(
            *(F.max_by(name, "dt").alias(name) for name in ("dt", *FEATURES)),
            F.sort_array(F.collect_list(F.struct(*_RECENT_BAR_COLUMNS))).alias(
                "recent_bars"
            ),
        )
    )
    forecast = F.when(can_forecast(), F.col("y_pred")).alias("y_pred")
    return model.predict(latest_features).select(
        "symbol", "dt", forecast, "recent_bars"
    )


def _join_forecasts_to_prices(store: Store, affected_keys: DataFrame) -> DataFrame:
    """Join the forecast and price ledgers for the affected tickers and dates."""
    scope = store.table(tables.LIVE_EVALUATION).extent_of(affected_keys)
    join_key = [*_TICKER_DATE_KEY]
    lookup_keys = broadcast_if_small(affected_keys)
    forecasts, prices = (
        store.table(ledger).read(scope).join(lookup_keys, join_key, "left_semi")
        for ledger in (tables.FORECAST_LEDGER, tables.PRICE_LEDGER)
    )
    return forecasts.join(prices, join_key).withColumn("abs_error", absolute_error())
