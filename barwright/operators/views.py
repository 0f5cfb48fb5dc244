"""Forecast views for downstream applications and the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.operators.merge import last_per_key
from barwright.operators.prices import get_latest_prices
from barwright.operators.scoring import (
    select_best_models,
    scored_forecasts,
    join_actual_close,
)
from barwright.operators.symbols import with_symbols

# Maps stored forecast columns to the names exposed to consumers.
PUBLIC_COLUMN_NAMES = {
    "id": "forecast_id",
    "target_date": "date",
    "symbol": "ticker",
    "y_pred": "pred_close",
    "model_name": "model",
}
# The only stored forecast columns these views need.
FORECAST_COLUMNS = ("id", "ticker_id", "target_date", "y_pred", "model_name")


def forecasts_by_symbol(
    forecasts: DataFrame, tickers: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return forecasts with their public column names, followed by any `extra_cols`."""
    public_cols = (
        F.col(name).alias(alias) for name, alias in PUBLIC_COLUMN_NAMES.items()
    )
    return with_symbols(forecasts, tickers).select(*public_cols, *extra_cols)


def absolute_error() -> Column:
    """Return the absolute difference between `pred_close` and `true_close`."""
    return F.abs(F.col("pred_close") - F.col("true_close"))


def evaluate_forecasts(
    forecasts: DataFrame, bars: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Compare forecasts with the close on their exact target date, dropping unmatched forecasts."""
    joined = forecasts_by_symbol(
        join_actual_close(forecasts, bars), tickers, "true_close"
    )
    price_cols = ("pred_close", "true_close", absolute_error().alias("abs_error"))
    return joined.select("forecast_id", "date", "ticker", *price_cols, "model")


def build_dashboard(
    tickers: DataFrame,
    bars: DataFrame,
    forecasts: DataFrame,
    paired: DataFrame | None = None,
) -> DataFrame:
    """Return every ticker with its latest price, best model and that model's latest forecast.

    Pass an existing `join_actual_close` result as `paired` to avoid repeating the join.
    """
    join_keys = ["ticker_id", "model_name"]
    latest_forecasts = last_per_key(
        forecasts.select(*join_keys, "target_date", "y_pred", "id"),
        join_keys,
        order=F.struct("target_date", "id"),
    )
    scored = scored_forecasts(forecasts if paired is None else paired, bars)
    best_forecasts = select_best_models(scored).join(latest_forecasts, join_keys)
    return (
        tickers.join(get_latest_prices(bars), "ticker_id", "left")
        .join(best_forecasts, "ticker_id", "left")
        .select(
            *("ticker_id", "symbol", "name", "last_dt", "last_price"),
            F.col("model_name").alias("best_model"),
            *("rmse", "target_date", "y_pred"),
        )
    )
