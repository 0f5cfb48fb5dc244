"""Queries for model training, tuning, backtesting and forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from barwright.models.examples import (
    Settings,
    finite_examples,
    in_split,
    split_examples,
)
from barwright.plans import forecasting, training
from barwright.queries.scenario import TEST_CUTOFF, TODAY, TUNING_FOLDS, SandboxStore
from barwright.runtime.session import create_local_dataframe
from barwright.schemas import DATE, DOUBLE, LABEL, LONG, TRAINING_KEY, struct
from barwright.sources.feeds import LandedFeed
from barwright.sources.inputs import Inputs
from barwright.store.tables import BARS, TICKERS

_HOLDOUT_SCHEMA = struct(
    ticker_id=LONG, asof_date=DATE, y_price_next=DOUBLE, y_pred=DOUBLE
)


def train_ridge_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Train a ridge regression per ticker and return its holdout predictions."""
    store = SandboxStore(spark, folder, BARS)
    examples = training.load_examples(store, TEST_CUTOFF)
    models = training.train_ticker_ridges(store, examples)
    forecasts = models.predict(examples.filter(in_split("test")))
    return forecasts.select(*TRAINING_KEY, "n_train", LABEL, "y_pred")


def train_boosted_trees_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Train boosted trees per ticker and return their in-sample and holdout predictions."""
    store = SandboxStore(spark, folder, BARS)
    examples = training.load_examples(store, TEST_CUTOFF)
    models = training.train_ticker_trees(store, examples)
    forecasts = models.predict(examples.filter(in_split("train", "test")))
    return forecasts.select(*TRAINING_KEY, "split", LABEL, "y_pred")


def predict_next_close(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each ticker's next-session forecast from a saved ridge model."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    holidays = store.inputs.read("market_holidays")
    return forecasting.refit_and_forecast(store, holidays).drop("run_id")


def predict_next_close_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return forecasts from the best per-ticker model, falling back to a pooled model."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    holidays = store.inputs.read("market_holidays")
    return forecasting.forecast_per_ticker(store, holidays, TEST_CUTOFF).drop("run_id")


def daily_forecast_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run one daily cycle: load bars, train both models and return the better model's forecasts."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    read = store.inputs.read
    feed = LandedFeed(read("provider_bars"))
    holidays = read("market_holidays")
    forecasts = forecasting.daily_cycle(
        store, read("symbol_universe"), feed, holidays, TODAY
    )
    return store.by_symbol(
        forecasts,
        "dt",
        "target_date",
        "model_name",
        "y_pred",
        "ridge_rmse",
        "trees_rmse",
    )


def _predict_holdout(store: SandboxStore, settings: Settings) -> DataFrame:
    results = training.train(store, [settings], TEST_CUTOFF)
    if not results:
        return create_local_dataframe(store.spark, [], _HOLDOUT_SCHEMA)
    return results[0].model.predict(results[0].held_out).select(*_HOLDOUT_SCHEMA.names)
