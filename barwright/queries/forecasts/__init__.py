"""Queries that store and publish forecasts and use them to evaluate models and training runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.numbers import is_finite
from barwright.operators import experiments, scoring, trading
from barwright.plans import forecasting, loads, publishing
from barwright.queries.scenario import FORECAST_MERGE_TIMESTAMP, SandboxStore
from barwright.schemas import FORECAST_KEY
from barwright.sources.inputs import Inputs
from barwright.store.tables import BARS, FORECASTS, RUNS, TICKERS

# The symbol, date and amount columns used to summarize each published table.
_PUBLISHED_COLUMNS = {
    publishing.PRICES: ("ticker", "date", "close"),
    publishing.PREDICTIONS: ("ticker", "date", "pred_close"),
    publishing.EVALUATION: ("ticker", "date", "abs_error"),
    publishing.DASHBOARD: ("symbol", "last_dt", "y_pred"),
}


def predictions_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the valid staged forecasts and return the forecast table."""
    store = SandboxStore(spark, folder, TICKERS, FORECASTS)
    forecasting.store_forecasts(
        store, store.inputs.read("staged_forecasts"), FORECAST_MERGE_TIMESTAMP
    )
    return store.with_kept_ids(FORECASTS).select(
        *FORECAST_KEY, "dt", "y_pred", "run_id", "created_at", "kept_id"
    )


def stock_pred_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the forecasts by symbol."""
    return publishing.publish_forecasts(SandboxStore(spark, folder, TICKERS, FORECASTS))


def prediction_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the forecasts joined with actual prices."""
    return publishing.publish_evaluation(
        SandboxStore(spark, folder, TICKERS, BARS, FORECASTS)
    )


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return each ticker's last price, best model and latest forecast."""
    return publishing.publish_dashboard(
        SandboxStore(spark, folder, TICKERS, BARS, FORECASTS)
    )


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, apply the staged changes, republish and summarize the output per table and symbol."""
    store = SandboxStore(spark, folder, TICKERS, BARS, FORECASTS)
    read = store.inputs.read
    publishing.publish_all(store, read("corporate_actions"))
    loads.apply_corrections(store, read("staged_bars"))
    forecasting.store_forecasts(
        store, read("staged_forecasts"), FORECAST_MERGE_TIMESTAMP
    )
    published = publishing.publish_all(store, read("corporate_actions"))

    projections = (
        df.select(F.lit(name), *_PUBLISHED_COLUMNS[name])
        for name, df in published.items()
    )
    combined_df = reduce(DataFrame.union, projections).toDF(
        "table_name", "symbol", "day", "amount"
    )
    return combined_df.groupBy("table_name", "symbol").agg(
        F.count("*").alias("n_rows"),
        F.max("day").cast("date").alias("last_date"),
        F.sum(F.when(is_finite("amount"), F.abs("amount")).otherwise(0.0)).alias(
            "total"
        ),
    )


def forecast_trading_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the daily returns of holding the tickers that each model predicts will rise."""
    read = Inputs(spark, folder).read
    return trading.trading_backtest(read("predictions_daily"), read("ohlcv_daily"))


def experiment_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training run with its duration, forecast count and realized error."""
    store = SandboxStore(spark, folder, BARS, FORECASTS, RUNS)
    return publishing.publish_run_outcomes(store).drop("params")


def hyperparameter_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the realized forecast error for each logged hyperparameter setting."""
    inputs = Inputs(spark, folder)
    return experiments.score_hyperparameters(
        inputs.read("model_runs"), _load_scored_forecasts(inputs)
    )


def model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics per model and ticker."""
    return scoring.model_errors(_load_scored_forecasts(Inputs(spark, folder)))


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Select the model with the lowest RMSE for each ticker."""
    return scoring.select_best_models(_load_scored_forecasts(Inputs(spark, folder)))


def model_vs_last_price(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model's monthly error against a last-price baseline and directional accuracy."""
    read = Inputs(spark, folder).read
    return scoring.against_last_price(read("predictions_daily"), read("ohlcv_daily"))


def rolling_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling RMSE per model and ticker to detect model degradation."""
    return scoring.compute_rolling_rmse(_load_scored_forecasts(Inputs(spark, folder)))


def daily_best_model_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest model selection, returning each day's forecasts from the best model to date."""
    return scoring.backtest_model_selection(
        _load_scored_forecasts(Inputs(spark, folder))
    )


def _load_scored_forecasts(inputs: Inputs) -> DataFrame:
    return scoring.scored_forecasts(
        inputs.read("predictions_daily"), inputs.read("ohlcv_daily")
    )
