"""Jobs that generate next-session forecasts and upsert them by ticker, target date and model."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.days import months_before
from barwright.functions.numbers import root_mean_square
from barwright.models.examples import (
    EXAMPLE_COLUMNS,
    Model,
    Settings,
    can_forecast,
    in_split,
    split_labelled,
)
from barwright.models.ridge import RidgeSettings
from barwright.models.trees import TreeSettings
from barwright.operators.constraints import screen_forecasts
from barwright.operators.features import label_bars, newest_features
from barwright.operators.merge import first_per_key, get_new_rows
from barwright.operators.sessions import with_target_date
from barwright.plans import loads, training
from barwright.plans.tracking import Run, tuned
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import run_concurrently, create_local_dataframe
from barwright.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    FEATURES,
    LABEL,
    LONG,
    STRING,
    extend_schema,
    struct,
)
from barwright.sources.feeds import Feed
from barwright.store import Store, tables

# The daily cycle evaluates its models on the current month plus this many preceding months.
HOLDOUT_MONTHS = 3

_FORECAST_OUTPUT_SCHEMA = struct(
    ticker_id=LONG,
    dt=DATE,
    target_date=DATE,
    model_name=STRING,
    y_pred=DOUBLE,
    run_id=STRING,
)
_CYCLE_RMSE_TYPES = {"ridge_rmse": DOUBLE, "trees_rmse": DOUBLE}


def store_forecasts(
    store: Store, staged: DataFrame, now: datetime | None = None
) -> None:
    """Upsert external forecasts into the forecast table and quarantine invalid ones."""
    validated = screen_forecasts(staged, store.read(tables.TICKERS))
    run_concurrently(
        store.spark,
        lambda: store.upsert(tables.FORECASTS, validated.accepted, now),
        lambda: store.set_aside(tables.REJECTED_FORECASTS, validated.rejected),
    )


def build_forecast_inputs(
    bars: DataFrame, tickers: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return each ticker's latest features, with the following session as `target_date`."""
    latest = newest_features(bars).select(*BAR_KEY, *FEATURES)
    return with_target_date(latest, tickers, holidays).select(
        *BAR_KEY, "target_date", *FEATURES
    )


def forecast(
    store: Store,
    model: Model,
    run: Run,
    holidays: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Forecast every ticker's next session, store the forecasts under `run`, and return them."""
    inputs = build_forecast_inputs(
        store.read(tables.BARS), store.read(tables.TICKERS), holidays
    )
    forecasts = model.predict(inputs.filter(can_forecast())).withColumns(
        _run_metadata_columns(run)
    )
    forecasts = checkpointed(forecasts.select(*_FORECAST_OUTPUT_SCHEMA.names))
    store.upsert(tables.FORECASTS, forecasts, now)
    return forecasts


def refit_and_forecast(
    store: Store, holidays: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Fit a ridge model on the full history, save it, and `forecast` with the reloaded model."""
    trained = training.train(
        store, [tuned(store, RidgeSettings())], cutoff=None, job="forecast"
    )
    if not trained:
        return create_local_dataframe(store.spark, [], _FORECAST_OUTPUT_SCHEMA)
    run = trained[0].run
    return forecast(
        store, run.settings.load(store.spark, run.model_path), run, holidays, now
    )


def daily_cycle(
    store: Store,
    symbol_list: DataFrame,
    feed: Feed,
    holidays: DataFrame,
    logical_date: date,
    now: datetime | None = None,
) -> DataFrame:
    """Load daily bars, update the training table, train both models and forecast with the best.

    Returns the forecasts with both models' holdout RMSE. Ties go to ridge. No forecasts are
    generated unless there are both training and test examples.
    """
    loads.daily_upsert(store, symbol_list, feed, logical_date)
    labelled = checkpointed(
        label_bars(store.read(tables.BARS)).select(*EXAMPLE_COLUMNS)
    )
    examples = split_labelled(
        labelled, months_before(logical_date, HOLDOUT_MONTHS)[0].first
    )
    _, trained = run_concurrently(
        store.spark,
        lambda: store.upsert(tables.TRAINING, labelled, now),
        lambda: training.train_on_examples(
            store, _get_candidate_settings(store), examples, "daily_cycle"
        ),
    )
    if not trained or trained[0].test_rmse is None:
        return create_local_dataframe(
            store.spark, [], extend_schema(_FORECAST_OUTPUT_SCHEMA, **_CYCLE_RMSE_TYPES)
        )
    best = min(trained, key=lambda result: result.test_rmse)
    rmse_cols = {
        name: F.lit(result.test_rmse)
        for name, result in zip(_CYCLE_RMSE_TYPES, trained)
    }
    return forecast(store, best.model, best.run, holidays, now).withColumns(rmse_cols)


def forecast_per_ticker(
    store: Store, holidays: DataFrame, cutoff: date, now: datetime | None = None
) -> DataFrame:
    """Fit both model types per ticker and store the better model's forecast.

    Returns the forecasts with the selected model's `rmse` on the ticker's test examples (on or
    after `cutoff`). Tickers with no test examples or too few training examples fall back to the
    best pooled model. `rmse` is null for tickers with no test examples.
    """
    examples = training.load_examples(store, cutoff)
    ridge_models = training.train_ticker_ridges(store, examples)
    tree_models = training.train_ticker_trees(store, examples)
    inputs = build_forecast_inputs(
        store.read(tables.BARS), store.read(tables.TICKERS), holidays
    )
    test_df = examples.filter(in_split("test")).select("ticker_id", *FEATURES, LABEL)
    inference_df = inputs.filter(can_forecast())
    df = checkpointed(test_df.unionByName(inference_df, allowMissingColumns=True))
    candidates = _score_candidate_forecasts(ridge_models, df).unionByName(
        _score_candidate_forecasts(tree_models, df)
    )
    best_forecasts = first_per_key(
        candidates.dropna(), ["ticker_id"], F.struct("rmse", "model_name")
    )
    forecasts = checkpointed(best_forecasts)
    if pooled_model := _select_best_pooled_model(store, examples):
        fallback_forecasts = _score_candidate_forecasts(
            pooled_model, get_new_rows(forecasts, df, ["ticker_id"])
        )
        forecasts = forecasts.unionByName(checkpointed(fallback_forecasts))
    store.upsert(tables.FORECASTS, forecasts, now)
    return forecasts


def _get_candidate_settings(store: Store) -> list[Settings]:
    return [tuned(store, RidgeSettings()), tuned(store, TreeSettings())]


def _select_best_pooled_model(
    store: Store, examples: DataFrame
) -> training.TickerModels | None:
    """Return the pooled model with the lower holdout RMSE, or ridge if they can't be compared."""
    candidates = _get_candidate_settings(store)
    job = "forecast_per_ticker"
    trained = training.train_on_examples(
        store, candidates, examples, job
    ) or training.train_on_examples(
        store, candidates[:1], examples.withColumn("split", F.lit("train")), job
    )
    best = min(trained, key=lambda result: result.test_rmse or 0, default=None)
    return best and training.TickerModels(best.model.predict, best.run)


def _score_candidate_forecasts(
    models: training.TickerModels, df: DataFrame
) -> DataFrame:
    """Return each ticker's forecast for its single unlabelled row and RMSE on its labelled rows."""
    return (
        models.predict(df)
        .groupBy("ticker_id")
        .agg(
            *(F.max(name).alias(name) for name in ("dt", "target_date")),
            F.max_by("y_pred", "dt").alias("y_pred"),
            root_mean_square(F.col("y_pred") - F.col(LABEL)).alias("rmse"),
        )
        .dropna(subset="y_pred")
        .withColumns(_run_metadata_columns(models.run))
    )


def _run_metadata_columns(run: Run) -> dict[str, Column]:
    return {"model_name": F.lit(run.settings.model_name), "run_id": F.lit(run.run_id)}
