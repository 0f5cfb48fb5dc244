"""Jobs that train models, save them to the store and log their metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from barwright.models import ridge, ticker_trees
from barwright.models.examples import (
    Hyperparameters,
    Model,
    Settings,
    in_split,
    rmse,
    split_examples,
)
from barwright.models.ridge import TickerRidgeSettings
from barwright.models.ticker_trees import TickerTreeSettings
from barwright.plans.tracking import Run, log_runs
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import run_concurrently
from barwright.store import Store, TableSpec, tables

# Minimum number of 'train' examples required to fit a per-ticker model.
MIN_TICKER_EXAMPLES = 30


@dataclass(frozen=True)
class TrainingResult:
    """A pooled model for all tickers, with its training run and holdout set."""

    model: Model
    run: Run
    held_out: DataFrame

    @property
    def test_rmse(self) -> float | None:
        """RMSE on the holdout set, or None if the set is empty."""
        return self.run.metrics["test_rmse"]


@dataclass(frozen=True)
class TickerModels:
    """Saved per-ticker models. `predict` adds `y_pred` and drops tickers without a model."""

    predict: Callable[[DataFrame], DataFrame]
    run: Run


def load_examples(store: Store, cutoff: date | None) -> DataFrame:
    """Build split examples from the stored bars, checkpointed for reuse across training passes."""
    return checkpointed(split_examples(store.read(tables.BARS), cutoff))


def train(
    store: Store,
    candidates: Sequence[Settings],
    cutoff: date | None,
    job: str = "train",
) -> list[TrainingResult]:
    """Fit each candidate on examples labelled before `cutoff` and evaluate it on later ones.

    If `cutoff` is None, nothing is held out. Return an empty list if the training set is empty.
    """
    return train_on_examples(store, candidates, load_examples(store, cutoff), job)


def train_on_examples(
    store: Store, candidates: Sequence[Settings], examples: DataFrame, job: str
) -> list[TrainingResult]:
    """Fit and evaluate each candidate on precomputed split examples. See `train`."""
    train_df = examples.filter(in_split("train"))
    test_df = examples.filter(in_split("test"))
    if train_df.isEmpty():
        return []

    def train_candidate(settings: Settings) -> TrainingResult:
        started_at = datetime.now(UTC)
        run_id = uuid.uuid4().hex
        path = f"{store.location}/models/{run_id}"
        model = settings.fit(train_df)
        test_rmse, _ = run_concurrently(
            store.spark,
            partial(rmse, model, test_df),
            partial(model.save, store.spark, path),
        )
        run = Run(job, settings, started_at, {"test_rmse": test_rmse}, path, run_id)
        return TrainingResult(model, run, test_df)

    results = run_concurrently(
        store.spark, *(partial(train_candidate, settings) for settings in candidates)
    )
    log_runs(store, (result.run for result in results))
    return results


def train_ticker_ridges(
    store: Store,
    examples: DataFrame,
    settings: TickerRidgeSettings = TickerRidgeSettings(),
) -> TickerModels:
    """Fit and save a ridge model for each ticker, using its tuned alpha if available."""
    tuned_alphas = store.read(tables.TICKER_ALPHAS).select("ticker_id", "alpha")
    examples_with_alpha = examples.join(tuned_alphas, "ticker_id", "left").fillna(
        {"alpha": settings.alpha}
    )
    models = ridge.fit_per_ticker(examples_with_alpha, MIN_TICKER_EXAMPLES)
    saved_models, run = _save_ticker_models(
        store, tables.TICKER_RIDGE_MODELS, models, settings
    )
    return TickerModels(partial(ridge.predict_per_ticker, models=saved_models), run)


def train_ticker_trees(
    store: Store,
    examples: DataFrame,
    settings: TickerTreeSettings = TickerTreeSettings(),
) -> TickerModels:
    """Fit and save an ensemble of boosted trees for each ticker."""
    train_df = examples.filter(in_split("train"))
    models = ticker_trees.fit_per_ticker(train_df, settings, MIN_TICKER_EXAMPLES)
    saved_models, run = _save_ticker_models(
        store, tables.TICKER_TREE_MODELS, models, settings
    )
    return TickerModels(
        partial(ticker_trees.predict_per_ticker, models=saved_models), run
    )


def _save_ticker_models(
    store: Store, spec: TableSpec, models: DataFrame, settings: Hyperparameters
) -> tuple[DataFrame, Run]:
    started_at = datetime.now(UTC)
    table = store.table(spec)
    table.replace_all(models)
    run = Run("train_per_ticker", settings, started_at, {}, table.path)
    log_runs(store, [run])
    return table.read(), run
