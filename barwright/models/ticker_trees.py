"""Per-ticker gradient-boosted trees.

MLlib runs dozens of Spark jobs per model, which doesn't scale to one model per ticker. Instead,
Spark distributes the tickers across tasks, and each ticker's model is trained in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.models.examples import model_inputs
from barwright.runtime.shipping import ship_package
from barwright.schemas import (
    DOUBLE,
    FEATURES,
    LABEL,
    TICKER_TREE_MODELS,
    TRAINING_KEY,
    extend_schema,
)


@dataclass(frozen=True)
class TickerTreeSettings:
    """Hyperparameters shared by all per-ticker ensembles."""

    model_name: ClassVar[str] = "ticker_trees"
    n_trees: int = 20
    depth: int = 3
    learning_rate: float = 0.25
    n_bins: int = 32
    min_leaf_rows: int = 3


def fit_per_ticker(
    examples: DataFrame, settings: TickerTreeSettings, min_train: int
) -> DataFrame:
    """Fit one ensemble for each ticker that has at least `min_train` examples."""
    ship_package(examples.sparkSession)
    arrow_schema = to_arrow_schema(TICKER_TREE_MODELS)

    def fit(history: pa.Table) -> pa.Table:
        if len(history) < min_train:
            return arrow_schema.empty_table()
        history = history.sort_by("asof_date")
        ensemble = _fit_boosted_trees(
            _build_feature_matrix(history), history[LABEL].to_numpy(), settings
        )
        metadata = {
            "ticker_id": history["ticker_id"][0].as_py(),
            "n_train": len(history),
        }
        return pa.Table.from_pylist([metadata | ensemble], arrow_schema)

    train_df = examples.select(*TRAINING_KEY, *model_inputs(), LABEL)
    return train_df.groupBy("ticker_id").applyInArrow(fit, TICKER_TREE_MODELS)


def predict_per_ticker(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add `y_pred` using each ticker's ensemble, dropping tickers that have no model."""
    ship_package(rows.sparkSession)
    schema = extend_schema(rows.schema, y_pred=DOUBLE)
    arrow_schema = to_arrow_schema(schema)

    def predict(history: pa.Table, model: pa.Table) -> pa.Table:
        if not len(model):
            return arrow_schema.empty_table()
        forecasts = _predict_ensemble(
            model.to_pylist()[0], _build_feature_matrix(history)
        )
        return pa.table([*history.columns, forecasts], schema=arrow_schema)

    # Unlike a join, a cogroup doesn't copy the trees onto every row.
    cogrouped = rows.groupBy("ticker_id").cogroup(models.groupBy("ticker_id"))
    return cogrouped.applyInArrow(predict, schema)


def _build_feature_matrix(history: pa.Table) -> np.ndarray:
    return np.column_stack(
        [history[name].fill_null(0.0).to_numpy() for name in FEATURES]
    )


def _fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, settings: TickerTreeSettings
) -> dict:
    """Fit trees sequentially, each on the residuals of the ensemble so far."""
    quantiles = np.arange(1, settings.n_bins + 1) / settings.n_bins
    bin_edges = np.quantile(features, quantiles, axis=0, method="lower").T
    bin_edges[:, -1] = np.inf
    bins = np.column_stack(list(map(np.searchsorted, bin_edges, features.T)))

    ensemble = {
        "base": labels.mean(),
        "split_features": [],
        "thresholds": [],
        "leaves": [],
    }
    residuals = labels - ensemble["base"]
    n_leaves = 2**settings.depth
    for _ in range(settings.n_trees):
        split_features, split_bins, leaf_idx = _grow_tree(bins, residuals, settings)
        leaf_sizes = np.maximum(np.bincount(leaf_idx, minlength=n_leaves), 1)
        leaf_values = (
            settings.learning_rate
            * np.bincount(leaf_idx, residuals, n_leaves)
            / leaf_sizes
        )
        residuals = residuals - leaf_values[leaf_idx]
        ensemble["split_features"].append(split_features)
        ensemble["thresholds"].append(bin_edges[split_features, split_bins])
        ensemble["leaves"].append(leaf_values)
    return ensemble


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, settings: TickerTreeSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a complete tree. Return each inner node's split feature and bin, and each row's leaf.

    Rows up to and including the split bin go left. A node that is too small to split uses the last
    bin, which sends all its rows left.
    """
    n_rows, n_features = bins.shape
    feature_bins = bins + np.arange(n_features) * settings.n_bins
    weights = np.repeat(residuals, n_features)
    node = np.zeros(n_rows, dtype=np.int64)
    splits = []
    for level in range(settings.depth):
        shape = (2**level, n_features, settings.n_bins)
        hist_idx = (feature_bins + node[:, None] * shape[1] * shape[2]).ravel()
        size = np.prod(shape)
        n_left = np.bincount(hist_idx, minlength=size).reshape(shape).cumsum(axis=2)
        sum_left = np.bincount(hist_idx, weights, size).reshape(shape).cumsum(axis=2)
        n_right = n_left[..., -1:] - n_left
        sum_right = sum_left[..., -1:] - sum_left

        gain = sum_left**2 / np.maximum(n_left, 1) + sum_right**2 / np.maximum(
            n_right, 1
        )
        gain[np.minimum(n_left, n_right) < settings.min_leaf_rows] = -np.inf
        gain[..., -1] = 0
        splits.append(gain.reshape(shape[0], -1).argmax(axis=1))
        split_feature, split_bin = np.divmod(splits[-1][node], settings.n_bins)
        node = 2 * node + (bins[np.arange(n_rows), split_feature] > split_bin)
    return *np.divmod(np.concatenate(splits), settings.n_bins), node


def _predict_ensemble(ensemble: dict, features: np.ndarray) -> np.ndarray:
    """Traverse all trees for all rows at once and add the leaf values to the base prediction."""
    split_features, thresholds, leaves = (
        np.array(ensemble[key]) for key in ("split_features", "thresholds", "leaves")
    )
    n_trees, n_inner_nodes = thresholds.shape
    tree_idx = np.arange(n_trees)
    node = np.zeros((len(features), n_trees), dtype=np.int64)
    for _ in range(n_inner_nodes.bit_length()):
        values = np.take_along_axis(features, split_features[tree_idx, node], axis=1)
        node = 2 * node + 1 + (values > thresholds[tree_idx, node])
    return ensemble["base"] + leaves[tree_idx, node - n_inner_nodes].sum(axis=1)
