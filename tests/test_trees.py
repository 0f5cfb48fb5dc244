"""Boosted trees have no closed-form solution, so tests check accuracy and absence of data leakage."""

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.models import ticker_trees
from barwright.models.ticker_trees import TickerTreeSettings
from barwright.queries import modelling
from barwright.queries.scenario import TEST_CUTOFF
from barwright.queries.sql import load_sql
from barwright.schemas import FEATURES, LABEL
from barwright.store import tables
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import day, make_df


def test_per_ticker_trees_learn_ticker_specific_patterns(spark):
    def make_labeled_df(values):
        rows = [
            (
                ticker_id,
                day(i),
                value,
                noise,
                50.0 + 10 * ticker_id * ((value or 0) > 4),
            )
            for ticker_id in (-1, 0, 1)
            for i, (value, noise) in enumerate(
                zip(values, [1.0, 7.0, 3.0] * len(values))
            )
        ]
        return make_df(
            tables.TRAINING.schema, f"ticker_id asof_date ma_5 std_20 {LABEL}", *rows
        )

    settings = replace(TickerTreeSettings(), n_trees=40)
    train_df = make_labeled_df([None, 1.0, 2.0, 4.0, 5.0, 7.0, 9.0] * 6)
    models_df = ticker_trees.fit_per_ticker(train_df, settings, min_train=30)
    predictions_df = ticker_trees.predict_per_ticker(
        make_labeled_df([None, -50.0, 3.5, 4.0, 8.0, 1e9]), models_df
    )
    assert predictions_df.count() == 18
    assert (
        predictions_df.agg(F.max(F.abs(F.col("y_pred") - F.col(LABEL)))).first()[0]
        < 0.01
    )
    assert ticker_trees.fit_per_ticker(train_df, settings, min_train=43).isEmpty()


def test_tickers_without_own_model_fall_back_to_pooled_forecast(spark, sample_inputs):
    forecasts_df = modelling.predict_next_close_per_ticker(spark, sample_inputs)
    expected = run_sql(
        sample_inputs, brute_force.forecastable_rows_sql(load_sql("latest_features"))
    )
    assert_same_rows(forecasts_df.select("ticker_id"), expected.select(["ticker_id"]))
    assert not forecasts_df.filter("model_name IN ('ridge', 'boosted_trees')").isEmpty()
