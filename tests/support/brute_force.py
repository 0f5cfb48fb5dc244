"""Reference implementations of the model inputs and ridge regression, without Spark."""

from functools import cache

import numpy as np
import pandas as pd

from barwright.queries.sql import load_sql
from barwright.schemas import FEATURES, LABEL
from tests.support.compare import run_sql


@cache
def examples(folder: str, bars: str = "SELECT * FROM ohlcv_daily") -> pd.DataFrame:
    """Return training rows and their split assignment for the `bars` query, with nulls as NaN."""
    examples_sql = f"""SELECT * FROM ({load_sql("training_dataset_build")})
        JOIN ({load_sql("chronological_split")}) USING (ticker_id, asof_date)"""
    query = f"WITH given AS ({bars}) FROM (WITH ohlcv_daily AS (FROM given) FROM ({examples_sql}))"
    return run_sql(folder, query).to_pandas()


def latest_features_sql(bars: str) -> str:
    """Build SQL for the latest inference features per `series`, from the query named by `bars`."""
    return forecastable_rows_sql(
        f"""WITH histories AS (SELECT symbol AS series, * FROM ({load_sql(bars)}))
        FROM ({load_sql("history_features")}) QUALIFY dt = max(dt) OVER (PARTITION BY series)"""
    )


def forecastable_rows_sql(features_sql: str) -> str:
    """Build SQL that filters `features_sql` to the rows that are valid for inference."""
    is_finite = f"isfinite(list_sum([{', '.join(FEATURES)}]))"
    return (
        f"SELECT * FROM ({features_sql}) WHERE lag_close_1 IS NOT NULL AND {is_finite}"
    )


def split_train_test(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df.split == "train"], df[df.split == "test"]


def ridge(
    train_df: pd.DataFrame, test_df: pd.DataFrame, alpha=1.0, features=FEATURES
) -> np.ndarray:
    """Fit ridge by least squares on the penalty-augmented design matrix and predict `test_df`."""
    x_train, x_test = (
        df[list(features)].fillna(0).to_numpy() for df in (train_df, test_df)
    )
    x_mean = x_train.mean(axis=0)
    y_mean = train_df[LABEL].mean()
    design = np.vstack([x_train - x_mean, np.sqrt(alpha) * np.eye(len(features))])
    target = np.append(train_df[LABEL] - y_mean, np.zeros(len(features)))
    scale = np.linalg.norm(design, axis=0)
    return y_mean + (x_test - x_mean) @ (
        np.linalg.lstsq(design / scale, target)[0] / scale
    )


def rmse(forecasts, df: pd.DataFrame) -> float:
    return float(np.sqrt(np.mean((forecasts - df[LABEL]) ** 2)))
