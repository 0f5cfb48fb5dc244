"""Technical indicators and daily stock screens."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numbers import is_finite, is_priced
from barwright.operators.features import history, with_features
from barwright.runtime.shipping import ship_package
from barwright.schemas import BAR_KEY, DATE, DOUBLE, LONG, struct

# Smoothing factors: the weight of the latest value in each exponential moving average (EMA).
FAST_EMA_ALPHA = 2 / 13
SLOW_EMA_ALPHA = 2 / 27
SIGNAL_EMA_ALPHA = 2 / 10
RSI_ALPHA = 1 / 14

# Tolerances that keep floating-point noise from triggering crossovers or breaking ties.
MIN_AVERAGE_GAP = 1e-7
SCORE_DECIMALS = 6

INDICATORS_SCHEMA = struct(
    ticker_id=LONG,
    dt=DATE,
    **dict.fromkeys(("ema_12", "ema_26", "macd", "macd_signal", "rsi_14"), DOUBLE),
)


def recursive_indicators(bars: DataFrame) -> DataFrame:
    """Compute EMAs, MACD and RSI over each ticker's full history of valid prices.

    Each value depends on the previous result, which a window frame cannot express.
    """
    ship_package(bars.sparkSession)
    prices = bars.where(is_priced("adj_close")).select(*BAR_KEY, "adj_close")
    return prices.groupBy("ticker_id").applyInArrow(
        _compute_ticker_indicators, INDICATORS_SCHEMA
    )


def average_crossovers(bars: DataFrame) -> DataFrame:
    """Return the bars where the short moving average crosses the long moving average."""
    gap = F.col("ma_gap")
    return (
        with_features(bars)
        .where(is_finite(gap) & (F.abs(gap) > MIN_AVERAGE_GAP))
        .withColumn("direction", F.when(gap > 0, "up").otherwise("down"))
        .withColumns(
            {f"previous_{c}": F.lag(c).over(history()) for c in ("direction", "dt")}
        )
        .where(F.col("direction") != F.col("previous_direction"))
        .select(*BAR_KEY, "direction", "previous_dt", "ma_5", "ma_20")
    )


def volume_spike_leaders(bars: DataFrame, per_day: int = 10) -> DataFrame:
    """Return the top `per_day` tickers for each date, ranked by positive volume z-score.

    Spark applies the rank limit in each task before shuffling by date, so no task receives all
    the rows of a large day.
    """
    score = F.col("score")
    rank = F.row_number().over(
        Window.partitionBy("dt").orderBy(score.desc(), "ticker_id")
    )
    return (
        with_features(bars)
        .where(F.col("vol_z20") > 0)
        .withColumn("score", F.round("vol_z20", SCORE_DECIMALS))
        .withColumn("place", rank)
        .where((F.col("place") <= per_day) & (score > 0))
        .select("dt", "place", "ticker_id", "volume", "vol_z20")
    )


def _compute_ticker_indicators(bars: pa.Table) -> pa.Table:
    bars = bars.sort_by("dt")
    prices = bars["adj_close"].to_numpy()
    fast = _compute_ema(prices, FAST_EMA_ALPHA)
    slow = _compute_ema(prices, SLOW_EMA_ALPHA)
    macd = fast - slow
    indicators = (
        fast,
        slow,
        macd,
        _compute_ema(macd, SIGNAL_EMA_ALPHA),
        _compute_rsi(prices),
    )
    return pa.table(
        [bars["ticker_id"], bars["dt"], *indicators], names=INDICATORS_SCHEMA.names
    )


def _compute_rsi(prices: np.ndarray) -> pa.Array:
    deltas = np.diff(prices)
    avg_gain = np.append(0.0, _compute_ema(np.maximum(deltas, 0), RSI_ALPHA))
    avg_loss = np.append(0.0, _compute_ema(np.maximum(-deltas, 0), RSI_ALPHA))
    is_flat = avg_gain + avg_loss == 0
    return pa.array(
        100 * (avg_gain / np.where(is_flat, 1, avg_gain + avg_loss)), mask=is_flat
    )


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()
