"""Score stored forecasts against actual prices and select the best models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numbers import is_finite, root_mean_square
from barwright.schemas import BAR_KEY

# Relative tolerance for ties with the lowest score, so summation order can't affect the selection.
TIE_TOLERANCE = 1e-9
ROLLING_WINDOW = 20

_TICKER_MODEL_KEY = ("ticker_id", "model_name")


def filter_bars_since(
    bars: DataFrame, forecasts: DataFrame, date_col: str
) -> DataFrame:
    """Return the bars on or after the earliest `date_col` value in `forecasts`.

    Price history starts long before the forecasts do, so this prunes older bars ahead of a join.
    """
    return bars.filter(F.col("dt") >= forecasts.agg(F.min(date_col)).scalar())


def join_actual_close(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the target date's adjusted close as `true_close`, dropping forecasts without one.

    Input that already has the column is returned unchanged, so multiple outputs can share one join.
    """
    if "true_close" in forecasts.columns:
        return forecasts
    priced_bars = filter_bars_since(bars, forecasts, "target_date").filter(
        F.isnotnull("adj_close")
    )
    actuals = priced_bars.select(
        "ticker_id",
        F.col("dt").alias("target_date"),
        F.col("adj_close").alias("true_close"),
    )
    return forecasts.join(actuals, ["ticker_id", "target_date"])


def is_scorable() -> Column:
    """Return whether a forecast has a model name and a finite prediction."""
    return F.isnotnull("model_name") & is_finite("y_pred")


def scored_forecasts(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the scorable forecasts that have a finite actual close, with their `error`."""
    joined = join_actual_close(forecasts.filter(is_scorable()), bars).filter(
        is_finite("true_close")
    )
    return joined.withColumn("error", F.col("y_pred") - F.col("true_close"))


def model_errors(scored: DataFrame) -> DataFrame:
    """Compute RMSE and MAE per ticker and model."""
    return scored.groupBy(*_TICKER_MODEL_KEY).agg(
        F.count("*").alias("n_scored"),
        root_mean_square(F.col("error")).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"),
    )


def select_best_models(scored: DataFrame) -> DataFrame:
    """Return each ticker's lowest-RMSE model and the number of candidate models."""
    n_models = F.count("*").over(Window.partitionBy("ticker_id"))
    candidates = model_errors(scored).withColumn("n_models", n_models)
    return _select_best_per_group(candidates, ["ticker_id"], "rmse").select(
        "ticker_id", "model_name", "rmse", "n_scored", "n_models"
    )


def backtest_model_selection(scored: DataFrame) -> DataFrame:
    """Return the forecast that would have been served each day, ranking on prior days only."""
    prior_days_window = (
        Window.partitionBy(*_TICKER_MODEL_KEY)
        .orderBy(F.unix_date("target_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    error = F.col("error")
    # Repartition by ticker so the historical RMSE and daily ranking windows share one shuffle.
    candidates = (
        scored.repartition("ticker_id")
        .withColumn("past_rmse", F.sqrt(F.avg(error * error).over(prior_days_window)))
        .filter(F.isnotnull("past_rmse"))
    )
    group_cols = ["ticker_id", "target_date"]
    return _select_best_per_group(
        candidates, group_cols, "past_rmse", then_by_highest=["id"]
    ).select(
        *group_cols,
        "model_name",
        "past_rmse",
        "y_pred",
        F.abs(error).alias("abs_error"),
    )


def compute_rolling_rmse(scored: DataFrame) -> DataFrame:
    """Compute the rolling RMSE over the last 20 scored forecasts per ticker and model."""
    window = (
        Window.partitionBy(*_TICKER_MODEL_KEY)
        .orderBy("target_date", "id")
        .rowsBetween(1 - ROLLING_WINDOW, 0)
    )
    error = F.col("error")
    return scored.select(
        F.col("id").alias("forecast_id"),
        *_TICKER_MODEL_KEY,
        "target_date",
        F.count("*").over(window).cast("int").alias("n_window"),
        F.sqrt(F.avg(error * error).over(window)).alias("rmse_20"),
    )


def weekly_errors(scored: DataFrame) -> DataFrame:
    """Aggregate errors across tickers by model and week. `scored` must include `week_start`."""
    return scored.groupBy("model_name", "week_start").agg(
        F.count("*").alias("n_scored"),
        root_mean_square(F.col("error")).alias("rmse"),
        F.max(F.abs("error")).alias("max_abs_error"),
    )


def combined_weekly_errors(errors: DataFrame) -> DataFrame:
    """Merge the `weekly_errors` of multiple batches into one row per model and week."""
    n_scored, rmse = F.col("n_scored"), F.col("rmse")
    return errors.groupBy("model_name", "week_start").agg(
        F.sum(n_scored).alias("n_scored"),
        F.sqrt(F.sum(n_scored * rmse * rmse) / F.sum(n_scored)).alias("rmse"),
        F.max("max_abs_error").alias("max_abs_error"),
    )


def against_last_price(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each model's monthly RMSE, last-price baseline RMSE and directional `hit_rate`."""
    baseline_bars = filter_bars_since(bars, forecasts, "dt").filter(
        is_finite("adj_close")
    )
    pred_change = F.col("y_pred") - F.col("adj_close")
    actual_change = F.col("true_close") - F.col("adj_close")
    return (
        scored_forecasts(forecasts, bars)
        .join(baseline_bars.select(*BAR_KEY, "adj_close"), [*BAR_KEY])
        .groupBy("model_name", F.trunc("target_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_scored"),
            root_mean_square(F.col("error")).alias("rmse"),
            root_mean_square(actual_change).alias("naive_rmse"),
            F.avg((F.signum(pred_change) == F.signum(actual_change)).cast("int")).alias(
                "hit_rate"
            ),
        )
    )


def _select_best_per_group(
    candidates: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    then_by_highest: Sequence[str] = (),
) -> DataFrame:
    """Return the lowest-scoring candidate per group, breaking ties by ascending model name."""
    group_window = Window.partitionBy(*group_cols)
    tie_break_window = group_window.orderBy("model_name", *map(F.desc, then_by_highest))
    return (
        candidates.withColumn("lowest", F.min(score_col).over(group_window))
        .filter(F.col(score_col) <= F.col("lowest") * (1 + TIE_TOLERANCE))
        .withColumn("place", F.row_number().over(tie_break_window))
        .filter(F.col("place") == 1)
    )
