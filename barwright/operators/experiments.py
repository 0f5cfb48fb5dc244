"""Join the training run log with forecast error metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.numbers import root_mean_square
from barwright.operators.scoring import scored_forecasts

MICROSECONDS_PER_SECOND = 1e6


def run_outcomes(runs: DataFrame, forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return duration and realized RMSE for each run that is logged (`tracked`) or has forecasts."""
    elapsed_micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    tracked_runs = runs.select(
        "run_id",
        F.lit(True).alias("tracked"),
        "model_name",
        "status",
        (elapsed_micros / MICROSECONDS_PER_SECOND).alias("duration_s"),
        "params",
    )
    run_forecasts = forecasts.filter(F.isnotnull("run_id"))
    counts = run_forecasts.groupBy("run_id").agg(F.count("*").alias("n_forecasts"))
    metrics = (
        scored_forecasts(run_forecasts, bars)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_scored"),
            root_mean_square(F.col("error")).alias("rmse"),
        )
    )
    return tracked_runs.join(
        counts.join(metrics, "run_id", "left"), "run_id", "full_outer"
    ).fillna({"tracked": False, "n_forecasts": 0, "n_scored": 0})


def score_hyperparameters(runs: DataFrame, scored: DataFrame) -> DataFrame:
    """Compute the pooled forecast RMSE for each model and logged hyperparameter value.

    Forecasts are pre-aggregated per run, so the join fans out runs rather than forecasts.
    """
    run_params = runs.select("run_id", F.inline(F.array_distinct("params"))).dropna()
    run_totals = scored.groupBy("run_id", "model_name").agg(
        F.count("*").alias("n_scored"),
        F.sum(F.col("error") * F.col("error")).alias("squares"),
    )
    return (
        run_totals.join(run_params, "run_id")
        .groupBy("model_name", "param", "setting")
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("n_scored").alias("n_scored"),
            F.sqrt(F.sum("squares") / F.sum("n_scored")).alias("rmse"),
        )
    )
