"""Data quality checks on the forecast table for issues that would distort model scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.dates import utc_date
from barwright.functions.text import label_if_true
from barwright.operators.scoring import filter_bars_since
from barwright.schemas import BAR_KEY


def timing_faults(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row per forecast and `fault`, such as being late or not targeting the next bar."""
    target_date = F.col("target_date")
    fault_conditions = {
        "target_not_later": target_date <= F.col("dt"),
        "no_base_bar": ~F.col("has_bar"),
        "skips_bar": F.col("next_bar") < target_date,
        "made_late": utc_date("created_at") > target_date,
    }
    fault = F.explode(F.array(label_if_true(fault_conditions))).alias("fault")
    return (
        forecasts.join(
            _get_forecast_base_dates(
                forecasts, filter_bars_since(bars, forecasts, "dt")
            ),
            [*BAR_KEY],
        )
        .select(F.col("id").alias("forecast_id"), fault, "ticker_id", "model_name")
        .filter(F.isnotnull("fault"))
    )


def forecast_coverage(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the fraction of tickers each model forecast on each trading day in its date range."""
    bars = filter_bars_since(bars, forecasts, "target_date")
    targets = forecasts.filter(F.isnotnull("model_name")).select(
        "model_name", "ticker_id", F.col("target_date").alias("dt")
    )
    epoch_day = F.unix_date("dt")
    date_spine = (
        targets.groupBy("model_name")
        .agg(
            F.explode(F.sequence(F.min(epoch_day), F.max(epoch_day))).alias(
                "day_number"
            )
        )
        .select("model_name", F.date_from_unix_date("day_number").alias("dt"))
    )
    bar_counts = bars.groupBy("dt").agg(F.count("*").alias("n_bars"))
    covered_counts = (
        targets.join(bars, [*BAR_KEY], "left_semi")
        .groupBy("model_name", "dt")
        .agg(F.count_distinct("ticker_id").alias("n_covered"))
    )
    return (
        date_spine.join(bar_counts, "dt")
        .join(covered_counts, ["model_name", "dt"], "left")
        .fillna({"n_covered": 0})
        .withColumn("coverage", F.col("n_covered") / F.col("n_bars"))
    )


def _get_forecast_base_dates(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each distinct ticker and forecast base date with `has_bar` and the `next_bar` date.

    The base dates are unioned with the ticker's bar dates to avoid a range join.
    """
    base_dates = forecasts.select(*BAR_KEY, F.lit(False).alias("is_bar")).distinct()
    timeline = base_dates.unionByName(
        bars.select(*BAR_KEY, F.lit(True).alias("is_bar"))
    )
    window = Window.partitionBy("ticker_id").orderBy(F.desc("dt"), "is_bar")
    bar_dt = F.when(F.col("is_bar"), F.col("dt"))
    return (
        timeline.select(
            "*",
            F.lead(bar_dt).over(window).eqNullSafe(F.col("dt")).alias("has_bar"),
            F.min(bar_dt)
            .over(window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("next_bar"),
        )
        .filter(~F.col("is_bar"))
        .drop("is_bar")
    )
