"""Backtest trading on stored forecasts, using stored prices and no transaction costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.dates import utc_date
from barwright.functions.numbers import is_priced
from barwright.operators.features import history
from barwright.operators.scoring import filter_bars_since, is_scorable
from barwright.schemas import BAR_KEY


def trading_backtest(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each model's daily return, equity and drawdown from buying its predicted gainers.

    Only tradable forecasts are included: they must target the next bar, be stored no later than the
    target date, and have valid prices on both bars. `hold_all_equity` is a benchmark that buys
    every ticker with a tradable forecast.
    """
    price_pairs = filter_bars_since(bars, forecasts, "dt").select(
        *BAR_KEY,
        F.lead("dt").over(history()).alias("target_date"),
        F.col("adj_close").alias("earlier"),
        F.lead("adj_close").over(history()).alias("later"),
    )
    is_on_time = F.isnull("created_at") | (
        utc_date("created_at") <= F.col("target_date")
    )
    price_return = F.col("later") / F.col("earlier") - 1
    is_long = F.col("y_pred") > F.col("earlier")
    daily_returns = (
        forecasts.filter(is_scorable() & is_on_time)
        .join(
            price_pairs.filter(is_priced("earlier") & is_priced("later")),
            [*BAR_KEY, "target_date"],
        )
        .groupBy("model_name", "target_date")
        .agg(
            F.count("*").alias("n_usable"),
            F.count_if(is_long).alias("n_bought"),
            F.coalesce(F.avg(F.when(is_long, price_return)), F.lit(0.0)).alias(
                "day_return"
            ),
            F.avg(price_return).alias("return_of_all"),
        )
    )
    running_window = Window.partitionBy("model_name").orderBy("target_date")
    return_cols = {"equity": "day_return", "hold_all_equity": "return_of_all"}
    equity_cols = {
        name: F.product(1 + F.col(col)).over(running_window)
        for name, col in return_cols.items()
    }
    drawdown = 1 - F.col("equity") / F.greatest(
        F.max("equity").over(running_window), F.lit(1.0)
    )
    return (
        daily_returns.withColumns(equity_cols)
        .withColumn("drawdown", drawdown)
        .drop("return_of_all")
    )
