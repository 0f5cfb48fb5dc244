"""Price histories for downstream use: corporate actions, restated closes and monthly bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numbers import is_priced
from barwright.operators.features import history
from barwright.operators.merge import last_per_key
from barwright.operators.symbols import with_symbols
from barwright.schemas import BAR_KEY

ACTION_COLUMNS = ("dividends", "stock_splits")


def get_effective_actions(notices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the latest notice per ticker and ex-date `dt`, which supersedes earlier notices."""
    return (
        last_per_key(notices.filter(F.isnotnull("ex_date")), ("symbol", "ex_date"))
        .join(tickers, "symbol")
        .select("ticker_id", F.col("ex_date").alias("dt"), *ACTION_COLUMNS)
    )


def price_history(bars: DataFrame, tickers: DataFrame, notices: DataFrame) -> DataFrame:
    """Return bars by symbol with each date's dividend and split, defaulting to 0 if absent."""
    with_actions = bars.join(
        get_effective_actions(notices, tickers), [*BAR_KEY], "left"
    )
    return with_symbols(with_actions, tickers).select(
        F.col("dt").cast("timestamp_ntz").alias("date"),
        *("open", "high", "low", "close", "volume"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in ACTION_COLUMNS),
        F.col("symbol").alias("ticker"),
    )


def restated_closes(
    bars: DataFrame, tickers: DataFrame, notices: DataFrame
) -> DataFrame:
    """Add `restated_close`, the close back-adjusted by the `factor` of later dividends and splits.

    Bars and actions are unioned into one timeline per ticker, with each action ordered before the
    bar on the same date. A forward fill finds the close before each action, and a reverse
    cumulative product combines the factors. This avoids joining bars to actions.
    """
    actions = get_effective_actions(notices, tickers).withColumn("is_bar", F.lit(False))
    timeline = bars.withColumn("is_bar", F.lit(True)).unionByName(
        actions, allowMissingColumns=True
    )
    window = Window.partitionBy("ticker_id").rowsBetween(Window.unboundedPreceding, 0)
    forward = window.orderBy("dt", "is_bar")
    backward = window.orderBy(F.desc("dt"), F.desc("is_bar"))

    dividend = F.col("dividends")
    price = F.col("price")
    div_factor = F.when(
        (dividend > 0) & (dividend < price), 1 - dividend / price
    ).otherwise(1.0)
    split_ratio = F.coalesce(_price_or_null("stock_splits"), F.lit(1.0))
    return (
        timeline.withColumn(
            "price", F.last(_price_or_null("close"), ignorenulls=True).over(forward)
        )
        .withColumn("factor", F.product(div_factor / split_ratio).over(backward))
        .filter("is_bar")
        .select(
            *bars.columns,
            "factor",
            (F.col("close") * F.col("factor")).alias("restated_close"),
        )
    )


def adjustment_breaks(restated: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return bars where the stored and restated adjusted returns differ by more than `tolerance`.

    `distortion` is the ratio of the stored gross return to the restated one: 0.5 for an unadjusted
    two-for-one split, and slightly below 1 for an unadjusted dividend. Features and labels treat
    these jumps as real price moves. Bars without both valid prices are skipped.
    """
    price_ratio = F.try_divide("adj_close", "restated_close")
    return (
        restated.filter(is_priced("adj_close") & is_priced("restated_close"))
        .select(
            *BAR_KEY,
            F.lag("dt").over(history()).alias("previous_dt"),
            F.try_divide(price_ratio, F.lag(price_ratio).over(history())).alias(
                "distortion"
            ),
        )
        .filter(F.abs(F.col("distortion") - 1) > tolerance)
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate bars by ticker and month, ignoring zero-filled and invalid prices per column.

    Total volume is null if it overflows int64.
    """

    def date_if_priced(name: str) -> Column:
        return F.when(is_priced(name), F.col("dt"))

    return bars.groupBy("ticker_id", F.trunc("dt", "month").alias("month_start")).agg(
        F.count("*").alias("n_bars"),
        F.min_by("open", date_if_priced("open")).alias("open"),
        F.max(_price_or_null("high")).alias("high"),
        F.min(_price_or_null("low")).alias("low"),
        F.max_by("close", date_if_priced("close")).alias("close"),
        F.max_by("adj_close", date_if_priced("adj_close")).alias("adj_close"),
        F.sum(F.col("volume").cast("decimal(20, 0)")).try_cast("long").alias("volume"),
    )


def get_latest_prices(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest valid adjusted close (`last_price`) and its date (`last_dt`)."""
    return (
        bars.filter(is_priced("adj_close"))
        .groupBy("ticker_id")
        .agg(
            F.max("dt").alias("last_dt"),
            F.max_by("adj_close", "dt").alias("last_price"),
        )
    )


def _price_or_null(name: str) -> Column:
    return F.when(is_priced(name), F.col(name))
