"""Price and indicator queries for charts and stock screeners."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import indicators, prices
from barwright.sources.inputs import Inputs


def stock_price_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return price history by symbol, with each day's dividend and split."""
    read = Inputs(spark, folder).read
    return prices.price_history(
        read("ohlcv_daily"), read("tickers"), read("corporate_actions")
    )


def adjusted_close_restate(spark: SparkSession, folder: str) -> DataFrame:
    """Restate closes for dividends and splits, since daily loads don't update historical bars."""
    read = Inputs(spark, folder).read
    bars = prices.restated_closes(
        read("ohlcv_daily"), read("tickers"), read("corporate_actions")
    )
    return bars.select("ticker_id", "dt", "factor", "restated_close")


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily bars by month for long-range charts."""
    return prices.monthly_bars(Inputs(spark, folder).read("ohlcv_daily"))


def ma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a ticker's 5-bar and 20-bar moving averages cross."""
    return indicators.average_crossovers(Inputs(spark, folder).read("ohlcv_daily"))


def volume_spike_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten tickers with the largest volume spikes for each day."""
    return indicators.volume_spike_leaders(Inputs(spark, folder).read("ohlcv_daily"))


def technical_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages, MACD and RSI over each ticker's full price history."""
    return indicators.recursive_indicators(Inputs(spark, folder).read("ohlcv_daily"))
