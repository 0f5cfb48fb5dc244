"""Trading calendars. A session is a weekday that isn't a holiday of the ticker's exchange."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.dates import is_weekday, next_weekday, weekday_number
from barwright.operators.features import history


def get_exchange_closures(holidays: DataFrame) -> DataFrame:
    """Return one row per exchange and weekday closure (`day`), with the date it `reopens`."""
    days = holidays.select("exchange", F.col("holiday").alias("day")).filter(
        is_weekday("day")
    )
    row_number = F.row_number().over(Window.partitionBy("exchange").orderBy("day"))
    closure_end = F.max("day").over(Window.partitionBy("exchange", "run"))
    return (
        days.distinct()
        .withColumn("run", weekday_number("day") - row_number)
        .select("exchange", "day", next_weekday(closure_end).alias("reopens"))
    )


def with_target_date(
    df: DataFrame, tickers: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add `target_date`, the ticker's first session after `dt`."""
    return (
        _with_exchange(df, tickers)
        .withColumn("day", next_weekday("dt"))
        .join(get_exchange_closures(holidays), ["exchange", "day"], "left")
        .select(*df.columns, F.coalesce("reopens", "day").alias("target_date"))
    )


def missing_sessions(
    bars: DataFrame, tickers: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Find runs of consecutive sessions with no bar between each ticker's first and last bar.

    A bar on a weekend or holiday doesn't end a run, so two missing sessions share a run if and only
    if the same number of session bars precede them. Only the gaps are exploded into daily rows.
    """
    closures = get_exchange_closures(holidays)
    day = F.col("day")
    is_session = is_weekday(day) & F.isnull("reopens")
    gaps = (
        _with_exchange(
            bars.select("ticker_id", "dt", F.col("dt").alias("day")), tickers
        )
        .join(closures, ["exchange", "day"], "left")
        .select(
            "ticker_id",
            "exchange",
            F.count_if(is_session).over(history()).alias("run"),
            next_weekday(day).alias("first_day"),
            F.date_sub(F.lead(day).over(history()), 1).alias("last_day"),
        )
        .filter(F.col("first_day") <= F.col("last_day"))
    )
    epoch_days = F.sequence(F.unix_date("first_day"), F.unix_date("last_day"))
    return (
        gaps.withColumn("day", F.explode(epoch_days))
        .withColumn("day", F.date_from_unix_date(day))
        .filter(is_weekday(day))
        .join(closures, ["exchange", "day"], "left_anti")
        .groupBy("ticker_id", "run")
        .agg(
            F.min(day).alias("gap_start"),
            F.max(day).alias("gap_end"),
            F.count("*").alias("n_sessions"),
        )
        .drop("run")
    )


def _with_exchange(df: DataFrame, tickers: DataFrame) -> DataFrame:
    return df.join(tickers.select("ticker_id", "exchange"), "ticker_id", "left")
