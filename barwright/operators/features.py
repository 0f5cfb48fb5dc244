"""Compute the seven price and volume features for each bar and build training rows from them.

Windows are row-based rather than date-based, end at the current bar and are partial at the start
of a series. Only the label looks ahead. All windows share the same partitioning and ordering, so
together they need only one shuffle and one sort.
"""

import operator
from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.numbers import is_finite, is_priced
from barwright.operators.normalize import get_valid_bars
from barwright.schemas import BAR_KEY, DELIVERY_KEY, FEATURES, LABEL, TRAINING_KEY

SHORT_WINDOW = 5
LONG_WINDOW = 20
FEATURE_INPUTS = ("adj_close", "volume")
TRAINING_COLUMNS = (*TRAINING_KEY, *FEATURES, LABEL)
BY_TICKER = ("ticker_id",)


def history(series: Sequence[str] = BY_TICKER) -> WindowSpec:
    """Return a window partitioned by the `series` columns and ordered by date."""
    return Window.partitionBy(*series).orderBy("dt")


def reach() -> WindowSpec:
    """Return the window frame a training row depends on: its long window plus the next bar."""
    return history().rowsBetween(1 - LONG_WINDOW, 1)


def with_features(
    bars: DataFrame, series: Sequence[str] = BY_TICKER, **extra: Column
) -> DataFrame:
    """Add the feature columns. Means and standard deviations ignore nulls; lags do not.

    Additional window columns in `extra` are computed in the same pass.
    """
    window = history(series)
    short_window = window.rowsBetween(1 - SHORT_WINDOW, 0)
    long_window = window.rowsBetween(1 - LONG_WINDOW, 0)
    price = F.col("adj_close")
    volume = F.col("volume")
    excess_volume = volume - F.avg(volume).over(long_window)
    features = {
        "lag_close_1": F.lag(price).over(window),
        "ma_5": F.avg(price).over(short_window),
        "ma_20": F.avg(price).over(long_window),
        "std_20": F.stddev_samp(price).over(long_window),
        "lag_vol_1": F.lag(volume).over(window).cast("double"),
        "vol_z20": F.try_divide(excess_volume, F.stddev_samp(volume).over(long_window)),
    }
    return bars.withColumns(features | extra).withColumn(
        "ma_gap", F.col("ma_5") - F.col("ma_20")
    )


def compute_daily_features(bars: DataFrame) -> DataFrame:
    """Return the features for every bar. No label is required, so the latest bar is included."""
    return with_features(bars).select(*BAR_KEY, *FEATURES)


def label_bars(bars: DataFrame, **extra: Column) -> DataFrame:
    """Add features, the label and `label_date`, keeping bars with a previous and a next price.

    There is no warm-up period: n priced bars yield n - 2 rows. A non-null previous price
    guarantees that both moving averages are non-null.
    """
    label, label_date = (F.lead(name).over(history()) for name in ("adj_close", "dt"))
    return (
        with_features(bars, **{LABEL: label}, label_date=label_date, **extra)
        .filter(F.isnotnull(LABEL) & F.isnotnull("lag_close_1"))
        .withColumnRenamed("dt", "asof_date")
    )


def build_training_rows(bars: DataFrame, only: Column | bool = True) -> DataFrame:
    """Build training rows for the bars matching `only`. Windows are computed over all bars."""
    return (
        label_bars(bars, wanted=F.lit(only)).filter("wanted").select(*TRAINING_COLUMNS)
    )


def warmed_up_training_rows(bars: DataFrame) -> DataFrame:
    """Return training rows that have a full long window of valid prices and a valid label."""
    n_priced = F.count_if(is_priced("adj_close")).over(reach())
    return build_training_rows(bars, only=n_priced == LONG_WINDOW + 1)


def compute_recent_features(
    bars: DataFrame, series: Sequence[str] = BY_TICKER
) -> DataFrame:
    """Compute features over the last `LONG_WINDOW` bars of each series.

    Only the latest bar (`age` 1) is guaranteed its full lookback. Spark also applies the rank
    limit before the shuffle, so few older bars are shuffled.
    """
    age = F.row_number().over(Window.partitionBy(*series).orderBy(F.desc("dt")))
    return with_features(
        bars.withColumn("age", age).filter(F.col("age") <= LONG_WINDOW), series
    )


def newest_features(bars: DataFrame, series: Sequence[str] = BY_TICKER) -> DataFrame:
    """Return the latest bar of each series with its features, even if that bar is stale."""
    return compute_recent_features(bars, series).filter(F.col("age") == 1).drop("age")


def compute_point_in_time_features(
    deliveries: DataFrame, snapshots: Sequence[date]
) -> DataFrame:
    """Return each symbol's latest features as of 00:00 UTC on each snapshot date.

    Each bar is shuffled as a single row holding its version for every snapshot. Only versions in
    the last long window are kept as separate rows, so adding snapshots does not multiply the
    history to shuffle.
    """
    as_of_dates = {f"version_{i}": day for i, day in enumerate(sorted(set(snapshots)))}
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("dt"))
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_version_as_of(name: str) -> Column:
        is_available = F.col("fetched_at") < datetime.combine(
            as_of_dates[name], time(), UTC
        )
        seq = F.when(is_available, F.col("seq"))
        values = F.struct(
            *(F.max_by(column, seq).alias(column) for column in FEATURE_INPUTS)
        )
        return F.when(F.bool_or(is_available), values).alias(name)

    def build_snapshot_struct(name: str) -> Column:
        return F.struct(
            F.lit(as_of_dates[name]).alias("known_on"),
            F.col(name).alias("bar"),
            F.count(name).over(newest_first).alias("age"),
            F.count(name).over(full_window).alias("n_bars"),
        )

    recent_bars = (
        get_valid_bars(deliveries)
        .groupBy(*DELIVERY_KEY)
        .agg(*map(get_version_as_of, as_of_dates))
        .select(
            *DELIVERY_KEY,
            F.array(*map(build_snapshot_struct, as_of_dates)).alias("versions"),
        )
        .select(*DELIVERY_KEY, F.inline("versions"))
        .filter(F.isnotnull("bar") & (F.col("age") <= LONG_WINDOW))
        .select("known_on", *DELIVERY_KEY, "n_bars", "age", "bar.*")
    )
    latest_features = with_features(recent_bars, ("symbol", "known_on")).filter(
        F.col("age") == 1
    )
    return latest_features.select("known_on", *DELIVERY_KEY, "n_bars", *FEATURES)


def all_finite_or_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when every given column is null or finite."""
    return reduce(operator.and_, (F.isnull(name) | is_finite(name) for name in columns))
