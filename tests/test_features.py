import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwright.models.examples import split_examples
from barwright.operators import features, incremental
from tests.support.compare import assert_same_rows
from tests.support.rows import day, deliveries, make_delivery, history

LINEAR_SERIES = [100.0 + i for i in range(1, 26)], [1000 * i for i in range(1, 26)]
PRICE_LISTS = st.lists(
    st.none() | st.integers(0, 999).map(float), min_size=3, max_size=45
)


def test_linear_series_features_match_closed_form(spark):
    def expected_row(i: int) -> tuple:
        n_short, n_long = min(i, 5), min(i, 20)
        ma_5 = 100 + i - (n_short - 1) / 2
        ma_20 = 100 + i - (n_long - 1) / 2
        std = math.sqrt(n_long * (n_long + 1) / 12)
        volume_features = 1000.0 * (i - 1), (n_long - 1) / (2 * std)
        return (
            1,
            day(i),
            99.0 + i,
            ma_5,
            ma_20,
            ma_5 - ma_20,
            std,
            *volume_features,
            101.0 + i,
        )

    assert_same_rows(
        features.build_training_rows(history(*LINEAR_SERIES)),
        map(expected_row, range(2, 25)),
    )


@pytest.mark.parametrize(
    ("prices", "step", "expected"),
    [
        ([10], 1, []),
        ([10, 20], 1, []),
        ([10, 20, 30], 1, [(10.0, 15.0, math.sqrt(50), None, 30.0)]),
        ([10, 20, 30], 31, [(10.0, 15.0, math.sqrt(50), None, 30.0)]),
        ([7, 7, 7], 1, [(7.0, 7.0, 0.0, None, 7.0)]),
        ([10, 20, 0], 1, [(10.0, 15.0, math.sqrt(50), None, 0.0)]),
        ([10, 20, None, 40, 50], 1, [(20.0, 15.0, math.sqrt(50), None, 40.0)]),
    ],
)
def test_training_rows_handle_short_histories_gaps_and_nulls(
    spark, prices, step, expected
):
    training_df = features.build_training_rows(history(prices, step=step))
    columns = ["lag_close_1", "ma_20", "std_20", "vol_z20", "y_price_next"]
    assert_same_rows(training_df.select(columns), expected)


def test_nan_propagates_only_within_rolling_window(spark):
    features_df = features.compute_daily_features(history([1.0, math.nan] + [1.0] * 25))
    assert_same_rows(
        features_df.filter(F.isnan("ma_5")).select("dt"),
        [(day(n),) for n in range(2, 7)],
    )
    assert features_df.filter(F.isnan("std_20")).count() == 20


def test_strict_warm_up_restarts_after_zero_filled_price(spark):
    training_df = features.warmed_up_training_rows(
        history([5.0] * 22 + [0.0] + [5.0] * 21)
    )
    assert_same_rows(
        training_df.select("asof_date"), [(day(20),), (day(21),), (day(43),)]
    )


@pytest.mark.parametrize(("step", "n_read"), [(1, 111), (3, 41), (4, 150)])
def test_changed_bar_affects_previous_row_and_following_long_window(
    spark, step, n_read
):
    bars = history([float(price**2) for price in range(150)], step=step)
    changed_bars = bars.filter(F.col("dt") == day(1 + 99 * step))
    all_bars = bars.union(history([1, 2, 3], ticker_id=2))
    date_bounds = F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    date_ranges = all_bars.groupBy("ticker_id").agg(*date_bounds)
    context_bars = incremental.read_context_bars(
        lambda days: all_bars[days.covers("dt")], date_ranges, changed_bars
    )
    is_affected = F.col("asof_date").between(day(1 + 98 * step), day(1 + 118 * step))
    expected = features.build_training_rows(bars).filter(is_affected)
    assert context_bars.count() == n_read
    assert_same_rows(
        incremental.get_affected_training_rows(context_bars, changed_bars), expected
    )


def test_affected_rows_use_one_shuffle_and_ignore_unmatched_keys(spark, capsys):
    stored_bars = history([float(price) for price in range(60)], step=2)
    first_three = stored_bars.filter(F.col("dt") <= day(5))
    null_date_bar = stored_bars.filter(F.col("dt") == day(1)).withColumn(
        "dt", F.lit(None).cast("date")
    )
    bars = stored_bars.union(null_date_bar).union(
        first_three.withColumn("ticker_id", F.lit(None))
    )
    keys = [(1, day(115)), (1, day(40)), (2, day(3)), (1, None), (None, day(3))]
    changed_keys = spark.createDataFrame(keys, "ticker_id long, dt date")
    affected_df = incremental.get_affected_training_rows(bars, changed_keys)
    affected_df.explain()
    assert_same_rows(
        affected_df,
        features.build_training_rows(bars).filter(F.col("asof_date") >= day(113)),
    )
    assert affected_df.count() == 3
    assert capsys.readouterr().out.count("Exchange") == 1


def test_split_purges_row_whose_label_crosses_cutoff(spark):
    examples = split_examples(history([1, 2, 3, 4, 5], step=10), cutoff=day(25))
    expected = [(day(11), "train"), (day(21), "purged"), (day(31), "test")]
    assert_same_rows(examples.select("asof_date", "split"), expected)


def test_point_in_time_features_use_only_data_fetched_before_snapshot(spark):
    midnight = datetime(2024, 7, 1, tzinfo=UTC)
    deliveries_df = deliveries(
        make_delivery(1, "A", 1, 10.0),
        make_delivery(2, "A", 2, 20.0),
        make_delivery(3, "A", 1, 12.0, fetched_at=midnight),
    )
    snapshot_dates = [date(2024, 1, 1), date(2024, 7, 1), date(2024, 7, 2)]
    features_df = features.compute_point_in_time_features(deliveries_df, snapshot_dates)
    expected = [(snapshot_dates[1], 2, 10.0), (snapshot_dates[2], 2, 12.0)]
    assert_same_rows(features_df.select("known_on", "n_bars", "lag_close_1"), expected)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(prices=PRICE_LISTS, later=PRICE_LISTS)
def test_features_ignore_later_bars_and_other_tickers(spark, prices, later):
    all_bars = history(prices + later).union(history(later, ticker_id=2)).repartition(3)
    is_target_bar = (F.col("ticker_id") == 1) & (F.col("dt") == day(len(prices)))
    expected = features.compute_daily_features(all_bars).filter(is_target_bar)
    assert_same_rows(
        features.newest_features(history(prices)).select(expected.columns), expected
    )
