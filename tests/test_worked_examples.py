"""Test operators against hand-calculated expected rows, independently of any SQL."""

import math
from datetime import UTC, datetime

from barwright import schemas
from barwright.operators import (
    constraints,
    features,
    forecast_audits,
    incremental,
    indicators,
    prices,
    scoring,
    symbols,
    trading,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.rows import day, make_df, history, make_symbol_list

ACTIONS_SCHEMA = schemas.INPUT_SCHEMAS["corporate_actions"]


def restate_closes(closes, adj_closes, *actions):
    rows = (
        (1, day(n), *pair) for n, pair in enumerate(zip(closes, adj_closes), start=1)
    )
    bars = make_df(schemas.BARS, "ticker_id dt close adj_close", *rows)
    tickers = make_df(schemas.TICKERS, "ticker_id symbol", (1, "A"))
    actions_df = make_df(
        ACTIONS_SCHEMA, "seq symbol ex_date dividends stock_splits", *actions
    )
    return prices.restated_closes(bars, tickers, actions_df)


def test_split_is_adjustment_break_only_if_prior_prices_are_unadjusted(spark):
    closes = [100.0, 102.0, 51.0, 50.0]
    split = (1, "A", day(3), None, 2.0)
    breaks = prices.adjustment_breaks(restate_closes(closes, closes, split))
    assert_same_rows(breaks, [(1, day(3), day(2), 0.5)])
    assert prices.adjustment_breaks(
        restate_closes(closes, [50.0, 51.0, 51.0, 50.0], split)
    ).isEmpty()


def test_latest_dividend_record_restates_closes_before_ex_date(spark):
    dividends = (1, "A", day(3), 5.0, None), (2, "A", day(3), 2.0, None)
    rows = restate_closes([10.0, 20.0, 18.0], [None] * 3, *dividends).select(
        "dt", "restated_close"
    )
    assert_same_rows(rows, [(day(1), 9.0), (day(2), 18.0), (day(3), 18.0)])


def test_price_updated_to_null_marks_adjacent_training_rows_stale(spark):
    training = features.build_training_rows(history([1.0, 2.0, 3.0, 4.0, 5.0]))
    stale = incremental.stale_training_rows(
        training, history([1.0, 2.0, None, 4.0, 5.0])
    )
    assert to_sorted_tuples(stale) == [
        (1, day(2), 1, 3, "next"),
        (1, day(4), 3, 5, "previous"),
    ]


def test_indicators_skip_zero_prices_and_seed_from_first_price(spark):
    actual = indicators.recursive_indicators(history([351.0, 0.0, 702.0, 351.0]))
    macd = (351 + 54 * 11 / 13) - (351 + 26 * 25 / 27)
    expected = [
        (1, day(1), 351.0, 351.0, 0.0, 0.0, None),
        (1, day(3), 405.0, 377.0, 28.0, 5.6, 100.0),
        (
            1,
            day(4),
            351 + 54 * 11 / 13,
            351 + 26 * 25 / 27,
            macd,
            4.48 + macd / 5,
            1300 / 14,
        ),
    ]
    assert_same_rows(actual, expected)


def test_best_model_breaks_ties_by_name_only_within_tolerance(spark):
    errors = [
        (1, "b", 2.0),
        (1, "a", -2.0 - 1e-10),
        (1, "c", 3.0),
        (2, "b", 2.0),
        (2, "a", 2.0001),
    ]
    scored = spark.createDataFrame(
        errors, "ticker_id long, model_name string, error double"
    )
    best_models = scoring.select_best_models(scored).select(
        "ticker_id", "model_name", "n_models"
    )
    assert to_sorted_tuples(best_models) == [(1, "a", 3), (2, "b", 2)]


def test_monthly_bars_ignore_zero_and_nan_prices(spark):
    rows = [(1, day(1), 0.0, 9.0, 0.0, 4.0, 1), (1, day(2), 5.0, 7.0, 3.0, math.nan, 2)]
    bars = make_df(schemas.BARS, "ticker_id dt open high low close volume", *rows)
    monthly_bars = prices.monthly_bars(bars).select(
        "open", "high", "low", "close", "volume"
    )
    assert to_sorted_tuples(monthly_bars) == [(5, 9, 3, 4, 3)]


def test_detects_crossover_when_moving_average_spread_changes_sign(spark):
    crossovers = indicators.average_crossovers(history([10.0] * 5 + [4.0, 22.0, 22.0]))
    assert to_sorted_tuples(crossovers.select("dt", "direction", "previous_dt")) == [
        (day(7), "up", day(6))
    ]


def test_classifies_each_timing_fault(spark):
    late_ts = datetime(2024, 1, 3, tzinfo=UTC)
    cases = [
        (1, 1, 2, None),
        (2, 1, 1, None),
        (3, 1, 3, None),
        (4, 9, 10, None),
        (5, 1, 2, late_ts),
    ]
    rows = (
        (n, 1, day(base), day(target), created_at)
        for n, base, target, created_at in cases
    )
    forecasts = make_df(
        schemas.FORECASTS, "id ticker_id dt target_date created_at", *rows
    )
    faults = forecast_audits.timing_faults(forecasts, history([1.0] * 3))[
        "forecast_id", "fault"
    ]
    expected_faults = ["target_not_later", "skips_bar", "no_base_bar", "made_late"]
    assert to_sorted_tuples(faults) == list(enumerate(expected_faults, start=2))


def test_duplicate_key_and_unknown_ticker_checks_ignore_null_keys(spark):
    keys = [(1, day(1))] * 2 + [(None, day(1))] * 2 + [(7, day(2))]
    bars = make_df(schemas.BARS, "ticker_id dt", *keys)
    tickers = make_df(schemas.TICKERS, "ticker_id", (1,))
    assert to_sorted_tuples(constraints.find_duplicate_keys(bars, schemas.BAR_KEY)) == [
        (1, day(1), 2)
    ]
    assert to_sorted_tuples(constraints.find_unknown_tickers(bars, tickers)) == [
        (7, 1, day(2), day(2))
    ]
    expected_null_counts = [("dt", 5, 0, True), ("ticker_id", 5, 2, False)]
    assert (
        to_sorted_tuples(constraints.count_nulls(bars, schemas.BAR_KEY))
        == expected_null_counts
    )


def test_backtest_compounds_returns_on_days_with_predicted_gain(spark):
    predictions = [(1, 2, 101.0), (2, 3, 111.0), (3, 4, 55.0), (1, 4, 999.0)]
    rows = (
        (1, day(base), day(target), "m", price) for base, target, price in predictions
    )
    forecasts = make_df(
        schemas.FORECASTS, "ticker_id dt target_date model_name y_pred", *rows
    )
    expected = [
        ("m", day(2), 1, 1, 0.1, 1.1, 1.1, 0.0),
        ("m", day(3), 1, 1, -0.5, 0.55, 0.55, 0.5),
        ("m", day(4), 1, 0, 0.0, 0.55, 1.1, 0.5),
    ]
    bars = history([100.0, 110.0, 55.0, 110.0])
    assert_same_rows(trading.trading_backtest(forecasts, bars), expected)


def test_clean_symbols_strips_separators_but_keeps_zero_width_spaces(spark):
    cleaned = symbols.clean_symbols(
        make_symbol_list("\x1cA\x1f", "A\u00a0", "A\u200b", "\x1d")
    )
    assert to_sorted_tuples(cleaned.select("symbol", "n_entries")) == [
        ("A", 2),
        ("A\u200b", 1),
    ]
