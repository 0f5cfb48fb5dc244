"""Tests for parsing symbols, deliveries and downloads. All malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest

from barwright import schemas
from barwright.days import DayRange, months_before
from barwright.operators import frames, normalize, symbols
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.faults import settings
from tests.support.rows import day, deliveries, make_delivery, make_df, make_symbol_list


def test_clean_symbols_trims_whitespace_and_preserves_case(spark):
    symbols_df = make_symbol_list(
        " AAA ", "", "\tBBB\u3000", "aaa", "AAA\n", None, "\xa0", "\u200bC", "0 7"
    )
    expected = [
        ("AAA", 0, 2),
        ("BBB", 2, 1),
        ("aaa", 3, 1),
        ("\u200bC", 7, 1),
        ("0 7", 8, 1),
    ]
    cleaned_df = symbols.clean_symbols(symbols_df)
    assert_same_rows(cleaned_df.select("symbol", "list_pos", "n_entries"), expected)


def test_resolve_ticker_ids_raises_on_unregistered_symbol(spark):
    tickers_df = make_df(schemas.TICKERS, "ticker_id symbol", (1, "AAA"))
    with pytest.raises(Exception, match="no ticker is registered for symbol aaa"):
        symbols.resolve_ticker_ids(make_symbol_list("AAA", "aaa"), tickers_df).collect()


def test_day_ranges():
    assert DayRange.backfill(date(2025, 9, 6), 3) == DayRange(
        date(2022, 9, 7), date(2025, 9, 6)
    )
    assert DayRange.backfill(date(2025, 9, 6), 3).n_days == 1096
    assert DayRange.daily(date(2024, 3, 1)) == DayRange(
        date(2024, 2, 29), date(2024, 2, 29)
    )
    assert months_before(date(2024, 2, 1), 2) == [
        DayRange.month(2023, 12),
        DayRange.month(2024, 1),
    ]
    with pytest.raises(ValueError):
        DayRange.daily(date(2024, 3, 1), lookback_days=0)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_deliveries_are_cast_or_flagged_invalid(spark, ansi):
    cases = [
        ({"bar_date": "2024-01-02 00:00:00+09:00"}, (day(2), "ok", 1.5, 5)),
        ({"bar_date": "2024-01-02T23:59:00-11:00"}, (day(2), "ok", 1.5, 5)),
        ({"bar_date": "2023-02-29"}, (None, "undated", None, None)),
        ({"bar_date": "2024-1-2", "error_text": "gone"}, (None, "undated", None, None)),
        ({"adj_close": math.nan, "close": 3.0, "volume": None}, (day(1), "ok", 0.0, 0)),
        ({"volume": -12.9}, (day(1), "ok", 1.5, -12)),
        ({"volume": -(2.0**63)}, (day(1), "ok", 1.5, -(2**63))),
        ({"volume": 2.0**63}, (day(1), "failed", None, None)),
        ({"error_text": ""}, (day(1), "failed", None, None)),
    ]
    raw_df = deliveries(
        *(
            make_delivery(seq, "A", 1, 1.5, **overrides)
            for seq, (overrides, _) in enumerate(cases)
        )
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        classified_df = normalize.classify_deliveries(raw_df).select(
            "seq", "dt", "status", "adj_close", "volume"
        )
        assert_same_rows(
            classified_df, [(seq, *expected) for seq, (_, expected) in enumerate(cases)]
        )
        valid_df = normalize.get_valid_bars(raw_df).select(
            classified_df.drop("status").columns
        )
        assert_same_rows(valid_df, classified_df.filter("status = 'ok'").drop("status"))
    assert_same_rows(
        normalize.get_rejected_deliveries(raw_df).select("reason").distinct(),
        [("unreadable date",), ("volume out of range",), ("download error: ",)],
    )


def test_standardize_columns_flattens_nested_and_duplicate_columns(spark):
    export_df = spark.createDataFrame(
        [(datetime(2024, 1, 2, 23), (10.0, 99.0), 77.0, (12,), 1.0, 0.5)],
        "Date timestamp_ntz, Close struct<AAA: double, BBB: double>, Close double, "
        "Volume struct<AAA: long>, OPEN double, Dividends double",
    )
    assert normalize.standardize_columns(export_df).first().asDict() == {
        "bar_date": "2024-01-02 23:00:00",
        "close": 10.0,
        "volume": 12.0,
        "Dividends": 0.5,
        **dict.fromkeys(("open", "high", "low", "adj_close")),
    }


def test_standardize_columns_rejects_timezone_aware_timestamps(spark):
    with pytest.raises(TypeError, match="exchange time"):
        normalize.standardize_columns(spark.sql("SELECT current_timestamp() AS Date"))


def test_parse_frames_uses_first_series_per_field(spark):
    series = [
        (["CLOSE"], ["n/a", "n/a"]),
        (["Close", "AAA"], ["10", "NaN", "surplus"]),
        (["close", "BBB"], ["99", "99"]),
        (["Volume"], ["5.25e9"]),
    ]
    frames_df = make_df(
        schemas.FRAMES,
        "seq symbol bar_dates series",
        *[(1, "A", [str(day(1))] * 2, series)] * 2,
    )
    bars_df = frames.explode_frame_bars(frames.parse_frames(frames_df))
    expected = [(1, day(1), 10.0, 0.0, 5_250_000_000), (2, day(1), 0.0, 0.0, 0)]
    assert_same_rows(
        bars_df.select("row_no", "dt", "close", "adj_close", "volume"), expected
    )


def test_frame_status_uses_first_matching_rule(spark):
    valid_dates = [str(day(1))]
    cases = [
        ("download_error", "", None, None),
        ("empty", None, [], [(["Close"], ["x"])]),
        ("bad_date", None, [*valid_dates, None], [(["Close"], ["x"])]),
        ("bad_number", None, valid_dates, [(["Close"], ["1,204.5"])]),
        ("bad_number", None, valid_dates, [(["Close"], ["1 "])]),
        ("bad_number", None, valid_dates, [(["Volume"], ["1e30"])]),
        ("ok", None, valid_dates, [(["Close"], ["1e30"])]),
        ("ok", None, valid_dates, None),
    ]
    rows = ((seq, *case[1:]) for seq, case in enumerate(cases))
    parsed_df = frames.parse_frames(
        make_df(schemas.FRAMES, "seq error_text bar_dates series", *rows)
    )
    statuses = to_sorted_tuples(
        frames.summarize_frame_status(parsed_df).select("seq", "status")
    )
    assert statuses == [(seq, case[0]) for seq, case in enumerate(cases)]
    assert frames.explode_frame_bars(parsed_df).count() == 2
