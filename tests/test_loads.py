from datetime import UTC, datetime

import pytest

from barwright import schemas
from barwright.days import DayRange
from barwright.operators.features import TRAINING_COLUMNS, build_training_rows
from barwright.operators.symbols import with_symbols
from barwright.plans import loads, maintenance, publishing, training_table
from barwright.queries.loads import ticker_register
from barwright.queries.sql import load_sql
from barwright.sources.feeds import LandedFeed
from barwright.store import Store, tables
from barwright.store.tables import BARS, TICKERS, TRAINING
from tests.support.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.support.faults import settings, stopped_before_commit
from tests.support.rows import (
    add_tickers,
    day,
    deliveries,
    make_delivery,
    make_df,
    history,
    make_symbol_list,
)


def prices(store):
    bars = with_symbols(store.read(BARS), store.read(TICKERS))
    return to_sorted_tuples(bars.select("symbol", "dt", "adj_close"))


def staged(*rows):
    return make_df(schemas.STAGED_BARS, "seq ticker_id dt adj_close volume", *rows)


class RecordingFeed(LandedFeed):
    asked = []

    def deliveries(self, symbols, days):
        self.asked[:] = [
            symbol for (symbol,) in to_sorted_tuples(symbols.select("symbol"))
        ]
        return self.landed


def test_new_tickers_get_ids_above_existing_max_in_list_order(spark, inputs):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = ticker_register(spark, inputs)
    existing_tickers = run_sql(
        inputs, "SELECT symbol, * EXCLUDE (symbol), false FROM tickers"
    )
    assert_same_rows(result.filter("NOT is_new"), existing_tickers)

    new_tickers = result.filter("is_new").orderBy("ticker_id").collect()
    first_entries = run_sql(
        inputs,
        f"""SELECT DISTINCT ON (symbol) symbol, name, exchange, currency
        FROM ({load_sql("listed_entries")}) ANTI JOIN tickers USING (symbol) ORDER BY list_pos""",
    )
    details = [
        {name: row[name] for name in first_entries.column_names} for row in new_tickers
    ]
    assert details == first_entries.to_pylist()
    assert len({row.ticker_id for row in new_tickers}) == len(new_tickers) > 0
    assert new_tickers[0].ticker_id > max(existing_tickers["ticker_id"].to_pylist())


def test_backfill_loads_skips_or_reports_each_symbol(store):
    add_tickers(store, BBB=1)
    store.bulk_load(BARS, history([7.0]))
    feed = RecordingFeed(
        deliveries(
            make_delivery(2, "AAA", 1, 11.0),
            *[make_delivery(1, "AAA", 1, 10.0)] * 2,
            make_delivery(3, "AAA", 2, 20.0),
            make_delivery(4, "AAA", 9, 90.0, error_text="after the range"),
            make_delivery(5, "BBB", 2, 8.0),
            make_delivery(6, "CCC", 1, 1.0),
            make_delivery(7, "CCC", 2, None, error_text="timed out"),
        )
    )
    symbol_list = make_symbol_list("AAA", "BBB", "CCC", "DDD")
    with stopped_before_commit(BARS):
        loads.backfill(store, symbol_list, feed, today=day(5))
    loads.backfill(store, symbol_list, feed, today=day(5))

    assert feed.asked == ["AAA", "CCC", "DDD"]
    assert prices(store) == [
        ("AAA", day(1), 10),
        ("AAA", day(2), 20),
        ("BBB", day(1), 7),
    ]
    assert store.read(TICKERS).count() == 4
    log = store.read(tables.LOAD_LOG)
    assert to_sorted_tuples(
        log.select("symbol", "status", "rows_attempted", "failed_dates", "reason")
    ) == [
        ("AAA", "loaded", 3, "", None),
        ("BBB", "skipped", 0, "", None),
        ("CCC", "failed", 0, "2024-01-02", "download error: timed out"),
        ("DDD", "empty", 0, "", None),
    ]

    rows_before_rerun = [to_sorted_tuples(store.read(spec)) for spec in (TICKERS, BARS)]
    loads.backfill(store, symbol_list, feed, today=day(5))
    assert [
        to_sorted_tuples(store.read(spec)) for spec in (TICKERS, BARS)
    ] == rows_before_rerun


def test_catch_up_matches_out_of_order_daily_upserts(spark, store, tmp_path):
    feed = LandedFeed(
        deliveries(
            make_delivery(1, "AAA", 1, 10.0),
            make_delivery(2, "AAA", 1, 11.0),
            make_delivery(3, "AAA", 2, 20.0),
            make_delivery(4, "AAA", 2, None, error_text=""),
            make_delivery(5, "BBB", 2, 5.0),
            make_delivery(6, "BBB", 3, 6.0),
            make_delivery(7, "UNLISTED", 1, 1.0),
        )
    )
    symbol_list = make_symbol_list("AAA", "BBB")
    daily_store = Store(spark, str(tmp_path / "daily"))
    loads.catch_up(store, symbol_list, feed, DayRange(day(2), day(3)))
    for logical_date in (day(3), day(2)):
        loads.daily_upsert(daily_store, symbol_list, feed, logical_date, source="desk")
    assert (
        prices(store)
        == prices(daily_store)
        == [("AAA", day(1), 11), ("BBB", day(2), 5)]
    )
    assert to_sorted_tuples(daily_store.read(BARS).select("source").distinct()) == [
        ("desk",)
    ]


def test_invalid_corrections_are_quarantined_once_with_reason(store):
    add_tickers(store, AAA=1)
    batch = staged(
        (1, None, day(1), 1.0, 5),
        (2, 1, None, 1.0, 5),
        *[(3, 9, day(1), 1.0, 5)] * 2,
        (5, 1, day(1), 2.0, 5),
        (4, 1, day(1), 1.0, 5),
    )
    for _ in range(2):
        loads.apply_corrections(store, batch)
    assert to_sorted_tuples(store.read(BARS).select("adj_close", "source")) == [
        (2.0, None)
    ]
    rejects = to_sorted_tuples(store.read(tables.REJECTED_BARS).select("seq", "reason"))
    assert rejects == [(1, "null_ticker_id"), (2, "null_dt"), (3, "unknown_ticker")]


def test_loading_succeeds_and_logs_when_every_download_fails(store):
    failed_frame = (1, "AAA", "refused")
    empty_frame = (2, "AAA", None)
    downloads = make_df(
        schemas.FRAMES, "seq symbol error_text", failed_frame, empty_frame
    )
    loads.upsert_frames(store, make_symbol_list("AAA"), downloads)
    assert prices(store) == []
    assert to_sorted_tuples(store.read(tables.FAILED_DOWNLOADS)) == [
        (1, "AAA", "download_error", "refused")
    ]


def test_training_rebuild_upserts_without_deleting(store):
    first_run_at = datetime(2024, 2, 1, tzinfo=UTC)
    second_run_at = datetime(2024, 3, 1, tzinfo=UTC)
    add_tickers(store, AAA=1)
    store.bulk_load(BARS, history([10, 20, 30, 40]))
    training_table.build_training_table(store, first_run_at)
    original_ids = to_sorted_tuples(store.read(TRAINING).select("asof_date", "id"))
    loads.apply_corrections(
        store,
        staged(
            (1, 1, day(1), None, 5), (2, 1, day(4), 44.0, 5), (3, 1, day(5), 50.0, 5)
        ),
    )
    training_table.build_training_table(store, second_run_at)
    training_df = store.read(TRAINING)
    assert to_sorted_tuples(
        training_df.select("asof_date", "lag_close_1", "y_price_next", "created_at")
    ) == [
        (day(2), 10, 30, first_run_at),
        (day(3), 20, 44, first_run_at),
        (day(4), 30, 50, second_run_at),
    ]
    assert to_sorted_tuples(training_df.select("asof_date", "id"))[:2] == original_ids


@pytest.mark.parametrize("stop_at", [TRAINING, BARS], ids=lambda spec: spec.name)
def test_refresh_retried_after_failure_matches_full_rebuild(store, stop_at):
    add_tickers(store, AAA=1, BBB=2)
    store.bulk_load(
        BARS, history(list(range(1, 50))).union(history([3, 4, 5], ticker_id=2))
    )
    training_table.build_training_table(store)
    batch = staged(
        (1, 1, day(10), 99.0, 7), (2, 1, day(50), 1.0, 5), (3, 2, day(2), 4.0, 5)
    )
    with stopped_before_commit(stop_at):
        training_table.correct_and_refresh(store, batch)
    assert training_table.correct_and_refresh(store, batch).count() == 22
    rebuilt_df = build_training_rows(store.read(BARS))
    assert_same_rows(store.read(TRAINING).select(*TRAINING_COLUMNS), rebuilt_df)


def test_ticker_removal_leaves_no_orphans_and_clears_whole_partitions(store):
    add_tickers(store, KEEP=1, DROP=2)
    store.bulk_load(
        BARS, history([1, 2]).union(history([1, 2, 3], ticker_id=2, step=40))
    )
    training_table.build_training_table(store)
    publishing.publish_features(store)
    expected_bars = to_sorted_tuples(store.read(BARS).filter("ticker_id = 1"))

    maintenance.remove_unlisted_tickers(store, make_symbol_list(" ", None))
    assert store.read(BARS).count() == 5
    with stopped_before_commit(TRAINING):
        maintenance.remove_unlisted_tickers(store, make_symbol_list("KEEP"))
    assert store.read(TICKERS).count() == 2

    maintenance.remove_unlisted_tickers(store, make_symbol_list("KEEP"))
    assert to_sorted_tuples(store.read(BARS)) == expected_bars
    counts = [store.read(spec).count() for spec in (TICKERS, TRAINING, tables.FEATURES)]
    assert counts == [1, 0, 2]
