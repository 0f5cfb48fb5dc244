"""Tests that small batches are cheap on a populated store and consistent with other loads."""

import re
from unittest.mock import Mock, patch

import pytest

from barwright import schemas
from barwright.days import DayRange
from barwright.operators import features, incremental
from barwright.plans import loads, training_table
from barwright.sources.feeds import LandedFeed
from barwright.store.checks import ConstraintError
from barwright.store.tables import (
    BAR_SPANS,
    BARS,
    CORRECTIONS,
    DELIVERY_TALLIES,
    TICKERS,
    TRAINING,
    UNSCORED_FORECASTS,
)
from barwright.streaming import bars, monitors, runner
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.faults import counting_written_rows, settings
from tests.support.rows import (
    add_tickers,
    day,
    deliveries,
    make_delivery,
    make_df,
    history,
    make_symbol_list,
)


@pytest.fixture
def stream(spark, store, tmp_path):
    """Return a helper that appends rows to the landing folder and runs a stream to completion."""

    def run_stream(start_query, df):
        df.write.parquet(str(tmp_path / "landing"), mode="append")
        stream_df = runner.read_landing_stream(
            spark, str(tmp_path / "landing"), df.schema
        )
        start_query(store, stream_df).awaitTermination()

    return run_stream


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (bars.start_ingest_with_training, {"ohlcv_daily": 1, "training_dataset": 21}),
        (
            monitors.start_corrections,
            {"delivery_ledger": 1, "delivery_tallies": 1, "bar_corrections": 1},
        ),
        (monitors.start_feed_health, {"feed_ledger": 1, "feed_health": 1}),
    ],
)
def test_single_correction_writes_only_affected_keys(store, stream, start, expected):
    initial_records = [
        make_delivery(n, "AB"[n % 2], 1 + n // 2, float(n)) for n in range(120)
    ]
    stream(start, deliveries(*initial_records))
    corrected_day = 30 if "ohlcv_daily" in expected else 50
    with counting_written_rows(store) as written_counts:
        stream(start, deliveries(make_delivery(999, "A", corrected_day, 0.5)))
    assert written_counts == expected


def test_stored_delivery_aggregates_are_shuffled_once_per_batch(
    spark, store, stream, capsys
):
    for seq in (1, 2):
        stream(
            monitors.start_corrections,
            deliveries(make_delivery(seq, "A", 1, float(seq))),
        )
    with patch.object(store, "upsert", wraps=store.upsert) as upsert_spy:
        stream(monitors.start_corrections, deliveries(make_delivery(3, "A", 1, 3.0)))
    assert [call.args[0] for call in upsert_spy.call_args_list] == [CORRECTIONS]
    assert to_sorted_tuples(store.read(CORRECTIONS)) == [
        ("A", day(1), 3, 1, 3, 1.0, 3.0, True)
    ]

    table = store.table(DELIVERY_TALLIES)
    current_df = table.read_by_key(table.extent_of(table.read()))
    assert current_df.collect() == table.read().collect()
    current_df.groupBy(*DELIVERY_TALLIES.key).count().explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_refresh_pushes_down_date_bounds_even_for_new_and_halted_tickers(
    spark, store, capsys
):
    add_tickers(store, OLD=1, NEW=2, HALTED=3)
    store.bulk_load(
        BARS, history([1.0] * 400).union(history([2.0, 3.0, 4.0], ticker_id=3))
    )
    training_table.build_training_table(store)
    for ticker_id, n_partitions in ((1, 3), (2, 1), (3, 14)):
        changed_df = make_df(
            schemas.BARS, "ticker_id dt adj_close", (ticker_id, day(401), 7.0)
        )
        store.upsert(BARS, changed_df)
        context_df = training_table.bars_around(store, changed_df)
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            context_df.explain()
        scans = re.findall(r"PushedFilters: .*", capsys.readouterr().out)
        assert scans and all(
            f"{op}ThanOrEqual(dt" in scan
            for op in ("Greater", "Less")
            for scan in scans
        )
        assert (
            len(
                {re.search("period=[^/]+", path)[0] for path in context_df.inputFiles()}
            )
            == n_partitions
        )
        training_table.refresh(store, changed_df)
    rebuilt_df = features.build_training_rows(store.read(BARS))
    assert_same_rows(store.read(TRAINING).select(rebuilt_df.columns), rebuilt_df)


@pytest.mark.parametrize(
    ("first", "last", "counted"),
    [(1, 300, []), (200, 300, [(140, 199)]), (150, 160, [(90, 220)])],
)
def test_counts_only_margins_ending_within_ticker_history_in_single_scan(
    store, capsys, first, last, counted
):
    add_tickers(store, AAA=1)
    store.bulk_load(BARS, history([1.0] * 300))
    changed_df = make_df(schemas.BARS, "ticker_id dt", (1, day(first)), (1, day(last)))
    spans_df = make_df(
        BAR_SPANS.schema, "ticker_id first_dt last_dt", (1, day(1), day(300))
    )
    read_spy = Mock(wraps=store.table(BARS).read_days)
    with patch.object(
        incremental, "checkpointed", wraps=incremental.checkpointed
    ) as checkpoint_spy:
        incremental.read_context_bars(read_spy, spans_df, changed_df)
    for call in checkpoint_spy.call_args_list:
        call.args[0].select("*").explain()
    assert capsys.readouterr().out.count("FileScan") == len(counted)
    _, *margin_ranges = (call.args[0] for call in read_spy.call_args_list)
    assert margin_ranges == [DayRange(day(start), day(end)) for start, end in counted]


def test_ingest_deduplicates_and_resolves_ticker_ids_once(
    spark, store, tmp_path, capsys
):
    # Synthetic data: a duplicate, a correction, an empty symbol and two invalid rows.
    records = [
        *[make_delivery(1, "A", 1, 1.0)] * 2,
        make_delivery(2, "A", 1, 2.0),
        make_delivery(3, "", 1, None),
        make_delivery(4, "FAILED", 1, 1.0, error_text="timeout"),
        make_delivery(5, "UNDATED", 1, 1.0, bar_date=None),
    ]
    deliveries(*records).write.parquet(str(tmp_path / "batch"))
    with patch.object(
        bars, "register_symbols", wraps=bars.register_symbols
    ) as register_spy:
        ingested_df = bars.ingest(store, spark.read.parquet(str(tmp_path / "batch")))
    joined_df = store.read(TICKERS).join(
        ingested_df.drop("symbol"), "ticker_id", "left"
    )
    assert to_sorted_tuples(joined_df.select("symbol", "dt", "adj_close")) == [
        ("", day(1), 0),
        ("A", day(1), 2),
    ]
    assert bars.ingest(store, deliveries()).isEmpty()
    with pytest.raises(ConstraintError, match="1 rows lack"):
        bars.ingest(store, deliveries(make_delivery(6, None, 1, 1.0)))

    assert register_spy.call_args.args[1].inputFiles() == []
    ingested_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_stale_streamed_delivery_does_not_overwrite_daily_load(store, stream):
    feed = LandedFeed(
        deliveries(make_delivery(5, "AAA", 1, 10.0), make_delivery(9, "AAA", 1, 11.0))
    )
    loads.daily_upsert(store, make_symbol_list("AAA"), feed, day(2))
    for seq, price, expected in ((5, 10.0, 11), (10, 12.0, 12)):
        stream(bars.start_ingest, deliveries(make_delivery(seq, "AAA", 1, price)))
        assert to_sorted_tuples(store.read(BARS).select("adj_close")) == [(expected,)]


def test_pending_forecast_is_scored_when_target_bar_arrives(store, stream):
    add_tickers(store, AAA=1)
    columns = "id ticker_id target_date model_name y_pred"
    forecasts_df = make_df(
        schemas.FORECASTS, columns, *((n, 1, day(n), "ridge", 13.0) for n in (1, 2))
    )
    stream(monitors.start_weekly_errors, forecasts_df)
    assert monitors.WEEKLY_ERRORS.read(store).isEmpty()
    store.upsert(BARS, history([10.0]))
    for _ in range(2):
        stream(monitors.start_weekly_errors, forecasts_df.limit(0))
        assert to_sorted_tuples(monitors.WEEKLY_ERRORS.read(store)) == [
            ("ridge", day(1), 1, 3, 3)
        ]
    assert to_sorted_tuples(store.read(UNSCORED_FORECASTS).select("id")) == [(2,)]


def test_backlog_is_processed_in_bounded_micro_batches(spark, store, tmp_path):
    archive_df = spark.range(0, 40, 1, 1)
    landing_dir = str(tmp_path / "landing")
    batch_sizes = []
    assert list(runner.land_in_batches(archive_df, "id", landing_dir, 4)) == [
        0,
        1,
        2,
        3,
    ]
    backlog_df = runner.read_landing_stream(
        spark, landing_dir, archive_df.schema, max_batch_bytes=1
    )
    query = runner.start(
        store, "sizes", backlog_df, lambda df: batch_sizes.append(df.count())
    )
    query.awaitTermination()
    assert batch_sizes == [10] * 4
