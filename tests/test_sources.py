import math
import sqlite3
from contextlib import closing
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from barwright.days import DayRange
from barwright.plans import loads
from barwright.queries import ingest
from barwright.queries.scenario import CATCH_UP_DAYS
from barwright.queries.sql import load_sql
from barwright.runtime import scratch
from barwright.sources import csv_files
from barwright.sources.database import EXPORT_SCHEMA, Database, flag_altered_bars
from barwright.sources.feeds import LandedFeed, LiveFeed
from barwright.sources.inputs import read_symbol_list
from barwright.store import tables
from tests.support.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.support.faults import stopped_before_commit
from tests.support.rows import day, deliveries, make_delivery, make_df, make_symbol_list

WEEK_RANGE = DayRange(day(1), day(7))


@pytest.mark.parametrize(
    ("text", "symbols"),
    [
        ("tickers:\n  - AAA\n  -\n", ["AAA", None]),
        ("tickers: [005930, 0700, ON, 1.50]", ["005930", "0700", "ON", "1.50"]),
        ("tickers:\n", []),
        ("other: 1\n", []),
        ("", []),
    ],
)
def test_yaml_symbol_list_is_read_without_type_coercion(spark, tmp_path, text, symbols):
    (tmp_path / "list.yaml").write_text(text)
    symbols_df = read_symbol_list(spark, str(tmp_path / "list.yaml"))
    assert to_sorted_tuples(symbols_df.select("list_pos", "symbol")) == list(
        enumerate(symbols)
    )


@pytest.mark.parametrize("text", ["- AAA", "tickers: AAA"])
def test_yaml_with_invalid_structure_is_rejected(spark, tmp_path, text):
    (tmp_path / "list.yaml").write_text(text)
    with pytest.raises(ValueError, match="under the key 'tickers'"):
        read_symbol_list(spark, str(tmp_path / "list.yaml"))


def test_csv_round_trip_preserves_edge_case_symbols_and_numbers(spark, tmp_path):
    symbols = [
        "007",
        " pad ",
        "ØRE B",
        'a,"b"',
        "two\r\nlines",
        "back\\slash",
        "#a\rb",
        "null",
        "",
    ]
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        1e300,
        5e-324,
        -0.0,
        12.9,
    ]
    records = list(zip(range(9), symbols, numbers))
    deliveries_df = deliveries(
        *(make_delivery(seq, symbol, 1, number) for seq, symbol, number in records)
    )
    csv_files.write_csv(deliveries_df.repartition(3), str(tmp_path))
    actual_df = csv_files.read_csv(spark, str(tmp_path))
    assert_same_rows(
        actual_df.select("seq", "symbol", "adj_close"), records, tolerance=0
    )


def test_csv_headers_are_per_file_and_malformed_value_fails_only_its_symbol(
    spark, store, tmp_path
):
    # The 'n/a' value and the file without a Date column are intentionally malformed.
    files = {
        "swapped.csv": "seq,symbol,Date,Close,Open,Adj Close\n1,A,2024-01-01,1,2,3\n",
        "bad cell.csv": "symbol,Date,Close\nB,2024-01-01,n/a\nB,2024-01-02,1\nC,2024-01-01,4\n",
        "D.csv": "Note,Close,Date,Close,adj_close\nfine,5,2024-01-01,99,6\n",
        "E.csv": "Close\n7\n",
    }
    (tmp_path / "csv").mkdir()
    for name, text in files.items():
        (tmp_path / "csv" / name).write_text(text)
    deliveries_df = csv_files.read_csv(spark, str(tmp_path / "csv"))
    report_df = loads.backfill(
        store, make_symbol_list(*"ABCD"), LandedFeed(deliveries_df), today=day(5)
    )
    stored_df = store.read(tables.BARS).select("close", "open", "adj_close")
    assert to_sorted_tuples(stored_df) == [(1, 2, 3), (4, 0, 0), (5, 0, 6)]
    failed_df = report_df.where("status != 'loaded'").select(
        "symbol", "failed_dates", "reason"
    )
    assert to_sorted_tuples(failed_df) == [
        ("B", "2024-01-01", "download error: unreadable Close")
    ]
    assert (
        deliveries_df.where("symbol = 'E'").first().error_text
        == "the file has no Date column"
    )


def test_malformed_provider_files_are_logged_and_valid_files_load_exactly_once(
    store, tmp_path
):
    # All but the first two files are intentionally malformed.
    files = {
        "1_A%2FB.csv": b"Close,Date,Other\n1,2024-01-01,x\n2,2024-01-02\n3,2024-01-02\n",
        "2_A%2FB.csv": b"\xef\xbb\xbfDate,Close,Close\r\n2024-01-01,4,99\r\n\r\n",
        "3_C.csv": b'Date,Close\n2024-01-01,"1,204.5"\n',
        "4_D.csv": b"Close\n1\n",
        "5_E.csv": b"Date,Close\n",
        "6_F.csv": b"\xff\xfe",
        "notes.csv": b"Date\n2024-01-01\n",
    }
    (tmp_path / "files").mkdir()
    for name, content in files.items():
        (tmp_path / "files" / name).write_bytes(content)
    with stopped_before_commit(tables.BARS):
        loads.load_provider_files(store, str(tmp_path / "files"))
    for _ in range(2):
        report_df = loads.load_provider_files(store, str(tmp_path / "files")).where(
            "seq > 0"
        )
    assert to_sorted_tuples(
        report_df.select("seq", "row_no", "symbol", "status", "close")
    ) == [
        (1, 3, "A/B", "loaded", 3),
        (2, 1, "A/B", "loaded", 4),
        (3, 0, "C", "bad_number", None),
        (4, 0, "D", "bad_date", None),
        (5, 0, "E", "empty", None),
        (6, 0, "F", "download_error", None),
    ]
    specs = (tables.BARS, tables.TICKERS, tables.FAILED_DOWNLOADS)
    assert [store.read(spec).count() for spec in specs] == [2, 5, 5]


def test_provider_files_are_deduplicated_and_missing_values_default_to_zero(
    store, tmp_path
):
    # Synthetic data; the last two files are intentionally malformed.
    files = {
        "1_A.csv": "Date,Open,Close\n2024-01-01,1,2\n2024-01-02,3,4\n",
        "2_A.csv": "Date,Open,Close\n2024-01-02,7,8\n2024-01-02,,NaN\n",
        "3_.csv": "Date,Close\n2024-01-01,5\n",
        "4_A.csv": "Date,Close\n2024-01-01,9\n,9\n",
        "5_B.csv": "Date\n",
    }
    for folder in (tmp_path / "files", tmp_path / "files" / "again"):
        folder.mkdir()
        for name, text in files.items():
            (folder / name).write_text(text)
    report_df = loads.load_provider_files(store, str(tmp_path / "files"))
    assert to_sorted_tuples(
        report_df.select("seq", "row_no", "symbol", "status", "dt", "open", "close")
    ) == [
        (1, 1, "A", "loaded", day(1), 1, 2),
        (2, 2, "A", "loaded", day(2), 0, 0),
        (3, 1, "", "loaded", day(1), 0, 5),
        (4, 0, "A", "bad_date", None, None, None),
        (5, 0, "B", "empty", None, None, None),
    ]


def test_read_csv_accepts_lf_and_crlf_line_endings(spark, tmp_path):
    lines = [",".join(csv_files.CSV_SCHEMA.names), "1,A,2024-01-01,1,2,3,4,5,6", ""]
    (tmp_path / "unix.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "windows.csv").write_bytes("\r\n".join(lines).encode())
    assert to_sorted_tuples(
        csv_files.read_csv(spark, str(tmp_path)).select("volume")
    ) == [(6,), (6,)]


def test_live_backfill_retries_isolates_errors_and_downloads_once(
    spark, store, tmp_path
):
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    # The fake provider logs each call to a file because it runs in separate worker processes.
    def fake_download(symbol, start, end):
        with (call_log_dir / symbol).open("a") as log:
            log.write("x")
        if symbol == "DOWN" or (
            symbol == "FLAKY" and (call_log_dir / symbol).read_text() == "x"
        ):
            raise ConnectionError("no answer")
        if symbol == "NOTHING":
            return None
        values = {"GARBLED": ["n/a", 1, 2]}.get(symbol, [10.0, 99.0, 12.9])
        columns = [("Close", symbol), ("Close", "OTHER"), ("Volume", symbol)]
        last_day = pd.DatetimeIndex(
            [pd.Timestamp(end) - pd.Timedelta(days=1)], tz="Asia/Tokyo"
        )
        return pd.DataFrame([values], last_day, pd.MultiIndex.from_tuples(columns))

    feed = LiveFeed(
        str(tmp_path / "landing"), fake_download, connections=2, first_pause_seconds=0
    )
    symbols_df = make_symbol_list("DOWN", "FINE", "FLAKY", "GARBLED", "NOTHING")
    report_df = loads.backfill(store, symbols_df, feed, today=day(5))

    statuses = [
        status for _, status in to_sorted_tuples(report_df.select("symbol", "status"))
    ]
    assert statuses == ["failed", "loaded", "loaded", "failed", "empty"]
    bars_df = store.read(tables.BARS).select("dt", "close", "adj_close", "volume")
    assert to_sorted_tuples(bars_df) == [(day(5), 10, 0, 12)] * 2
    assert [len(log.read_text()) for log in sorted(call_log_dir.iterdir())] == [
        3,
        1,
        2,
        1,
        1,
    ]

    existing_seqs = {
        row.seq for row in spark.read.parquet(feed.landing_folder).collect()
    }
    assert (
        len(existing_seqs)
        == 2 + 2 * DayRange.backfill(day(5), loads.BACKFILL_YEARS).n_days
    )
    assert feed.deliveries(make_symbol_list("FINE"), WEEK_RANGE).first().seq > max(
        existing_seqs
    )


def test_live_catch_up_reports_all_failed_dates(store, tmp_path):
    def fake_download(symbol, start, end):
        raise ConnectionError("no answer")

    feed = LiveFeed(str(tmp_path / "landing"), fake_download, attempts=1)
    report_df = loads.catch_up(
        store, make_symbol_list("AAA"), feed, DayRange(day(2), day(4))
    )
    assert report_df.first().failed_dates == "2024-01-01, 2024-01-02, 2024-01-03"


def test_interrupted_download_resumes_with_remaining_symbols(
    spark, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls"
    symbols_df = make_symbol_list(*"ABCDEFGHIJKL")

    def fake_download(symbol, start, end):
        with call_log.open("a") as log:
            log.write(symbol)
        return pd.DataFrame({"Close": [1.0]}, [start])

    feed = LiveFeed(
        str(tmp_path / "landing"), fake_download, connections=2, symbols_per_task=2
    )
    first_batch_only = iter([LiveFeed._downloaded])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            LiveFeed, "_downloaded", lambda *args: next(first_batch_only)(*args)
        )
        feed.deliveries(symbols_df, WEEK_RANGE)
    assert 0 < len(call_log.read_text()) < 12
    for n_runs in (1, 2):
        assert feed.deliveries(symbols_df, WEEK_RANGE).count() == 12
        assert sorted(call_log.read_text()) == sorted("ABCDEFGHIJKL" * n_runs)


def test_simulated_live_fetch_replays_recorded_bars_and_errors(spark, inputs):
    recorded_sql = f"""
        SELECT p.*, count(p.error_text) OVER (PARTITION BY p.symbol) > 0 AS fails
        FROM (SELECT DISTINCT * FROM provider_bars) p
        WHERE symbol IN (SELECT symbol FROM ({load_sql("clean_symbols")})) AND seq IN (
            SELECT max(seq) FROM ({load_sql("normalize_bars")})
            WHERE dt BETWEEN '{CATCH_UP_DAYS.first}' AND '{CATCH_UP_DAYS.last}' GROUP BY symbol, dt
        )"""
    deliveries_df = ingest.provider_fetch_live(spark, inputs)
    bars_sql = f"SELECT symbol, bar_date, coalesce(close, 'NaN') FROM ({recorded_sql}) WHERE NOT fails"
    valid_df = deliveries_df.where("error_text IS NULL").select(
        "symbol", "bar_date", "close"
    )
    assert_same_rows(valid_df, run_sql(inputs, bars_sql))
    failed_df = (
        deliveries_df.where("error_text IS NOT NULL").select("symbol").distinct()
    )
    failures_sql = f"SELECT DISTINCT symbol FROM ({recorded_sql}) WHERE fails"
    assert_same_rows(failed_df, run_sql(inputs, failures_sql))


def test_missing_provider_library_fails_job(spark, tmp_path):
    def fake_download(symbol, start, end):
        raise ModuleNotFoundError("no client")

    with pytest.raises(Exception, match="no client"):
        LiveFeed(str(tmp_path), fake_download, attempts=1).deliveries(
            make_symbol_list("AAA"), WEEK_RANGE
        )


def test_database_export_upserts_in_batches_of_1000(spark, tmp_path):
    db_path = str(tmp_path / "bars.sqlite")
    statement_log = tmp_path / "statements"

    def connect():
        connection = sqlite3.connect(db_path)
        connection.set_trace_callback(
            partial(print, file=statement_log.open("a"), flush=True)
        )
        return connection

    database = Database(connect, "?", connections=1)
    rows = [(ticker_id, day(1), 1.0, 2**40) for ticker_id in range(2500)]
    database.upsert_bars(make_df(EXPORT_SCHEMA, "ticker_id dt close volume", *rows))
    inserts = [
        line
        for line in statement_log.read_text().splitlines()
        if line.startswith("INSERT")
    ]
    assert [line.count("2024-01-01") for line in inserts] == [1000, 1000, 500]

    changes_df = make_df(
        EXPORT_SCHEMA, "ticker_id dt close", (0, day(1), None), (0, day(2), 2.0)
    )
    assert_same_rows(Database.at(db_path).upsert_bars(changes_df), changes_df)
    with closing(sqlite3.connect(db_path)) as connection:
        totals = connection.execute(
            "SELECT count(*), count(close), max(volume) FROM ohlcv_daily"
        )
        assert totals.fetchone() == (2501, 2500, 2**40)


def test_flags_bars_updated_or_deleted_by_database_after_write(spark, tmp_path):
    database = Database.at(str(tmp_path / "bars.sqlite"), connections=2)
    database.upsert_bars(make_df(EXPORT_SCHEMA, "ticker_id dt close", (1, day(1), 9.0)))
    with closing(database.connect()) as connection:
        connection.executescript(
            """CREATE TRIGGER tidy AFTER INSERT ON ohlcv_daily BEGIN
                UPDATE ohlcv_daily SET close = 100 WHERE close > 100;
                DELETE FROM ohlcv_daily WHERE close < 0;
            END"""
        )
    bars = [(1, day(2), 5.0), (2, day(2), 500.0), (3, day(2), -5.0)]
    source_df = make_df(EXPORT_SCHEMA, "ticker_id dt close", *bars)
    report_df = flag_altered_bars(database.upsert_bars(source_df), source_df)
    expected = [(1, 5.0, False), (2, 100.0, True), (3, None, True)]
    assert_same_rows(report_df.select("ticker_id", "close", "is_altered"), expected)


def test_rejects_sql_injection_in_table_name():
    with pytest.raises(ValueError):
        Database.at("bars.sqlite", table="bars; DROP TABLE bars")


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=Path
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_cluster_checkpoint_dir():
    scratch_path = scratch.new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared/"), "store"
    )
    assert scratch_path.startswith("hdfs:///shared/barwright/store-")


def test_cluster_without_checkpoint_dir_is_rejected():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session("yarn", None))
