from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barwright import schemas
from barwright.days import DayRange
from barwright.operators import joins
from barwright.plans import maintenance
from barwright.store import ConcurrentWriteError, ConstraintError, Store, tables
from barwright.store import table as table_module
from barwright.store.tables import BARS, FORECASTS
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.faults import counting_written_rows, stopped_before_commit
from tests.support.rows import add_tickers, day, make_df, history

STORED_BAR_ROWS = [
    (11, 1, day(-2), 9.0),
    (12, 1, day(2), 10.0),
    (13, 1, day(3), 11.0),
    (14, 1, day(4), 12.0),
]


def stored_bars():
    return make_df(schemas.BARS, "id ticker_id dt close", *STORED_BAR_ROWS)


def batch(*rows):
    rows = rows or [(1, day(3), 99.0), (1, day(4), None), (1, day(5), 13.0)]
    return make_df(schemas.BARS, "ticker_id dt close", *rows).select(
        "ticker_id", "dt", "close"
    )


def read_closes(store):
    return [
        close
        for _, close in sorted(to_sorted_tuples(store.read(BARS).select("dt", "close")))
    ]


@pytest.fixture(params=["few keys", "many keys"])
def either_join(request, monkeypatch):
    if request.param == "many keys":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture(params=["loaded", "adopted"])
def filled(request, store, tmp_path):
    add_tickers(store, AAA=1)
    if request.param == "loaded":
        store.bulk_load(BARS, stored_bars())
    else:
        stored_bars().write.parquet(str(tmp_path / "export"))
        store.table(BARS).adopt(str(tmp_path / "export"))
    return store


def test_insert_ignore_preserves_existing_rows_and_sets_default_source(
    filled, either_join
):
    for _ in range(2):
        filled.insert_ignore(BARS, batch())
        assert read_closes(filled) == [9, 10, 11, 12, 13]
    assert to_sorted_tuples(filled.read(BARS).filter("id > 14").select("source")) == [
        ("yfinance",)
    ]


def test_upsert_writes_nulls_preserves_ids_and_is_idempotent(filled, either_join):
    filled.upsert(BARS, batch())
    after_first_upsert = to_sorted_tuples(filled.read(BARS))
    assert read_closes(filled) == [9, 10, 99, None, 13]
    existing_df = filled.read(BARS).filter("id <= 14").select("id", "ticker_id", "dt")
    assert_same_rows(existing_df, [row[:3] for row in STORED_BAR_ROWS])
    filled.upsert(BARS, batch())
    assert to_sorted_tuples(filled.read(BARS)) == after_first_upsert


def test_failure_before_commit_leaves_table_unchanged(filled):
    with stopped_before_commit(BARS):
        filled.upsert(BARS, batch())
    assert read_closes(filled) == [9, 10, 11, 12]
    assert [
        Path(folder).parent.name for folder in filled.table(BARS).unused_folders()
    ] == ["data"]
    filled.upsert(BARS, batch())
    assert read_closes(filled) == [9, 10, 99, None, 13]


def test_deleted_row_ids_are_not_reused(filled):
    filled.table(BARS).replace_all(filled.read(BARS).limit(0))
    filled.upsert(BARS, batch())
    assert filled.read(BARS).agg(F.min("id")).first()[0] > 14


def test_upsert_writes_only_changed_rows(store, either_join):
    add_tickers(store, AAA=1)
    store.bulk_load(
        BARS, history([1.0] * 400).withColumn("source", F.lit(schemas.DEFAULT_SOURCE))
    )
    before_df = store.read(BARS)
    corrections = [(1, day(n), float(n)) for n in range(1, 400, 40)]
    for n_expected in (len(corrections), 0):
        with counting_written_rows(store) as written_counts:
            store.upsert(BARS, batch(*corrections, (1, day(2), 500.0)))
        assert written_counts[BARS.name] == n_expected
    assert_same_rows(
        store.read(BARS).filter("close < 500")["ticker_id", "dt", "close"], corrections
    )
    assert set(before_df.inputFiles()) < set(store.read(BARS).inputFiles())
    assert before_df.filter("close = 500").count() == store.read(BARS).count() == 400


def test_upsert_skips_stale_version(store):
    add_tickers(store, AAA=1)
    rows = (1, day(1), 1.0, 9), (1, day(1), 2.0, 5)
    versions_df = make_df(BARS.schema, "ticker_id dt close seq", *rows)
    store.upsert(BARS, versions_df.filter("seq = 9"), newer_by="seq")
    with counting_written_rows(store) as written_counts:
        store.upsert(BARS, versions_df.filter("seq = 5"), newer_by="seq")
    assert not written_counts and read_closes(store) == [1]


def test_compaction_merges_latest_revisions(filled, capsys):
    for close in (1.0, 2.0):
        filled.upsert(BARS, batch((1, day(3), close), (1, day(5), close)))
    before_compaction = to_sorted_tuples(filled.read(BARS))
    assert read_closes(filled) == [9, 10, 2, 12, 2]
    maintenance.compact(filled)
    assert to_sorted_tuples(filled.read(BARS)) == before_compaction
    filled.read(BARS).explain()
    assert "Join" not in capsys.readouterr().out
    unused = filled.table(BARS).unused_folders()
    assert unused and not any(
        folder in path for folder in unused for path in filled.read(BARS).inputFiles()
    )


def test_removing_ticker_deletes_only_its_revisions(store):
    add_tickers(store, AAA=1, BBB=2)
    for close in (1.0, 2.0):
        store.upsert(
            BARS, batch((1, day(3), close), (2, day(3), close), (2, day(9), close))
        )
    maintenance.remove_tickers(
        store, store.read(tables.TICKERS).filter("ticker_id = 1")
    )
    assert to_sorted_tuples(store.read(BARS).select("ticker_id", "close")) == [
        (2, 2),
        (2, 2),
    ]


@pytest.mark.parametrize(
    ("ids", "complaint"),
    [((1, 1), "2 rows share their key"), ((1, None), "1 rows lack one of")],
)
def test_bulk_load_rejects_duplicate_and_null_ids(store, ids, complaint):
    with pytest.raises(ConstraintError, match=complaint):
        add_tickers(store, AAA=ids[0], BBB=ids[1])


def test_bulk_load_rejects_training_rows_with_unknown_tickers(store):
    training_df = make_df(
        tables.TRAINING.schema,
        "id ticker_id asof_date y_price_next",
        (1, 7, day(1), 1.0),
    )
    with pytest.raises(ConstraintError, match="unknown ticker"):
        store.bulk_load(tables.TRAINING, training_df)


@pytest.mark.parametrize("grain", ["day", "week", "year"])
def test_reopened_store_keeps_original_partition_granularity(spark, tmp_path, grain):
    original_store = Store(spark, str(tmp_path), grain)
    add_tickers(original_store, AAA=1)
    original_store.bulk_load(BARS, stored_bars())
    reopened_store = Store(spark, str(tmp_path), "month")
    assert reopened_store.grain == grain
    reopened_store.upsert(
        BARS, batch((1, day(-2), 1.0), *((1, day(n), 2.0) for n in range(4, 9)))
    )
    assert read_closes(reopened_store) == [1, 10, 11, 2, 2, 2, 2, 2]
    assert reopened_store.table(BARS).read_days(DayRange(day(1), day(4))).count() == 3


def test_upsert_handles_calendar_boundary_dates(store):
    add_tickers(store, AAA=1)
    # 1582-10-10 does not exist in the hybrid Julian/Gregorian calendar that parts of the JVM still use.
    for dates in ([date.min, date.max], [date(1582, 10, 10)]):
        for close in (1.0, 2.0):
            store.upsert(BARS, batch(*((1, dt, close) for dt in dates)))
    assert read_closes(store) == [2, 2, 2]


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(1, day(9), 1.0), (1, day(9), 2.0)], "2 rows share their key"),
        ([(1, None, 1.0)], "1 rows lack one of"),
        ([(2, day(9), 1.0)], "1 rows have an unknown ticker"),
    ],
)
def test_constraint_violation_rejects_entire_batch(store, rows, complaint):
    add_tickers(store, AAA=1)
    with pytest.raises(ConstraintError, match=complaint):
        store.upsert(BARS, batch((1, day(1), 1.0), *rows))
    assert read_closes(store) == []


def test_created_at_is_set_once_and_null_keys_never_conflict(store, either_join):
    add_tickers(store, AAA=1)
    columns = "ticker_id dt target_date model_name y_pred"
    timestamps = datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 2, 1, tzinfo=UTC)
    for price, now in enumerate(timestamps):
        rows = [(1, day(1), day(2), model, float(price)) for model in ("ridge", None)]
        forecasts_df = make_df(schemas.FORECASTS, columns, *rows).select(
            columns.split()
        )
        store.upsert(FORECASTS, forecasts_df, now)
    expected = [
        ("ridge", 1.0, timestamps[0]),
        (None, 0.0, timestamps[0]),
        (None, 1.0, timestamps[1]),
    ]
    assert_same_rows(
        store.read(FORECASTS).select("model_name", "y_pred", "created_at"), expected
    )


def test_generated_ids_are_unique_across_partitions_and_writes(spark, store):
    add_tickers(store, AAA=1, BBB=2)
    for ticker_id in (1, 2):
        date_col = F.date_add(F.lit(day(1)), F.col("id").cast("int")).alias("dt")
        bars_df = spark.range(0, 200, 1, 7).select(
            "id", F.lit(ticker_id).alias("ticker_id"), date_col
        )
        store.insert_ignore(BARS, bars_df)
    assert store.read(BARS).select("id").distinct().count() == 400


def test_concurrent_write_fails_without_overwriting_first_commit(store):
    first_writer = store.table(BARS)
    second_writer = store.table(BARS)
    bars_df = stored_bars().withColumn("seq", F.lit(0).cast("long"))
    first_writer.write(bars_df)
    with pytest.raises(ConcurrentWriteError):
        second_writer.write(bars_df.limit(1))
    assert len(read_closes(store)) == len(STORED_BAR_ROWS)


def test_repeated_appends_trigger_compaction(store, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_PERIOD", 2)
    spec = tables.FAILED_DOWNLOADS
    for seq in range(3):
        store.set_aside(spec, make_df(spec.schema, "seq", (0,), (seq,), (seq,)))
    assert to_sorted_tuples(store.read(spec).select("seq")) == [(0,), (1,), (2,)]
    assert len(store.read(spec).inputFiles()) == 1


def test_bulk_load_round_trips_and_skips_populated_tables(spark, store, awkward_inputs):
    source_dfs = {
        spec.name: spark.read.parquet(f"{awkward_inputs}/{spec.name}.parquet")
        for spec in (tables.TICKERS, BARS, FORECASTS)
    }
    maintenance.bulk_load(store, source_dfs)
    maintenance.bulk_load(store, {BARS.name: stored_bars()})
    for name, df in source_dfs.items():
        assert_same_rows(
            store.read(tables.TABLES_BY_NAME[name]).select(df.columns), df, tolerance=0
        )
    assert store.table(tables.TRAINING).exists
    assert store.read(tables.TRAINING).schema == tables.TRAINING.schema
