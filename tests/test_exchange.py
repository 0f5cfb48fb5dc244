"""Tests for publishing tables to external consumers and importing external dumps."""

import math
from collections import Counter
from unittest.mock import patch

import duckdb
import pytest

from barwright import schemas
from barwright.plans import maintenance, publishing
from barwright.sources import plain_tables
from barwright.sources.plain_tables import publish_table
from barwright.store import Store, checks, tables
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.faults import settings, stopped_before_commit
from tests.support.rows import add_tickers, day, make_df


def test_external_reader_sees_only_latest_published_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(plain_tables, "ROWS_PER_FILE", 10)
    for ids in (range(35), range(50, 52), range(0), range(7, 60)):
        publish_table(spark.range(ids.start, ids.stop), str(tmp_path), "id")
        actual = duckdb.sql(
            f"SELECT id FROM '{tmp_path}/**/*.parquet' ORDER BY id"
        ).fetchall()
        assert actual == [(n,) for n in ids]
        # Simulate a truncated file left by an interrupted write.
        (tmp_path / "part-000001.parquet").write_bytes(b"PAR1")


def test_publish_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "part-000000.parquet").write_text("mine")
    with pytest.raises(FileExistsError):
        publish_table(spark.range(3), str(tmp_path), "id")
    assert (tmp_path / "part-000000.parquet").read_text() == "mine"


@pytest.fixture
def odd_store(store, tmp_path):
    """Return a store with nulls, NaNs, duplicate keys and symbols, and an unregistered ticker."""
    table_data = {
        tables.TICKERS: ("ticker_id symbol", (1, "A"), (2, "A"), (3, "C")),
        tables.BARS: (
            "id ticker_id dt adj_close",
            (1, 1, day(1), 10.0),
            (2, 1, day(1), 12.0),
            (3, 1, day(2), 20.0),
            (4, 1, day(3), math.nan),
            (5, 2, day(1), None),
            (6, None, day(1), 1.0),
            (7, 9, day(1), 1.0),
        ),
        tables.FORECASTS: (
            "id ticker_id target_date model_name y_pred",
            (1, 1, day(1), "ridge", 11.0),
            (2, 1, day(2), None, 20.0),
            (3, 1, day(2), "trees", math.inf),
            (4, 1, day(3), "ridge", 5.0),
            (5, 1, day(4), "ridge", 6.0),
            (6, 1, day(4), "ridge", 7.0),
            (7, 2, day(1), "ridge", 1.0),
            (8, 9, day(1), "ridge", 1.0),
        ),
    }
    for spec, rows in table_data.items():
        make_df(spec.schema, *rows).write.parquet(f"{tmp_path}/given/{spec.name}")
        store.table(spec).adopt(f"{tmp_path}/given/{spec.name}")
    return store


def test_publish_all_reads_and_joins_forecasts_once(spark, odd_store, capsys):
    with patch.object(publishing, "publish_table") as mock_publish:
        with patch.object(odd_store, "read", wraps=odd_store.read) as mock_read:
            publishing.publish_all(odd_store, make_df(schemas.CORPORATE_ACTIONS, "seq"))
    assert (
        Counter(call.args[0].name for call in mock_read.call_args_list)[
            "predictions_daily"
        ]
        == 1
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for call in mock_publish.call_args_list:
            call.args[0].explain()
    plans = capsys.readouterr().out
    assert [
        plans.count(f"given/{name}") for name in ("predictions_daily", "ohlcv_daily")
    ] == [0, 2]


def test_publish_all_matches_individually_published_tables(odd_store, tmp_path):
    published = publishing.publish_all(
        odd_store, make_df(schemas.CORPORATE_ACTIONS, "seq")
    )
    publishers = {
        publishing.PREDICTIONS: publishing.publish_forecasts,
        publishing.EVALUATION: publishing.publish_evaluation,
        publishing.DASHBOARD: publishing.publish_dashboard,
    }
    for name, publish in publishers.items():
        assert_same_rows(published[name], publish(odd_store, f"{tmp_path}/alone"))
    evaluated_ids = published[publishing.EVALUATION].select("forecast_id")
    assert to_sorted_tuples(evaluated_ids) == [(1,), (1,), (2,), (3,), (4,)]
    assert to_sorted_tuples(published[publishing.DASHBOARD].drop("name")) == [
        (1, "A", day(2), 20, "ridge", 1, day(4), 7),
        (2, "A", *[None] * 6),
        (3, "C", *[None] * 6),
    ]


def test_import_quarantines_invalid_rows_and_resumes_after_failure(
    spark, store, tmp_path
):
    dump = {
        tables.TICKERS: (
            "ticker_id symbol",
            (1, "A"),
            (2, "B"),
            (2, "C"),
            (None, "D"),
            (4, "D"),
        ),
        tables.BARS: ("id ticker_id dt", (7, 1, day(1)), (8, 2, day(1)), (9, 1, None)),
        tables.FORECASTS: (
            "id ticker_id dt target_date y_pred",
            *((n, 1, day(1), day(2), 1.0) for n in (1, 2)),
        ),
        tables.TRAINING: ("id ticker_id asof_date y_price_next", (1, 4, day(1), 1.0)),
    }
    for spec, rows in dump.items():
        make_df(spec.schema, *rows).write.parquet(
            f"{tmp_path}/dump/{spec.name}.parquet"
        )
    with stopped_before_commit(tables.BARS):
        maintenance.import_dump(store, f"{tmp_path}/dump")
    import_results = maintenance.import_dump(store, f"{tmp_path}/dump")

    expected_rejects = [
        ("ohlcv_daily", 8, 2, "unknown_ticker"),
        ("ohlcv_daily", 9, 1, "null_value"),
        ("tickers", 2, 2, "repeated_id"),
        ("tickers", 2, 2, "repeated_id"),
        ("tickers", 4, 4, "repeated_key"),
        ("tickers", None, None, "null_id"),
        ("training_dataset", 1, 4, "unknown_ticker"),
    ]
    assert (
        to_sorted_tuples(import_results.filter("verdict != 'loaded'"))
        == expected_rejects
    )
    assert (
        to_sorted_tuples(store.read(tables.REFUSED_IMPORTS).drop("content"))
        == expected_rejects
    )
    ids = [to_sorted_tuples(store.read(spec).select(spec.id_column)) for spec in dump]
    assert ids == [[(1,)], [(7,)], [(1,), (2,)], []]

    populated_store = Store(spark, f"{tmp_path}/occupied")
    add_tickers(populated_store, Z=1)
    with pytest.raises(ValueError, match="already holds other rows"):
        maintenance.import_dump(populated_store, f"{tmp_path}/dump")


def test_validation_against_large_ticker_table_avoids_shuffle(spark, capsys):
    tickers = spark.range(-300_000, 300_000, 2).toDF("ticker_id")
    ids = [
        None,
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        31,
        32,
        62,
        63,
        64,
        299_998,
        300_000,
        2**63 - 1,
    ]
    rows = [(row_id, ticker_id, day(1)) for row_id, ticker_id in enumerate(ids)]
    bars = make_df(tables.BARS.schema, "id ticker_id dt", *rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        validated_df = checks.validate_rows(tables.BARS, bars, tickers)
        validated_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    expected = dict.fromkeys(ids, "unknown_ticker") | {None: "null_value"}
    expected |= dict.fromkeys([-64, 0, 32, 62, 64, 299_998], "loaded")
    assert dict(validated_df.select("ticker_id", "verdict").collect()) == expected
