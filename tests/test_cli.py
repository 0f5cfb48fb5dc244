import shutil
import sqlite3
from contextlib import closing

import pytest

from barwright import cli
from barwright.operators.symbols import with_symbols
from barwright.queries.scenario import TRAINING_VALUE_COLUMNS
from barwright.queries.sql import load_sql
from barwright.sources.csv_files import write_csv
from barwright.store import tables
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import deliveries, make_delivery


@pytest.fixture
def run(spark, store, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(
        command.format(store=f"--store {store.location}").split()
    )


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_rejects_malformed_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            "daily --store s --symbols a --deliveries b --logical-date 06.09.2025".split()
        )
    assert "--logical-date" in capsys.readouterr().err


def test_rejects_nonexistent_store(run):
    with pytest.raises(SystemExit, match="no store at"):
        run("build-training {store}")


def test_new_store_end_to_end_from_backfill_to_export(
    run, store, sample_inputs, tmp_path
):
    source_args = (
        f"--symbols {sample_inputs}/symbol_universe.parquet "
        f"--deliveries {sample_inputs}/provider_bars.parquet"
    )
    run("backfill {store} --grain year --today 2025-09-04 " + source_args)
    run("daily {store} --logical-date 2025-09-06 " + source_args)
    run("build-training {store}")
    training_df = with_symbols(store.read(tables.TRAINING), store.read(tables.TICKERS))
    expected = run_sql(sample_inputs, load_sql("first_run_to_training"))
    assert_same_rows(training_df.select("symbol", *TRAINING_VALUE_COLUMNS), expected)

    run(
        f"export {{store}} --url {tmp_path}/out.sqlite --first 2025-09-01 --last 2025-09-05"
    )
    with closing(sqlite3.connect(tmp_path / "out.sqlite")) as connection:
        (n_exported,) = connection.execute(
            "SELECT count(*) FROM ohlcv_daily"
        ).fetchone()
    assert (
        n_exported == store.read(tables.BARS).filter("dt >= '2025-09-01'").count() > 0
    )


def test_backfill_reads_yaml_symbol_list_and_csv_feed(run, store, tmp_path):
    (tmp_path / "list.yaml").write_text("tickers: [007]")
    write_csv(
        deliveries(make_delivery(1, "007", 1, 9.5), make_delivery(2, "7", 1, 1.0)),
        f"{tmp_path}/csv",
    )
    source_args = (
        f"--symbols {tmp_path}/list.yaml --deliveries {tmp_path}/csv --feed csv"
    )
    run("backfill {store} --today 2024-01-01 " + source_args)
    assert_same_rows(store.read(tables.BARS).select("adj_close", "open"), [(9.5, 0.0)])


def test_bulk_loaded_store_supports_publishing_and_streaming(
    run, spark, store, sample_inputs, tmp_path
):
    run("bulk-load {store} --grain year --inputs " + sample_inputs)
    for _ in range(2):
        run("publish {store} --view stock_pred_eval")
    run(f"show {{store}} --table tickers --output {tmp_path}/copy")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/copy"), store.read(tables.TICKERS))
    expected = run_sql(sample_inputs, load_sql("prediction_eval"))
    assert_same_rows(
        spark.read.parquet(f"{store.location}/published/stock_pred_eval"), expected
    )
    run(
        f"report {{store}} --on missing_sessions --inputs {sample_inputs} --output {tmp_path}/gaps"
    )
    expected = run_sql(sample_inputs, load_sql("missing_sessions"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/gaps"), expected)

    (tmp_path / "landing").mkdir()
    shutil.copy(f"{sample_inputs}/provider_bars.parquet", tmp_path / "landing")
    run(f"stream {{store}} --job feed-health --deliveries {tmp_path}/landing")
    expected = run_sql(sample_inputs, load_sql("stream_load_monitor"))
    assert_same_rows(store.read(tables.FEED_HEALTH).drop("ledger_version"), expected)


def test_named_query_prints_result(run, sample_inputs, capsys):
    run("query --name check_not_null --inputs " + sample_inputs)
    assert "staged_forecasts" in capsys.readouterr().out
