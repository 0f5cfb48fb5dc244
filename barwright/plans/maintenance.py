"""Jobs that bootstrap a store from existing data, compact its tables and delete tickers."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.joins import materialize_lookup
from barwright.operators.symbols import clean_symbols
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import run_concurrently
from barwright.store import Store, TableSpec, checks, tables


def bulk_load(store: Store, table_dfs: Mapping[str, DataFrame]) -> None:
    """Create the core tables and load those named in `table_dfs`, skipping non-empty tables."""
    store.create()
    unknown = set(table_dfs) - {spec.name for spec in tables.CORE_TABLES}
    if unknown:
        raise ValueError(f"not core tables: {sorted(unknown)}")
    # Load tickers first, since the other tables are validated against them.
    for stage in (tables.CORE_TABLES[:1], tables.CORE_TABLES[1:]):
        specs = (spec for spec in stage if spec.name in table_dfs)
        run_concurrently(
            store.spark,
            *(partial(store.bulk_load, s, table_dfs[s.name]) for s in specs),
        )


def import_dump(store: Store, folder: str) -> DataFrame:
    """Import all four core tables from `<table>.parquet` into an empty store, preserving ids.

    Invalid rows are quarantined in `refused_imports` and don't block the import. Returns the
    `table_name`, `id`, `ticker_id` and `verdict` of every row. Tables loaded by a previous attempt
    are skipped, and the import fails if a table already contains different data.
    """

    def read_and_validate(
        spec: TableSpec, tickers: DataFrame | None = None
    ) -> DataFrame:
        df = store.spark.read.schema(spec.schema).parquet(
            f"{folder}/{spec.name}.parquet"
        )
        return checkpointed(checks.validate_rows(spec, df, tickers))

    def filter_valid(df: DataFrame) -> DataFrame:
        return df.filter(F.col("verdict") == "loaded").drop("verdict")

    def build_report(spec: TableSpec, df: DataFrame) -> DataFrame:
        row_json = F.to_json(F.struct(*spec.schema.names))
        columns = (F.lit(spec.name), spec.id_column, "ticker_id", "verdict", row_json)
        return df.select(*columns).toDF(*tables.REFUSED_IMPORTS.schema.names)

    tickers = read_and_validate(tables.TICKERS)
    fact_specs = tables.CORE_TABLES[1:]
    fact_dfs = run_concurrently(
        store.spark,
        *(
            partial(read_and_validate, spec, filter_valid(tickers))
            for spec in fact_specs
        ),
    )
    dump = dict(zip(tables.CORE_TABLES, [tickers, *fact_dfs]))
    for spec, df in dump.items():
        stored = store.read(spec)
        if not stored.isEmpty() and not filter_valid(df).exceptAll(stored).isEmpty():
            raise ValueError(
                f"{spec.name} already holds other rows than those of the dump"
            )
    report = reduce(
        DataFrame.union, (build_report(spec, df) for spec, df in dump.items())
    )
    store.table(tables.REFUSED_IMPORTS).replace_all(
        report.filter(F.col("verdict") != "loaded")
    )
    store.create()
    # Load tickers first so an interrupted import leaves no orphaned rows.
    store.load_judged(tables.TICKERS, tickers)
    run_concurrently(
        store.spark,
        *(partial(store.load_judged, spec, dump[spec]) for spec in fact_specs),
    )
    return report.drop("content")


def compact(store: Store) -> None:
    """Merge each table's revisions into its partitions so reads don't need a join."""
    run_concurrently(
        store.spark,
        *(store.table(spec).compact for spec in tables.TABLES_BY_NAME.values()),
    )


def remove_tickers(store: Store, ticker_ids: DataFrame) -> None:
    """Delete tickers and their dependent rows, rewriting only the affected partitions.

    Tickers are deleted last, so an interruption leaves no orphaned rows and a rerun can still
    identify the tickers to delete.
    """
    doomed = materialize_lookup(ticker_ids.select("ticker_id"))
    other_specs = (
        spec for spec in tables.TABLES_BY_NAME.values() if spec is not tables.TICKERS
    )
    dependent_specs = (spec for spec in other_specs if "ticker_id" in spec.schema.names)
    run_concurrently(
        store.spark,
        *(
            partial(_delete_ticker_rows, store, spec, doomed)
            for spec in dependent_specs
        ),
    )
    _delete_ticker_rows(store, tables.TICKERS, doomed)


def remove_unlisted_tickers(store: Store, symbol_list: DataFrame) -> None:
    """Delete tickers not in `symbol_list`. An empty list is assumed to be a mistake and ignored."""
    listed = clean_symbols(symbol_list).select("symbol")
    if not listed.isEmpty():
        remove_tickers(
            store, store.read(tables.TICKERS).join(listed, "symbol", "left_anti")
        )


def _delete_ticker_rows(store: Store, spec: TableSpec, doomed: DataFrame) -> None:
    table = store.table(spec)
    if not table.exists:
        return
    extent = table.extent_of(table.read().join(doomed, "ticker_id", "left_semi"))
    if extent:
        remaining_df = table.read(extent).join(doomed, "ticker_id", "left_anti")
        table.write(remaining_df, replacing=extent)
