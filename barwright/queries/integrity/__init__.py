"""Queries that check and enforce relational integrity constraints on file-based tables."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import constraints
from barwright.plans import maintenance, training_table
from barwright.queries.scenario import SandboxStore
from barwright.sources.inputs import Inputs
from barwright.store.tables import BARS, CORE_TABLES, FORECASTS, TICKERS

# Maps each bar or forecast input to the table whose constraints it must satisfy.
FACT_INPUTS = {
    "ohlcv_daily": BARS,
    "staged_bars": BARS,
    "predictions_daily": FORECASTS,
    "staged_forecasts": FORECASTS,
}
VALIDATORS = {
    "staged_bars": constraints.screen_bars,
    "staged_forecasts": constraints.screen_forecasts,
}


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in stored or staged bars and forecasts."""

    def check_table(name: str) -> DataFrame:
        spec = FACT_INPUTS[name]
        model_name = F.col("model_name") if "model_name" in spec.key else F.lit("")
        return constraints.find_duplicate_keys(
            Inputs(spark, folder).read(name), spec.key
        ).select(
            "ticker_id",
            F.col(spec.date_column).alias("key_date"),
            model_name.alias("model_name"),
            "n_rows",
        )

    return _union_table_checks(FACT_INPUTS, check_table)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each required column of the stored tables and staged batches."""
    specs = {TICKERS.name: TICKERS, **FACT_INPUTS}

    def check_table(name: str) -> DataFrame:
        df = Inputs(spark, folder).read(name)
        spec = specs[name]
        required_columns = [
            c for c in (spec.id_column, *spec.required) if c in df.columns
        ]
        return constraints.count_nulls(df, required_columns)

    return _union_table_checks(specs, check_table)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find unregistered tickers referenced by stored or staged bars and forecasts."""
    read = Inputs(spark, folder).read

    def check_table(name: str) -> DataFrame:
        return constraints.find_unknown_tickers(read(name), read("tickers"))

    return _union_table_checks(FACT_INPUTS, check_table)


def staged_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged bars and forecasts that fail pre-merge validation, with the reasons."""
    read = Inputs(spark, folder).read

    def check_table(name: str) -> DataFrame:
        rejected = VALIDATORS[name](read(name), read("tickers")).rejected
        return rejected.select("seq", "reason").distinct()

    return _union_table_checks(VALIDATORS, check_table)


def ticker_cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete unlisted tickers and count the remaining rows per core table and ticker."""
    store = SandboxStore(spark, folder, TICKERS, BARS, FORECASTS)
    training_table.build_training_table(store)
    maintenance.remove_unlisted_tickers(store, store.inputs.read("symbol_universe"))
    grouped_tables = {
        spec.name: store.read(spec).groupBy("ticker_id") for spec in CORE_TABLES
    }
    return _union_table_checks(
        grouped_tables,
        lambda name: grouped_tables[name].agg(F.count("*").alias("n_rows")),
    )


def _union_table_checks(
    table_names: Iterable[str], check_table: Callable[[str], DataFrame]
) -> DataFrame:
    results = (
        check_table(name).select(F.lit(name).alias("table_name"), "*")
        for name in table_names
    )
    return reduce(DataFrame.unionByName, results)
