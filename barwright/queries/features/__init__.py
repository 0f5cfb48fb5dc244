"""Feature engineering and training table queries."""

from pyspark.sql import DataFrame, SparkSession

from barwright.models.examples import split_examples
from barwright.operators import incremental
from barwright.operators.features import (
    TRAINING_COLUMNS,
    compute_point_in_time_features,
    build_training_rows,
    warmed_up_training_rows,
)
from barwright.plans import forecasting, loads, publishing, training_table
from barwright.queries import scenario
from barwright.queries.scenario import SandboxStore
from barwright.schemas import TRAINING_KEY
from barwright.sources.inputs import Inputs
from barwright.store.tables import BARS, TICKERS, TRAINING


def training_dataset_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table from scratch: seven features per bar and the next bar's price."""
    store = SandboxStore(spark, folder, BARS)
    training_table.build_training_table(store)
    return store.read(TRAINING).select(*TRAINING_COLUMNS)


def training_dataset_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table, apply the staged corrections and return the rebuilt table."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    training_table.build_training_table(store, scenario.FIRST_BUILD_TIMESTAMP)
    loads.apply_corrections(store, store.inputs.read("staged_bars"))
    training_table.build_training_table(store, scenario.REBUILD_TIMESTAMP)
    return store.read(TRAINING).select(*TRAINING_COLUMNS, "created_at")


def training_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table, then refresh and return the rows affected by staged corrections."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    training_table.build_training_table(store, scenario.FIRST_BUILD_TIMESTAMP)
    staged_bars = store.inputs.read("staged_bars")
    return training_table.correct_and_refresh(
        store, staged_bars, scenario.REBUILD_TIMESTAMP
    )


def stale_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find training rows that a rebuild would keep even though corrections invalidate their price."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    original_rows = build_training_rows(store.read(BARS))
    loads.apply_corrections(store, store.inputs.read("staged_bars"))
    return incremental.stale_training_rows(original_rows, store.read(BARS))


def training_strict_warmup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training rows that have a full lookback window of valid prices."""
    return warmed_up_training_rows(Inputs(spark, folder).read("ohlcv_daily"))


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each training row to a split based on the cutoff date, avoiding label leakage."""
    examples = split_examples(
        Inputs(spark, folder).read("ohlcv_daily"), scenario.TEST_CUTOFF
    )
    return examples.select(*TRAINING_KEY, "label_date", "split")


def features_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the feature table, which has one row per bar and no label."""
    return publishing.publish_features(SandboxStore(spark, folder, BARS))


def latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's latest features and the trading session to forecast from them."""
    read = Inputs(spark, folder).read
    holidays = read("market_holidays")
    return forecasting.build_forecast_inputs(
        read("ohlcv_daily"), read("tickers"), holidays
    )


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest features as of each snapshot date, excluding later deliveries."""
    return compute_point_in_time_features(
        Inputs(spark, folder).read("provider_bars"), scenario.SNAPSHOT_DATES
    )
