"""Streaming queries that replay full inputs as micro-batches and return the resulting table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from barwright.plans import training
from barwright.queries.scenario import (
    BAR_VALUE_COLUMNS,
    TRAINING_VALUE_COLUMNS,
    SandboxStore,
)
from barwright.schemas import INPUT_SCHEMAS
from barwright.store import tables
from barwright.store.tables import BARS, TICKERS
from barwright.streaming import bars, forecasts, monitors
from barwright.streaming.runner import land_in_batches, read_landing_stream

_NUM_REPLAY_BATCHES = 3


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all deliveries into the bar table and return its contents."""
    store = SandboxStore(spark, folder, TICKERS, BARS)
    _replay_stream(store, bars.start_ingest, "provider_bars")
    return store.by_symbol(store.with_kept_ids(BARS), *BAR_VALUE_COLUMNS, "kept_id")


def stream_training_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Stream deliveries into an empty store and return the incrementally updated training table."""
    store = SandboxStore(spark, folder)
    _replay_stream(store, bars.start_ingest_with_training, "provider_bars")
    return store.by_symbol(store.read(tables.TRAINING), *TRAINING_VALUE_COLUMNS)


def stream_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars that the stream delivered more than once, with their price changes."""
    store = SandboxStore(spark, folder)
    _replay_stream(store, monitors.start_corrections, "provider_bars")
    return store.read(tables.CORRECTIONS)


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The stream's deliveries, failures, unreadable dates and zero prices per day and channel."""
    store = SandboxStore(spark, folder)
    _replay_stream(store, monitors.start_feed_health, "provider_bars")
    return monitors.FEED_HEALTH.read(store)


def stream_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate streamed forecasts against the stored bars and return weekly errors per model."""
    store = SandboxStore(spark, folder, BARS)
    _replay_stream(store, monitors.start_weekly_errors, "predictions_daily")
    return monitors.WEEKLY_ERRORS.read(store)


def stream_prediction_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Join streamed forecasts to streamed prices, using the latest correction on each side."""
    store = SandboxStore(spark, folder, TICKERS)
    _replay_stream(
        store, forecasts.start_live_evaluation, "staged_forecasts", "provider_bars"
    )
    return store.read(tables.LIVE_EVALUATION)


def _replay_stream(
    store: SandboxStore, start_query: Callable[..., StreamingQuery], *input_names: str
) -> None:
    """Land the inputs in batches, resuming the query from its checkpoint to process each batch."""
    folders = {name: f"{store.location}/landing/{name}" for name in input_names}
    batch_iterators = (
        land_in_batches(
            store.inputs.read(name),
            INPUT_SCHEMAS[name].names[0],
            folder,
            _NUM_REPLAY_BATCHES,
        )
        for name, folder in folders.items()
    )
    for _ in zip(*batch_iterators):
        streams = (
            read_landing_stream(store.spark, folders[name], INPUT_SCHEMAS[name])
            for name in input_names
        )
        start_query(store, *streams).awaitTermination()
