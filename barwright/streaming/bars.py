"""Streaming ingestion of deliveries into the bar table and the downstream training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barwright.operators.merge import last_per_key
from barwright.operators.normalize import get_rejected_deliveries, get_valid_bars
from barwright.operators.symbols import resolve_ticker_ids
from barwright.plans import training_table
from barwright.plans.loads import register_symbols
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import run_concurrently
from barwright.schemas import DELIVERY_KEY
from barwright.store import Store, tables
from barwright.streaming import runner


def start_ingest(
    store: Store, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start upserting deliveries into the bar table, keeping the highest `seq` for each bar."""
    store.create()
    return runner.start(
        store, "ingest", deliveries, lambda batch: ingest(store, batch), every
    )


def start_ingest_with_training(
    store: Store, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Like `start_ingest`, but also refresh the training rows that depend on the delivered bars.

    All delivered bars are treated as changed, so a batch replayed after a failure between the two
    writes still updates the training table.
    """

    def process_batch(batch: DataFrame) -> None:
        training_table.refresh(store, ingest(store, batch))

    store.create()
    return runner.start(store, "ingest_with_training", deliveries, process_batch, every)


def ingest(store: Store, deliveries: DataFrame) -> DataFrame:
    """Ingest one batch: register its symbols, upsert its bars and quarantine invalid rows.

    Returns all bars passed to the upsert, changed or not, one per ticker and date.
    """
    valid_bars = get_valid_bars(deliveries).drop("fetched_at")
    latest_bars, _ = run_concurrently(
        store.spark,
        lambda: checkpointed(last_per_key(valid_bars, DELIVERY_KEY)),
        lambda: store.set_aside(
            tables.REJECTED_DELIVERIES, get_rejected_deliveries(deliveries)
        ),
    )
    tickers = register_symbols(store, latest_bars.select("symbol").distinct())
    return store.upsert(
        tables.BARS, resolve_ticker_ids(latest_bars, tickers), newer_by="seq"
    )
