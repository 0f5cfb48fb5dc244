"""Jobs that keep the training table in sync with the bar table.

These jobs upsert but never delete: a row that no longer qualifies keeps its last values.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators import features, incremental, merge
from barwright.operators.constraints import screen_bars
from barwright.plans.loads import apply_corrections
from barwright.runtime.scratch import checkpointed
from barwright.schemas import BAR_KEY
from barwright.store import Store, Table, tables


def build_training_table(store: Store, now: datetime | None = None) -> None:
    """Compute and upsert training rows for the full history. New rows are timestamped `now`."""
    store.upsert(
        tables.TRAINING, features.build_training_rows(store.read(tables.BARS)), now
    )


def refresh(store: Store, changed_keys: DataFrame, now: datetime | None = None) -> None:
    """Upsert only the training rows that depend on the stored bars matching `changed_keys`."""
    affected_rows = incremental.get_affected_training_rows(
        bars_around(store, changed_keys), changed_keys
    )
    store.upsert(tables.TRAINING, affected_rows, now)


def correct_and_refresh(
    store: Store, staged: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Apply typed corrections to the bars, and upsert and return the affected training rows.

    The training rows are written first. Otherwise, a retry after a failure between the two writes
    would find the bars already corrected and skip the refresh.
    """
    columns = [*BAR_KEY, *features.FEATURE_INPUTS]
    corrections = checkpointed(
        screen_bars(staged, store.read(tables.TICKERS)).accepted.select(columns)
    )
    stored_bars = bars_around(store, corrections)
    corrected_bars = merge.upsert(stored_bars, corrections, BAR_KEY)
    changed_bars = merge.get_changed_rows(stored_bars, corrections, BAR_KEY)
    affected_rows = checkpointed(
        incremental.get_affected_training_rows(corrected_bars, changed_bars)
    )
    store.upsert(tables.TRAINING, affected_rows, now)
    apply_corrections(store, staged)
    return affected_rows


def bars_around(store: Store, changed_keys: DataFrame) -> DataFrame:
    """Read the stored bars needed to recompute the training rows affected by `changed_keys`."""
    bars_table = store.table(tables.BARS)
    return incremental.read_context_bars(
        bars_table.read_days, _refresh_bar_spans(store, bars_table), changed_keys
    )


def _refresh_bar_spans(store: Store, bars_table: Table) -> DataFrame:
    """Incrementally update and return each ticker's first and last bar dates."""
    spans = store.read(tables.BAR_SPANS)
    processed_version = spans.agg(F.max("bars_version")).first()[0] or 0
    if processed_version == bars_table.version:
        return spans
    new_spans = bars_table.read_added_since(processed_version).select(
        "ticker_id", "dt", "dt", F.lit(bars_table.version)
    )
    agg_funcs = {"first_dt": F.min, "last_dt": F.max, "bars_version": F.max}
    merged = (
        spans.union(new_spans)
        .groupBy("ticker_id")
        .agg(*(f(c).alias(c) for c, f in agg_funcs.items()))
    )
    merged = checkpointed(merged)
    store.upsert(
        tables.BAR_SPANS, merged.filter(F.col("bars_version") > processed_version)
    )
    return merged
