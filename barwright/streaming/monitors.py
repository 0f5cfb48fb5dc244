"""Streaming aggregations that count each row exactly once, even if it is redelivered."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.operators import profiles, revisions, scoring
from barwright.operators.constraints import with_defaults
from barwright.operators.joins import broadcast_if_small
from barwright.operators.merge import IS_UPDATE, get_new_rows
from barwright.operators.normalize import get_valid_bars
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import run_concurrently
from barwright.store import Store, Table, TableSpec, tables
from barwright.store.table import PartitionScope
from barwright.streaming import runner

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Monitor:
    """Running aggregates (`tallies`), a `ledger` of processed rows, and derived `views`.

    `tally` aggregates a batch of rows, and `combine` merges partial aggregates with the same key.
    """

    ledger: TableSpec
    tallies: TableSpec
    tally: Transform
    combine: Transform
    views: tuple[tuple[TableSpec, Transform], ...] = ()

    def read(self, store: Store) -> DataFrame:
        """Read the current aggregates."""
        return store.read(self.tallies).drop("ledger_version")

    def update(self, store: Store, rows: DataFrame) -> None:
        """Merge unprocessed rows into the aggregates, then record them in the ledger.

        If the job fails between the two writes, the replay skips aggregates that already have the
        current ledger version.
        """
        ledger = store.table(self.ledger)
        rows = checkpointed(rows.distinct())
        # Rows are numbered in arrival order, so a lower bound skips most of the ledger's files.
        seq_col = F.col(self.ledger.key[-1])
        stats = rows.agg(
            *ledger.extent_aggregates(), F.min(seq_col).alias("lowest")
        ).first()
        scope = PartitionScope.measured(stats)
        if not scope:
            return
        processed_rows = ledger.read(scope).filter(seq_col >= stats["lowest"])
        new_rows = get_new_rows(
            broadcast_if_small(processed_rows), rows, self.ledger.key
        )

        agg_table = store.table(self.tallies)
        changes, already_applied = self._merged(
            self.tally(new_rows), agg_table, scope, ledger.version
        )
        affected_aggs = changes.drop(IS_UPDATE).unionByName(already_applied)
        view_upserts = (
            partial(store.upsert, spec, view(affected_aggs))
            for spec, view in self.views
        )
        run_concurrently(store.spark, partial(agg_table.write, changes), *view_upserts)
        ledger.write(new_rows)

    def _merged(
        self,
        batch_aggs: DataFrame,
        agg_table: Table,
        scope: PartitionScope,
        ledger_version: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the aggregates to insert or update, and those that already include this batch.

        The batch is joined to the stored aggregates once, and only matching keys are combined.
        """
        key = [*self.tallies.key]
        version = F.lit(ledger_version)

        def nest_values(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(*key, F.struct(*rows.drop(*key).columns).alias(name))

        def with_write_metadata(rows: DataFrame, is_update: bool) -> DataFrame:
            versioned_rows = with_defaults(
                rows, self.tallies.schema, {"ledger_version": version}
            )
            return versioned_rows.withColumn(IS_UPDATE, F.lit(is_update))

        existing_aggs = nest_values(agg_table.read_by_key(scope), "old")
        joined = checkpointed(
            nest_values(batch_aggs, "new").join(existing_aggs, key, "left")
        )
        is_applied = F.col("old.ledger_version") == version
        partial_aggs = F.inline(
            F.array(F.col("old").dropFields("ledger_version"), "new")
        )
        updates = self.combine(joined.filter(~is_applied).select(*key, partial_aggs))
        inserts = joined.filter(F.isnull("old")).select(*key, "new.*")
        changes = with_write_metadata(inserts, is_update=False).unionByName(
            with_write_metadata(updates, is_update=True)
        )
        return changes, joined.filter(is_applied).select(*key, "old.*")


CORRECTIONS = Monitor(
    tables.DELIVERY_LEDGER,
    tables.DELIVERY_TALLIES,
    revisions.delivery_tallies,
    revisions.combined_delivery_tallies,
    views=((tables.CORRECTIONS, revisions.redelivered_bars),),
)
FEED_HEALTH = Monitor(
    tables.FEED_LEDGER,
    tables.FEED_HEALTH,
    profiles.feed_health,
    profiles.combined_feed_health,
)
WEEKLY_ERRORS = Monitor(
    tables.ERROR_LEDGER,
    tables.WEEKLY_ERRORS,
    scoring.weekly_errors,
    scoring.combined_weekly_errors,
)


def start_corrections(
    store: Store, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track redelivered bars and their price change between the first and latest delivery."""
    bars = get_valid_bars(deliveries).drop("source", "fetched_at")
    return runner.start(
        store, "corrections", bars, partial(CORRECTIONS.update, store), every
    )


def start_feed_health(
    store: Store, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Tally deliveries, failures, unreadable dates and zero prices per day and channel."""
    outcomes = profiles.delivery_outcomes(deliveries)
    return runner.start(
        store, "feed_health", outcomes, partial(FEED_HEALTH.update, store), every
    )


def start_weekly_errors(
    store: Store, forecasts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Score forecasts against the stored bars and maintain each model's weekly RMSE.

    Forecasts that arrive before their bar are stored as pending. They are retried at startup, and
    before a batch if the bar table has changed. Only bars for the target dates are read.
    """
    pending_spec, last_bars_version = tables.UNSCORED_FORECASTS, None

    def load_bars_and_retry_pending() -> Table:
        nonlocal last_bars_version
        bars, pending_table = store.table(tables.BARS), store.table(pending_spec)
        if pending_table.exists and bars.version != last_bars_version:
            scored = _update_weekly_errors(store, bars, pending_table.read())
            if scope := pending_table.extent_of(scored):
                pending_table.write(
                    get_new_rows(scored, pending_table.read(scope), pending_spec.key),
                    replacing=scope,
                )
        last_bars_version = bars.version
        return bars

    def process_batch(batch: DataFrame) -> None:
        scored = _update_weekly_errors(store, load_bars_and_retry_pending(), batch)
        store.insert_ignore(
            pending_spec, get_new_rows(scored, batch, pending_spec.key).distinct()
        )

    load_bars_and_retry_pending()
    scorable = forecasts.filter(scoring.is_scorable() & F.isnotnull("target_date"))
    return runner.start(
        store,
        "weekly_errors",
        scorable[pending_spec.schema.names],
        process_batch,
        every,
    )


def _update_weekly_errors(store: Store, bars: Table, forecasts: DataFrame) -> DataFrame:
    """Score forecasts that have a matching bar, add them to the weekly errors and return them."""
    target_scope = bars.extent_of(forecasts.select(F.col("target_date").alias("dt")))
    scored = checkpointed(scoring.scored_forecasts(forecasts, bars.read(target_scope)))
    WEEKLY_ERRORS.update(
        store, scored.withColumn("week_start", F.trunc("target_date", "week"))
    )
    return scored
