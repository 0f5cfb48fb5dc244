"""Select the bars to load and build the load report.

A failed delivery makes everything downloaded with it unreliable. `failure_grain` controls what is
withheld: the whole symbol in a single run, or one symbol and date when catching up on several
daily runs at once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.days import DayRange
from barwright.functions.dates import format_date_list
from barwright.functions.text import first_matching_label
from barwright.operators.normalize import (
    classify_deliveries,
    filter_by_date_range,
    failure_reason,
)
from barwright.runtime.scratch import checkpointed
from barwright.schemas import BAR_KEY, DELIVERY_KEY, MEASURES

SYMBOL_GRAIN = ("symbol",)
DAY_GRAIN = DELIVERY_KEY


def build_backfill_scope(tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Add a `skipped` flag that is true for each `ticker_id` that already has a bar on any date."""
    loaded_tickers = bars.select("ticker_id", F.lit(True).alias("skipped")).distinct()
    return tickers.join(loaded_tickers, "ticker_id", "left").fillna({"skipped": False})


def deduplicate_deliveries(
    deliveries: DataFrame,
    days: DayRange,
    agg_fn: Callable[..., Column] = F.max_by,
    failure_grain: Sequence[str] = SYMBOL_GRAIN,
) -> DataFrame:
    """Deduplicate deliveries by symbol and date, selecting `seq` and the measures with `agg_fn`.

    `failed_seq` and `reason` describe the key's first failed delivery. A row is `withheld` if any
    delivery in its `failure_grain` group failed. Measures are partially aggregated before the
    shuffle, and distinct deliveries are counted without the measure columns.
    """
    df = classify_deliveries(
        filter_by_date_range(deliveries, days).withColumn("reason", failure_reason())
    )
    deduped = df.groupBy(*DELIVERY_KEY).agg(
        *(agg_fn(c, "seq").alias(c) for c in ("seq", *MEASURES))
    )
    failed_seq = F.when(F.isnotnull("reason"), F.col("seq"))
    delivery_stats = (
        df.select(*DELIVERY_KEY, "seq", "reason")
        .distinct()
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count("*").alias("n_deliveries"),
            F.min(failed_seq).alias("failed_seq"),
            F.min_by("reason", failed_seq).alias("reason"),
        )
    )
    is_withheld = F.count("failed_seq").over(Window.partitionBy(*failure_grain)) > 0
    return deduped.join(delivery_stats, [*DELIVERY_KEY]).withColumn(
        "withheld", is_withheld
    )


def select_bars_to_load(candidates: DataFrame) -> DataFrame:
    """Return the bars that are not withheld. `candidates` must include `ticker_id`."""
    return candidates.filter(~F.col("withheld")).select(*BAR_KEY, "seq", *MEASURES)


def build_load_report(scope: DataFrame, candidates: DataFrame) -> DataFrame:
    """Report the load outcome for each symbol in `scope`.

    `status` is the first match among 'skipped', 'failed', 'empty' and 'loaded'.
    `rows_attempted` counts the distinct deliveries for `dates`, not the rows changed.
    `failed_dates` lists the dates with failures, and `reason` describes the earliest failure.
    """
    dt = F.col("dt")
    is_loadable = ~F.col("withheld")
    is_failed = F.isnotnull("failed_seq")
    symbol_stats = candidates.groupBy("symbol").agg(
        F.sum(F.when(is_loadable, F.col("n_deliveries"))).alias("rows_attempted"),
        format_date_list(F.collect_list(F.when(is_loadable, dt))).alias("dates"),
        format_date_list(F.collect_list(F.when(is_failed, dt))).alias("failed_dates"),
        F.min_by("reason", "failed_seq").alias("reason"),
    )
    has_reason = F.isnotnull("reason")
    statuses = {
        "skipped": F.col("skipped"),
        "failed": has_reason,
        "empty": F.isnull("dates"),
    }

    def fill_skipped_or_null(name: str, default: object) -> Column:
        return F.coalesce(F.when(~F.col("skipped"), F.col(name)), F.lit(default)).alias(
            name
        )

    return scope.join(symbol_stats, "symbol", "left").select(
        *scope.drop("skipped").columns,
        first_matching_label(statuses, "loaded").alias("status"),
        fill_skipped_or_null("rows_attempted", 0),
        fill_skipped_or_null("dates", ""),
        fill_skipped_or_null("failed_dates", ""),
        fill_skipped_or_null("reason", None),
    )


def with_total_attempted(report: DataFrame) -> DataFrame:
    """Add `total_attempted`, the run's sum of `rows_attempted`, to every report row."""
    report = checkpointed(report)
    return report.withColumn(
        "total_attempted", report.agg(F.sum("rows_attempted")).scalar()
    )
