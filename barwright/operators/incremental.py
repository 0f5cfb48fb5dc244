"""Incrementally recompute the training rows affected by changed bars, avoiding a full rebuild."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.days import DayRange
from barwright.operators.features import (
    FEATURE_INPUTS,
    LONG_WINDOW,
    history,
    reach,
    build_training_rows,
)
from barwright.operators.joins import fits_broadcast
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import create_local_dataframe
from barwright.schemas import BAR_KEY, BARS, LABEL, TRAINING_KEY

# Enough calendar days to cover `LONG_WINDOW` bars, unless the ticker was halted.
MARGIN_DAYS = 60

BarReader = Callable[[DayRange], DataFrame]


def read_context_bars(
    reader: BarReader, spans: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Read each changed ticker's bars, including a long window before and after its changes.

    Windows are row-based, so no fixed margin of days works for every ticker. If a margin has too
    few bars, the read is extended on that side to the ticker's `first_dt` or `last_dt`.
    """
    dt = F.col("dt")
    bounds = changed_keys.groupBy("ticker_id").agg(
        F.min(dt).alias("first"), F.max(dt).alias("last")
    )
    margins = {
        "since": F.greatest(F.date_sub("first", MARGIN_DAYS), "first_dt"),
        "until": F.least(F.date_add("last", MARGIN_DAYS), "last_dt"),
    }
    padded_ranges = checkpointed(bounds.join(spans, "ticker_id").withColumns(margins))
    initial_bars = _read_bars_in_ranges(reader, padded_ranges)
    extra_bars = _read_bars_in_ranges(
        reader, checkpointed(_get_margin_extensions(reader, padded_ranges))
    )
    columns = [*BAR_KEY, *FEATURE_INPUTS]
    return initial_bars.select(columns).union(extra_bars.select(columns))


def _get_margin_extensions(reader: BarReader, ranges: DataFrame) -> DataFrame:
    """Return the remaining `since` to `until` range for each margin with under `LONG_WINDOW` bars.

    Both sides are counted in one pass. Margins that already reach the span boundary are skipped.
    """
    names = ("ticker_id", "since", "until", "rest_since", "rest_until")
    before = ("since", F.date_sub("first", 1), "first_dt", F.date_sub("since", 1))
    after = (F.date_add("last", 1), "until", F.date_add("until", 1), "last_dt")
    earlier, later = (
        ranges.select("ticker_id", *side).toDF(*names) for side in (before, after)
    )
    margins = earlier.union(later).filter("rest_since <= rest_until")
    key = ["ticker_id", "rest_since", "rest_until"]
    counts = _read_bars_in_ranges(reader, margins).groupBy(key).count()
    too_short = margins.join(counts, key, "left").filter(
        F.coalesce("count", F.lit(0)) < LONG_WINDOW
    )
    return too_short.select(key).toDF("ticker_id", "since", "until")


def _read_bars_in_ranges(reader: BarReader, ranges: DataFrame) -> DataFrame:
    """Read each ticker's bars from `since` to `until`, pruning the scan by date and ticker id."""
    ranges = ranges.filter("since <= until")
    bounds = (F.min("since"), F.max("until"), F.min("ticker_id"), F.max("ticker_id"))
    since, until, min_id, max_id, is_small = ranges.agg(
        *bounds, fits_broadcast(ranges.schema)
    ).first()
    bars = (
        reader(DayRange(since, until))
        if since
        else create_local_dataframe(ranges.sparkSession, [], BARS)
    )
    return (
        bars.filter(F.col("ticker_id").between(min_id, max_id))
        .join(F.broadcast(ranges) if is_small else ranges, "ticker_id")
        .filter("dt BETWEEN since AND until")
    )


def get_affected_training_rows(bars: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Return the training rows that depend on any bar in `changed_keys`, which must be distinct.

    The keys are unioned with the bars rather than joined, so matching reuses the shuffle and sort
    of the feature windows.
    """
    change_markers = changed_keys.select(
        *BAR_KEY, F.lit(True).alias("is_mark")
    ).dropna()
    same_day_window = history().rangeBetween(Window.currentRow, Window.currentRow)
    flagged_bars = (
        bars.unionByName(change_markers, allowMissingColumns=True)
        .withColumn("changed", F.max("is_mark").over(same_day_window))
        .filter(F.isnull("is_mark"))
    )
    return build_training_rows(flagged_bars, only=F.count("changed").over(reach()) > 0)


def stale_training_rows(training: DataFrame, bars: DataFrame) -> DataFrame:
    """Return training rows no longer derivable from `bars`, naming the missing prices in `lost`.

    Rebuilds never delete rows, so these leave retracted prices in the training data.
    """
    adjacent_prices = bars.select(
        "ticker_id",
        F.col("dt").alias("asof_date"),
        F.lag("adj_close").over(history()).alias("previous"),
        F.lead("adj_close").over(history()).alias("next"),
    )
    missing = F.concat_ws(
        ",", *(F.when(F.isnull(side), side) for side in ("previous", "next"))
    )
    return (
        training.join(adjacent_prices, [*TRAINING_KEY], "left")
        .select(*TRAINING_KEY, "lag_close_1", LABEL, missing.alias("lost"))
        .filter(F.col("lost") != "")
    )
