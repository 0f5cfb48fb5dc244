"""Revision history of provider bars, which an upsert does not retain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.joins import is_broadcastable
from barwright.runtime.scratch import checkpointed
from barwright.schemas import DELIVERY_KEY, MEASURES

# Bars with more deliveries than this are treated as skewed keys and split across tasks.
MAX_DELIVERIES_PER_TASK = 50_000

_SLICE_KEY = (*DELIVERY_KEY, "slice")


def delivery_tallies(delivered: DataFrame) -> DataFrame:
    """Return each bar's delivery count and the `seq` and measures of its first and last delivery.

    `delivered` must contain valid, deduplicated deliveries.
    """
    tally_cols = {
        "first_seq": F.col("seq"),
        "last_seq": F.col("seq"),
        "n_deliveries": F.lit(1),
    }
    measure_cols = dict.fromkeys(("first", "last"), F.struct(*MEASURES))
    return combined_delivery_tallies(delivered.withColumns(tally_cols | measure_cols))


def combined_delivery_tallies(tallies: DataFrame) -> DataFrame:
    """Merge the `delivery_tallies` of multiple batches into one row per bar."""
    first = (F.min_by(f"first.{name}", "first_seq").alias(name) for name in MEASURES)
    last = (F.max_by(f"last.{name}", "last_seq").alias(name) for name in MEASURES)
    return tallies.groupBy(*DELIVERY_KEY).agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.struct(*first).alias("first"),
        F.struct(*last).alias("last"),
    )


def redelivered_bars(tallies: DataFrame) -> DataFrame:
    """Return bars with multiple deliveries, flagged `corrected` if the first and last differ."""
    return tallies.filter(F.col("n_deliveries") > 1).select(
        *(*DELIVERY_KEY, "n_deliveries", "first_seq", "last_seq"),
        *(
            F.col(f"{prefix}.adj_close").alias(f"{prefix}_adj_close")
            for prefix in ("first", "last")
        ),
        (F.col("first") != F.col("last")).alias("corrected"),
    )


def build_revision_history(
    delivered: DataFrame, max_deliveries_per_task: int = MAX_DELIVERIES_PER_TASK
) -> DataFrame:
    """Return every version of each valid bar.

    A version is a run of consecutive deliveries, ordered by `seq`, with equal measures. Most bars
    have few deliveries and need a single window. A bar that is polled all day can have arbitrarily
    many, so skewed keys are split into slices that are processed independently and then merged.
    """
    key = [*DELIVERY_KEY]
    df = delivered.select(*key, "seq", F.struct(*MEASURES).alias("measures"))
    counts = df.groupBy(*key).count()
    skewed_keys = checkpointed(
        counts.filter(F.col("count") > max_deliveries_per_task).select(*key)
    )
    if skewed_keys.isEmpty():
        return _build_versions(df)
    if is_broadcastable(skewed_keys):
        skewed_keys = F.broadcast(skewed_keys)
    return _build_versions(df.join(skewed_keys, key, "left_anti")).unionByName(
        _build_sliced_versions(df.join(skewed_keys, key, "left_semi"))
    )


def _collapse_runs(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collapse each run of equal measures within a group into one row, numbered by `run_no`.

    `start` and `stop` count the group's distinct deliveries before the run and through its end.
    """
    window = Window.partitionBy(*group_cols).orderBy("seq")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_changed = ~F.col("measures").eqNullSafe(F.lag("measures").over(window))
    return (
        df.withColumns(
            {"differs": has_changed, "start": F.dense_rank().over(window) - 1}
        )
        .withColumn("n_in_group", F.max("start").over(full_window) + 1)
        .filter("differs")
        .select(
            *group_cols,
            "seq",
            "measures",
            F.row_number().over(window).alias("run_no"),
            F.lead("seq").over(window).alias("next_seq"),
            "start",
            F.coalesce(F.lead("start").over(window), "n_in_group").alias("stop"),
        )
    )


def _build_versions(df: DataFrame) -> DataFrame:
    runs = _collapse_runs(df, DELIVERY_KEY)
    return _runs_to_versions(
        runs, F.col("run_no"), F.col("next_seq"), F.col("stop") - F.col("start")
    )


def _build_sliced_versions(df: DataFrame) -> DataFrame:
    # Range bounds are sampled, so checkpoint to give both sides of the join the same slices.
    slices = checkpointed(
        df.dropDuplicates(["seq"])
        .repartitionByRange(*DELIVERY_KEY, "seq")
        .withColumn("slice", F.spark_partition_id())
    )
    runs = _collapse_runs(slices, _SLICE_KEY)
    is_last_run = F.isnull("next_seq")
    merged_runs = runs.join(_compute_slice_boundaries(runs), [*_SLICE_KEY]).filter(
        F.col("run_no") > F.col("n_continued")
    )
    return _runs_to_versions(
        merged_runs,
        F.col("versions_before") + F.col("run_no") - F.col("n_continued"),
        F.when(is_last_run, F.col("later_seq")).otherwise(F.col("next_seq")),
        F.when(is_last_run, F.col("later_start")).otherwise(F.col("stop"))
        - F.col("start"),
    )


def _compute_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Return one row per slice with the offsets needed to merge runs across a bar's slices.

    `n_continued` is 1 if the slice's first run continues the previous slice's last run. `later_seq`
    and `later_start` mark the end of its own last run, counting deliveries from the slice's start.
    """
    window = Window.partitionBy(*DELIVERY_KEY).orderBy("slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(F.desc("slice"))

    def get_run_start(run_no: int) -> Column:
        return F.max(F.when(F.col("run_no") == run_no, F.struct("seq", "start")))

    def sum_preceding(count: Column) -> Column:
        return F.coalesce(F.sum(count).over(preceding_window), F.lit(0))

    slices = runs.groupBy(*_SLICE_KEY).agg(
        F.count("*").alias("n_runs"),
        F.max("stop").alias("n_deliveries"),
        F.min_by("measures", "seq").alias("first_measures"),
        F.max_by("measures", "seq").alias("last_measures"),
        F.array(get_run_start(1), get_run_start(2)).alias("openings"),
    )
    is_continuation = F.col("first_measures").eqNullSafe(
        F.lag("last_measures").over(window)
    )
    offset = F.col("offset")
    first_new_run = F.get("openings", F.col("n_continued"))
    bar_total = F.sum("n_deliveries").over(Window.partitionBy(*DELIVERY_KEY))
    next_start = F.coalesce(
        F.min(first_new_run["start"] + offset).over(following_window), bar_total
    )
    return slices.withColumns(
        {
            "n_continued": is_continuation.cast("int"),
            "offset": sum_preceding(F.col("n_deliveries")),
        }
    ).select(
        *_SLICE_KEY,
        "n_continued",
        sum_preceding(F.col("n_runs") - F.col("n_continued")).alias("versions_before"),
        F.min(first_new_run["seq"]).over(following_window).alias("later_seq"),
        (next_start - offset).alias("later_start"),
    )


def _runs_to_versions(
    runs: DataFrame, version_no: Column, to_seq: Column, length: Column
) -> DataFrame:
    return runs.select(
        *DELIVERY_KEY,
        version_no.cast("long").alias("version_no"),
        F.col("seq").alias("from_seq"),
        to_seq.alias("to_seq"),
        length.cast("long").alias("n_deliveries"),
        "measures.*",
    )
