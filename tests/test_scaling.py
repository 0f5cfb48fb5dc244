"""Tests that query plans scale to large inputs and that skew handling does not change results."""

import re

import pytest
from pyspark.sql import functions as F

from barwright.days import DayRange
from barwright.operators import (
    features,
    frames,
    indicators,
    joins,
    normalize,
    revisions,
    views,
)
from barwright.operators.constraints import screen_bars
from barwright.operators.forecast_audits import timing_faults
from barwright.queries.sql import load_sql
from barwright.sources.inputs import Inputs
from tests.support.compare import assert_same_rows, run_sql
from tests.support.faults import settings
from tests.support.rows import day, deliveries, make_delivery

MANY_PARTITIONS_CONFIG = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Lower Spark's thresholds so that a few thousand rows are planned like a few billion.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def read(spark, sample_inputs):
    return Inputs(spark, sample_inputs).read


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_training_plan_shuffles_and_sorts_once_and_prunes_columns(read, capsys):
    plan = get_query_plan(features.build_training_rows(read("ohlcv_daily")), capsys)
    assert [
        count_plan_nodes(plan, node_name)
        for node_name in ("Exchange", "Sort", "Window")
    ] == [1, 1, 1]
    assert "struct<ticker_id:bigint,dt:date,adj_close:double,volume:bigint>" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "ranking", [features.newest_features, indicators.volume_spike_leaders]
)
def test_rank_limits_apply_before_shuffle(read, capsys, ranking):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(ranking(read("ohlcv_daily")), capsys),
    )


def test_date_filter_is_pushed_down_to_deliveries_scan(read, capsys):
    filtered_df = normalize.filter_by_date_range(
        read("provider_bars"), DayRange(day(1), day(1))
    )
    pushed_filters = (
        "GreaterThanOrEqual(bar_date,2024-01-01), LessThan(bar_date,2024-01-02)"
    )
    assert pushed_filters in get_query_plan(filtered_df, capsys)


def shuffled_columns(plan: str) -> list[list[str]]:
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]


def test_frame_bar_shuffle_does_not_duplicate_lineage_columns(read, capsys):
    latest_df = frames.get_latest_frame_bars(
        frames.parse_frames(read("provider_frames"))
    )
    exchange_columns = shuffled_columns(get_query_plan(latest_df, capsys))[-1]
    assert exchange_columns[:2] == ["symbol", "dt"] and len(exchange_columns) == 4


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (10, "skew=true")]
)
def test_lookup_is_broadcast_only_when_small(
    spark, capsys, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 100).alias("key")
    skewed_df = spark.range(0, 40_000, 1, 8).select(
        join_key, F.md5(F.col("id").cast("string"))
    )
    with settings(spark, LARGE_SCALE_CONFIG):
        lookup_df = joins.materialize_lookup(
            skewed_df.filter("key < 50").select("key").distinct()
        )
        matched_df = skewed_df.join(lookup_df, "key", "left_semi")
        assert len(matched_df.collect()) == 30_000
        assert strategy in get_query_plan(matched_df, capsys)


ROW_BY_ROW_JOINS = {
    "combined batch": lambda read: frames.union_feeds(
        read("provider_bars"), read("provider_frames"), read("tickers")
    ),
    "rejects": lambda read: screen_bars(read("staged_bars"), read("tickers")).rejected,
    "evaluation": lambda read: views.evaluate_forecasts(
        read("predictions_daily"), read("ohlcv_daily"), read("tickers")
    ),
    "timing audit": lambda read: timing_faults(
        read("predictions_daily"), read("ohlcv_daily")
    ),
}


@pytest.mark.parametrize("name", ROW_BY_ROW_JOINS)
def test_unaggregated_joins_use_skew_join_optimization(spark, read, capsys, name):
    id_columns = {
        "provider_bars": "seq",
        "staged_bars": "seq",
        "predictions_daily": "id",
    }

    def read_with_hot_key(table):
        df = read(table)
        if table not in id_columns:
            return df
        literals = {
            c: F.lit(value) for c, value in df.dropna(thresh=8).first().asDict().items()
        }
        hot_row_columns = literals | {id_columns[table]: F.xxhash64("id")}
        return df.unionByName(
            spark.range(0, 60_000, 1, 8).withColumns(hot_row_columns)[df.columns]
        )

    with settings(spark, LARGE_SCALE_CONFIG):
        result_df = ROW_BY_ROW_JOINS[name](read_with_hot_key)
        result_df.toArrow()
        final_plan = get_query_plan(result_df, capsys).split("== Initial Plan ==")[0]
    assert final_plan.count("SortMergeJoin(skew=true)") == final_plan.count("Join") > 0


def test_partitioned_revision_history_matches_reference_sql(spark, awkward_inputs):
    valid_df = normalize.get_valid_bars(
        Inputs(spark, awkward_inputs).read("provider_bars")
    )
    with settings(spark, MANY_PARTITIONS_CONFIG):
        history_df = revisions.build_revision_history(
            valid_df, max_deliveries_per_task=2
        )
        assert_same_rows(
            history_df, run_sql(awkward_inputs, load_sql("bar_revision_history"))
        )


def test_hot_key_versions_can_span_multiple_partitions(spark):
    run_lengths = [1, 1, 70, 2, 1, 30, 1, 1, 1, 9, 83]
    prices = [
        float(i % 2) for i, length in enumerate(run_lengths) for _ in range(length)
    ]
    records = [
        make_delivery(seq**3, "HOT", 1, price) for seq, price in enumerate(prices)
    ]
    start_seqs = [sum(run_lengths[:i]) ** 3 for i in range(len(run_lengths))]
    expected = zip(
        range(1, len(run_lengths) + 1), start_seqs, [*start_seqs[1:], None], run_lengths
    )
    with settings(spark, MANY_PARTITIONS_CONFIG):
        valid_df = normalize.get_valid_bars(
            deliveries(*records, *records[::3], *[records[5]] * 100)
        )
        history_df = revisions.build_revision_history(
            valid_df, max_deliveries_per_task=10
        )
        actual_df = history_df.select(
            "version_no", "from_seq", "to_seq", "n_deliveries"
        )
        assert_same_rows(actual_df, expected)
