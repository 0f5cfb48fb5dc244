"""Spark session setup for the CLI, and helpers that work with any session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings only affect performance and cleanup. Results do not depend on them.
SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Window and model stages are compute-intensive, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every keyed write checkpoints its batch; long-running streams must not accumulate these files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job or micro-batch generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 4


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session from `SPARK_CONFIG` and `overrides`. The launcher may set the master."""
    builder = SparkSession.builder.appName("barwright").config(
        map={**SPARK_CONFIG, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    context = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if context.master.startswith("local") and not context.getConf().contains(
        partitions_key
    ):
        spark.conf.set(partitions_key, context.defaultParallelism)
    return spark


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. of model scores) that can be read without a Python worker."""
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before this returns or raises, so a retry never races an earlier attempt.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
