import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.llm.common.counters import count_slots


@pytest.mark.parametrize(("n_rows", "fan_in"), [(5000, 1024), (5000, 3), (0, 3)])
def test_aggregates_counts_across_partitions(spark, n_rows, fan_in):
    n_slots = 100_003
    texts_df = spark.range(0, n_rows, 1, 11).select(
        F.expr(f"string(id % 700 * 977 % {n_slots})")
    )
    counts = count_slots(
        texts_df, lambda batch: batch.cast("int64").to_numpy(), n_slots, fan_in
    )
    expected = np.bincount(np.arange(n_rows) % 700 * 977 % n_slots, minlength=n_slots)
    assert np.array_equal(counts, expected)
