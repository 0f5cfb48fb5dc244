import numpy as np
import pyarrow as pa
import pytest

from barwright.llm.common.bundles import Bundles, ShuffleRouter

N_GROUPS = 64


def make_all_to_all_records(spark, fan_out):
    """Build bundles in which each group sends two numbered records to every group."""
    n_groups = N_GROUPS
    schema = pa.schema({"number": pa.int64()})

    def seed_groups(batches):
        for batch in batches:
            yield pa.table({"to": batch["id"], "number": batch["id"]})

    def scatter(_):
        numbers = np.arange(2 * n_groups)[::-1]
        yield pa.table({"to": numbers % n_groups, "number": numbers})

    bundles = Bundles.from_rows(spark.range(n_groups), seed_groups, schema)
    return bundles.routed(ShuffleRouter(n_groups, fan_out)).grouped(scatter, schema)


@pytest.mark.parametrize(("fan_out", "n_relays"), [(64, 0), (8, 1), (4, 2)])
def test_shuffle_preserves_record_order_and_bounds_row_count(spark, fan_out, n_relays):
    def collect_lists(records):
        yield pa.table({name: [values] for name, values in records.to_pydict().items()})

    sent = make_all_to_all_records(spark, fan_out).checkpointed()
    received = sent.to_rows(
        collect_lists, "number array<long>, sender array<long>"
    ).collect()
    senders = sorted([*range(N_GROUPS)] * 2)
    expected = [
        ([N_GROUPS + group, group] * N_GROUPS, senders) for group in range(N_GROUPS)
    ]
    assert sorted(map(tuple, received)) == expected
    assert sent.route.n_relays == n_relays
    assert sent.rows.count() <= N_GROUPS * fan_out


def test_router_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        ShuffleRouter(N_GROUPS, fan_out=1)
