import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.llm import queries
from barwright.llm.common.groups import with_shuffled_offsets
from barwright.llm.mixing import MixtureConfig, mix_sources
from tests.llm import corpus

SIZES = np.array([1000, 5000, 90_000])
N_SOURCES = np.array([3, 1, 1])


def weights(config):
    raw_weights = np.repeat(SIZES, N_SOURCES) ** config.exponent(SIZES, N_SOURCES)
    return raw_weights / raw_weights.sum()


def make_skewed_docs(spark, partitions):
    source_expr = "CASE WHEN id % 20 = 0 THEN NULL WHEN id % 20 < 3 THEN '' ELSE 'web' END AS source"
    ids_df = spark.range(0, 2000, 1, partitions)
    return ids_df.selectExpr(
        "id AS doc_id", source_expr, "nullif(id * 7 % 101, 5) AS size"
    )


def test_exponent_meets_target_entropy():
    source_weights = weights(MixtureConfig(target_entropy=0.8, max_epochs=100))
    assert -(source_weights @ np.log(source_weights)) == pytest.approx(0.8 * np.log(5))


def test_max_epochs_takes_precedence_over_target_entropy():
    assert weights(MixtureConfig(target_entropy=1, max_epochs=3))[
        0
    ] * 98 == pytest.approx(3)


def test_corpus_above_target_entropy_is_not_reweighted():
    assert MixtureConfig(target_entropy=0.1).exponent(SIZES, N_SOURCES) == 1


def test_offsets_are_contiguous_in_hash_order(spark):
    df = spark.range(3000).selectExpr(
        "id % 2 AS key", "id % 7 AS size", "xxhash64(id) AS draw"
    )
    result = with_shuffled_offsets(df, "before", ["key"], F.col("draw"), F.col("size"))
    result = result.toPandas().sort_values("draw")
    assert (
        result.groupby("key")["size"].cumsum() - result["size"] == result.before
    ).all()


def test_each_source_fills_budget_with_full_epochs_then_partial_epoch(spark):
    config = MixtureConfig(target_entropy=0.9, max_epochs=10, block_tokens=500)
    docs = make_skewed_docs(spark, 3)
    mixed_df = mix_sources(docs, F.col("size"), config)
    mixed_pdf = mixed_df.toPandas().fillna({"source": "?"})
    input_pdf = docs.toPandas().fillna({"source": "?"})
    source_sizes = input_pdf.groupby("source")["size"].sum()
    raw_weights = source_sizes ** mixed_pdf.exponent[0]
    for source, group in mixed_pdf.sort_values(["token_offset", "n_tokens"]).groupby(
        "source"
    ):
        budget = round(raw_weights[source] / raw_weights.sum() * source_sizes.sum())
        assert (
            budget - 100 < group.n_tokens.sum() <= budget == group.source_budget.iloc[0]
        )
        assert (group.n_tokens.cumsum() - group.n_tokens == group.token_offset).all()
        full_epochs = (
            group[group.epoch < budget // source_sizes[source]].groupby("epoch").doc_id
        )
        assert (full_epochs.nunique() == (input_pdf.source == source).sum()).all()
        assert (
            full_epochs.agg(tuple).is_unique
            and not group.duplicated(["doc_id", "epoch"]).any()
        )
    assert mixed_pdf.groupby("source").epoch.max().to_dict() == {
        "": 2,
        "?": 3,
        "web": 0,
    }

    repartitioned_df = mix_sources(make_skewed_docs(spark, 7), F.col("size"), config)
    assert corpus.to_multiset(repartitioned_df, "*") == corpus.to_multiset(
        mixed_df, "*"
    )


def test_token_budget_is_capped_by_max_epochs(spark):
    mixed_df = mix_sources(
        make_skewed_docs(spark, 2),
        F.lit(10),
        MixtureConfig(max_epochs=2, token_budget=10**9),
    )
    assert (
        set(corpus.to_multiset(mixed_df, "doc_id").values()) == {2}
        and mixed_df.count() == 4000
    )


def test_query_respects_source_budgets(spark, sample_inputs):
    by_source = queries.source_mixing(spark, sample_inputs).toPandas().groupby("source")
    assert by_source.source_weight.first().sum() == pytest.approx(1)
    assert (by_source.n_tokens.sum() <= by_source.source_budget.first()).all()
