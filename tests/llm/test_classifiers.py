import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwright.llm import deobfuscation, queries
from barwright.llm.common import arrays, ngrams
from barwright.llm.common.samples import SampleLimits, draw_labelled_sample
from barwright.llm.quality_rules import apply_quality_rules, fit_platt_scaling
from barwright.llm.toxicity import ToxicityModel
from tests.llm import corpus

# Insults obfuscated for these tests, mapped to their expected deobfuscated text.
OBFUSCATED_TEXTS = {
    "you 1d10t and M0R0N": "you idiot and moron",
    "so s t u p i d and p a t h e t i c.": "so stupid and pathetic.",
    "s.c.u.m tr@sh d-i-s-g-u-s-t-i-n-g": "scum trash disgusting",
    "stuuuuuuupid looooser w0rthl3ss": "stupid loser worthless",
    "$cum id\u200biot m*ron cl\u043ewn": "scum idiot moron clown",
}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def toxicity_model(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    return ToxicityModel.train(docs, queries.TOXICITY.training_labels(spark, folder))


def held_out(spark, folder, predictions_df, label_config):
    labels = queries.read_table(spark, folder, "labels").where(
        label_config.is_held_out()
    )
    return predictions_df.join(labels, "doc_id").toPandas()


def test_quality_classifier_is_accurate_on_held_out_documents(spark, folder):
    results = held_out(
        spark, folder, queries.quality_classifier(spark, folder), queries.QUALITY
    )
    assert results.held_out.all() and results.score.between(0, 1).all()
    assert (results.predicted == results.quality).groupby(
        results.quality
    ).mean().min() > 0.98


def test_quality_rules_are_accurate_and_calibrated_on_held_out_documents(spark, folder):
    results = held_out(
        spark, folder, queries.quality_rules(spark, folder), queries.QUALITY
    )
    assert not results.kept[results.base_failed].any()
    base_passed = results[~results.base_failed]
    assert (base_passed.kept == base_passed.quality).groupby(
        base_passed.quality
    ).mean().min() > 0.98
    assert results.probability.mean() == pytest.approx(results.quality.mean(), abs=0.01)


def test_detects_toxicity_in_held_out_documents(spark, folder):
    results = held_out(spark, folder, queries.toxicity(spark, folder), queries.TOXICITY)
    positive_rates = results.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_inputs, tmp_path):
    labels = queries.read_table(spark, sample_inputs, "labels")
    flipped_label = F.when(
        queries.TOXICITY.is_held_out(), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = queries.read_table(spark, sample_inputs, "documents")
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    scores = [
        corpus.to_multiset(queries.toxicity(spark, str(path)), "*")
        for path in (sample_inputs, tmp_path)
    ]
    assert scores[0] == scores[1]


def test_obfuscated_insults_are_restored_and_flagged(spark, toxicity_model):
    rows = list(enumerate([*OBFUSCATED_TEXTS, "call 555-1234 on the 3rd, it is 2 km"]))
    results = toxicity_model.restore(
        toxicity_model.score(corpus.make_docs_df(spark, rows))
    )
    results = results.orderBy("doc_id").collect()
    assert [row.restored_text for row in results] == [
        *OBFUSCATED_TEXTS.values(),
        rows[-1][1],
    ]
    assert [row.score >= 0.7 for row in results] == [True] * len(OBFUSCATED_TEXTS) + [
        False
    ]


def test_detects_insults_at_end_of_long_text(toxicity_model):
    clean_text = "the of and to " * 200_000
    scores = toxicity_model.probabilities(
        pa.array([clean_text, clean_text + next(iter(OBFUSCATED_TEXTS))])
    )
    assert scores[0] < 0.1 and scores[1] > 0.9


@pytest.mark.parametrize("word", ["1d10t", "th3e", "a.n.d", "l00ss3r", "7r*sh", "x1|"])
def test_viterbi_finds_minimum_cost_path(toxicity_model, word):
    candidates, costs = deobfuscation.build_lattice(
        np.array([*map(ord, f"{word}\n")], np.int32)
    )
    model = toxicity_model.deobfuscator
    positions = np.arange(len(costs))
    paths = []
    for arcs in product(*(np.flatnonzero(np.isfinite(row)) for row in costs)):
        text = "".join(chr(code) for code in candidates[positions, arcs] if code >= 0)[
            :-1
        ]
        lm_cost = model.costs[deobfuscation.character_grams(pa.array([text]))].sum()
        paths.append((costs[positions, arcs].sum() + lm_cost, text))
    assert model.decode([word]) == [min(paths)[1]]


def test_batch_scores_match_individual_scores(toxicity_model):
    texts = pa.array(
        ["a", "b c", "", None, "d e f.", "!", "oo", "o1", *OBFUSCATED_TEXTS, "é"]
    )
    scorer = ngrams.NgramScorer(
        np.random.default_rng(0).normal(size=ngrams.N_BUCKETS), 0.0
    )
    for score_fn in (scorer.log_odds, toxicity_model.probabilities):
        individual_scores = [score_fn(texts[i : i + 1])[0] for i in range(len(texts))]
        assert score_fn(texts) == pytest.approx(individual_scores)


def test_quality_rule_counts_match_brute_force(spark):
    rng = random.Random(9)
    fragments = ["a b c d ", "é#\n", "\n", " \n", "x|y\r\n", "a b c d e f g h "]
    rows = [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(200)]
    rows += corpus.edge_case_rows()
    result_df = apply_quality_rules(
        corpus.make_docs_df(spark, rows), ngrams.NgramScorer.constant(1.0)
    )
    expected = Counter()
    for doc_id, text in rows:
        counts = corpus.text_counts(text)
        base_failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        expected[doc_id, *counts, base_failed, not base_failed] += 1
    assert corpus.to_multiset(result_df.drop("text", "probability"), "*") == expected


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    labels = rng.random(len(scores)) < arrays.sigmoid(2 * scores - 1)
    assert fit_platt_scaling(scores, labels) == pytest.approx((2, -1), abs=0.1)


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs = corpus.make_docs_df(
        spark, [(n, f"{n:010}") for n in [*range(100), 1, 1]] + [(None, "none")]
    )
    labels = [(n, int(n < 5)) for n in range(200)] + [(0, 0), (2, None), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    for limits, n_negatives in (
        (SampleLimits(20, 10_000), 10),
        (SampleLimits(20, 150), 7),
    ):
        sample = draw_labelled_sample(docs, labels, limits)
        assert sorted(
            map(int, sample.texts.filter(sample.labels == 1).to_pylist())
        ) == [1, 2, 3, 4]
        assert (sample.labels == 0).sum() == n_negatives
        assert sample.prior == pytest.approx(np.log(5 / 96))
