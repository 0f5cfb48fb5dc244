import random
from collections import Counter

import pytest

from barwright.llm import queries
from barwright.llm.common.bundles import FAN_OUT
from barwright.llm.line_dedup import drop_similar_lines, remove_similar_lines
from tests.llm import corpus


@pytest.mark.parametrize("fan_out", [FAN_OUT, 4])
def test_near_duplicate_lines_and_edge_cases_match_brute_force(spark, fan_out):
    rng = random.Random(2)
    base_lines = [corpus.random_text(rng, n) for n in (1, 3, 5, 9, 10, 20, 45, 400)]
    rows = corpus.edge_case_rows()
    for doc_id in rng.sample(range(1000), 250):
        sampled_lines = rng.choices(base_lines, k=4)
        n_edits = [rng.randint(0, len(line) // 30 + 1) for line in sampled_lines]
        lines = [
            corpus.replace_random_words(rng, *edit_args)
            for edit_args in zip(sampled_lines, n_edits)
        ]
        rows.append((doc_id, "\n".join([*lines, "", corpus.random_text(rng, 12)])))
    deduped_df = remove_similar_lines(
        corpus.make_docs_df(spark, rows), shard_bytes=50_000, fan_out=fan_out
    )
    assert corpus.to_multiset(deduped_df, "doc_id", "text") == Counter(
        corpus.without_similar_lines(rows)
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_lines_with_only_frequent_words_match_across_sub_buckets(spark, percent):
    rng = random.Random(percent)
    vocabulary = corpus.words(rng, 25)

    def make_line():
        return " ".join(rng.choices(vocabulary, k=rng.randint(1, 14)))

    rows = [
        (doc_id, f"{make_line()}\n{make_line()}\n{make_line()}")
        for doc_id in range(300)
    ]
    deduped_df = remove_similar_lines(
        corpus.make_docs_df(spark, rows), percent, shard_bytes=4000
    )
    expected = corpus.without_similar_lines(rows, percent)
    assert corpus.to_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (1, "a b c d"),
        (2, "E d c b a\nx"),
        (3, "b c d e"),
        (4, "a b c\n\n\n"),
        (5, None),
    ]
    deduped_df = drop_similar_lines(corpus.make_docs_df(spark, rows))
    assert dict(deduped_df.collect()) == {
        1: "a b c d",
        2: "x",
        4: "a b c\n\n\n",
        5: None,
    }


def test_query_matches_brute_force(spark, sample_inputs):
    rows = (
        queries.read_table(spark, sample_inputs, "documents")
        .select("doc_id", "text")
        .collect()
    )
    deduped_df = queries.line_dedup(spark, sample_inputs)
    assert corpus.to_multiset(deduped_df, "doc_id", "text") == Counter(
        corpus.without_similar_lines(rows)
    )
