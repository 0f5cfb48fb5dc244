import hashlib
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import queries
from barwright.llm.common.bundles import FAN_OUT
from barwright.llm.common.texts import Texts
from barwright.llm.substring_dedup import (
    compute_bucket_pointers,
    remove_duplicate_substrings,
)
from tests.llm import corpus


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0\n", max_size=40), min_size=1, max_size=6), st.integers(1, 30)
)
def test_bucket_pointers_equal_truncated_suffix_ranks(texts, depth):
    suffixes = [
        text[start : start + depth] for text in texts for start in range(len(text) + 1)
    ]
    expected = [sum(other < suffix for other in suffixes) for suffix in suffixes]
    assert (
        compute_bucket_pointers(Texts.of(pa.array(texts)), depth).tolist() == expected
    )


@pytest.mark.parametrize("fan_out", [FAN_OUT, 3])
def test_injected_duplicates_and_edge_cases_match_brute_force(spark, fan_out):
    rng = random.Random(1)
    passage = corpus.random_text(rng, 80)
    rows = corpus.edge_case_rows()
    for doc_id in rng.sample(range(1000), 300):
        start = rng.choice([0, 0, rng.randrange(300)])
        substring = passage[start : start + rng.choice([45, 48, 49, 50, 51, 120, 1000])]
        surrounding_texts = [
            corpus.random_text(rng, rng.randrange(12)) for _ in range(2)
        ]
        rows.append((doc_id, substring.join(surrounding_texts)))
    deduped_df = remove_duplicate_substrings(
        corpus.make_docs_df(spark, rows), shard_bytes=20_000, fan_out=fan_out
    )
    expected = corpus.without_repeated_strings(rows, 50)
    assert corpus.to_multiset(deduped_df, "doc_id", "kept") == Counter(expected)


@pytest.mark.parametrize("length", [1, 13, 90])
def test_custom_lengths_match_brute_force_on_repetitive_text(spark, length):
    rng = random.Random(length)
    fragments = ["a" * 20, "ab" * 12, "b", "é" * 9]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(60)
    ]
    deduped_df = remove_duplicate_substrings(
        corpus.make_docs_df(spark, rows), length, shard_bytes=2000
    )
    expected = corpus.without_repeated_strings(rows, length)
    assert corpus.to_multiset(deduped_df, "doc_id", "kept") == Counter(expected)


def test_matches_use_original_text_and_never_span_documents(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef-abcdX"),
        (4, "bcdX.efgh"),
        (5, "zzzzzzzz"),
    ]
    results = (
        remove_duplicate_substrings(corpus.make_docs_df(spark, rows, 1), 4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [
        b"abcd",
        b"efgh",
        b"cdef-X",
        b".",
        b"zzzzzzzz",
    ]
    assert [list(map(tuple, row.removed)) for row in results[2:4]] == [
        [(5, 4)],
        [(0, 4), (5, 4)],
    ]


def test_query_reports_byte_counts_and_checksum_of_remaining_text(spark, sample_inputs):
    rows = (
        queries.read_table(spark, sample_inputs, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = Counter(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes in corpus.without_repeated_strings(rows, 50)
    )
    report_df = queries.substring_dedup(spark, sample_inputs)
    assert (
        corpus.to_multiset(report_df, "doc_id", "n_bytes", "n_removed", "kept_sha256")
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=90), min_size=1, max_size=4), st.integers(1, 60)
)
def test_full_windows_are_sorted_when_short_suffixes_are_skipped(texts, depth):
    texts = [*texts, *(text[1:] + "a" for text in texts)]
    suffixes = [
        text[start : start + depth] for text in texts for start in range(len(text) + 1)
    ]
    pointers = compute_bucket_pointers(
        Texts.of(pa.array(texts)), depth, skip_short=True
    ).tolist()
    windows = sorted(
        {pair for pair in zip(suffixes, pointers) if len(pair[0]) == depth}
    )
    assert all(
        a < b and pointer_a < pointer_b
        for (a, pointer_a), (b, pointer_b) in pairwise(windows)
    )


def test_repeats_within_a_document_are_all_kept_or_all_removed(spark):
    rng = random.Random(2)
    seen_text = corpus.random_text(rng, 40)
    new_text = corpus.random_text(rng, 40)
    rows = [
        (1, seen_text),
        (2, seen_text * 5 + new_text * 5),
        (2, new_text),
        (3, new_text * 3),
    ]
    for shard_bytes in (100, 100_000):
        deduped_df = remove_duplicate_substrings(
            corpus.make_docs_df(spark, rows, 1), shard_bytes=shard_bytes
        )
        expected = corpus.without_repeated_strings(rows, 50)
        assert corpus.to_multiset(deduped_df, "doc_id", "kept") == Counter(expected)


def test_substring_removal_plan_has_no_union(spark, capsys):
    remove_duplicate_substrings(
        corpus.make_docs_df(spark, [(1, "some text")], 1)
    ).explain()
    assert "Union" not in capsys.readouterr().out
