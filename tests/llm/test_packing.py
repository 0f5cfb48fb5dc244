import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import queries, tokens
from barwright.llm.packing import (
    assemble_sequences,
    find_best_fit_window,
    pack_documents,
    plan_windows,
)
from tests.llm import corpus

HISTOGRAMS = st.dictionaries(
    st.integers(1, 30), st.integers(1, 5), min_size=1, max_size=5
)


def reference_token_ids(texts, filename=queries.TOKENIZER_FILE):
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_best_fit_maximizes_fill_among_windows_with_longest_piece(histogram):
    remaining = dict(sorted(histogram.items(), reverse=True))
    candidates = product(*(range(count + 1) for count in remaining.values()))
    totals = (
        np.dot(candidate, list(remaining)) for candidate in candidates if candidate[0]
    )
    window = find_best_fit_window(remaining, 30)
    assert sum(window.elements()) == max(total for total in totals if total <= 30)
    assert window <= Counter(remaining)


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_plan_uses_every_piece_once_with_bounded_pattern_count(histogram, scale):
    histogram = {length: count * scale for length, count in histogram.items()}
    patterns = plan_windows(histogram, 30)
    used_counts = Counter()
    for pattern in patterns:
        used_counts.update(
            {length: n * pattern.n_windows for length, n in pattern.pieces.items()}
        )
    assert used_counts == histogram and len(patterns) < 30


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(spark, name):
    tokenizer = tokens.Tokenizer.load(spark, tokens.tokenizer_file(name), end_id=1)
    rng = random.Random(6)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\u00a0\u0301aAeΣς's1.中",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [None, *("".join(rng.choices(fragments, k=n % 30)) for n in range(900))]
    for _ in range(2):
        token_ids, counts = tokenizer.encode(pa.array(texts))
        encoded_docs = np.split(token_ids, counts.cumsum()[:-1])
        assert [doc.tolist() for doc in encoded_docs] == reference_token_ids(
            texts, name
        )


def test_edge_case_rows_round_trip_through_packing(spark):
    rng = random.Random(7)
    rows = corpus.edge_case_rows() + [
        (n, corpus.random_text(rng, n % 70)) for n in range(300)
    ]
    packed_df = pack_documents(
        corpus.make_docs_df(spark, rows), queries.default_tokenizer(spark), 256
    )
    pieces = packed_df.orderBy("start").collect()
    assert max(sequence_lengths(pieces)) == 256

    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id, piece.row_id]
        assert piece.start == len(token_ids)
        token_ids += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(tuple, reference_token_ids(text for _, text in rows)),
    )
    assert Counter(
        (key[0], tuple(token_ids)) for key, token_ids in tokens_by_doc.items()
    ) == Counter(expected)


@pytest.mark.parametrize("max_slack, n_sequences", [(0.01, 60), (1, 100)])
def test_documents_are_split_only_when_padding_exceeds_max_slack(
    spark, max_slack, n_sequences
):
    docs = corpus.make_docs_df(spark, [(n, "a " * 59) for n in range(100)])
    pieces = pack_documents(
        docs, queries.default_tokenizer(spark), 100, max_slack
    ).collect()
    assert sequence_lengths(pieces) == [6000 // n_sequences] * n_sequences


def test_query_has_correct_checksums_and_low_padding(spark, sample_inputs):
    docs_pdf = queries.read_table(spark, sample_inputs, "documents").toPandas()
    tokens_by_doc = dict(zip(docs_pdf.doc_id, reference_token_ids(docs_pdf.text)))
    pieces = queries.packing(spark, sample_inputs).collect()
    for piece in pieces:
        token_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids),
            len(tokens_by_doc[piece.doc_id]),
        )
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 2048 * (len(lengths) - 1)
    )
