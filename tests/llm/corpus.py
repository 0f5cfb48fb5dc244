"""Small synthetic corpora and plain Python reference implementations of the operators."""

import random
import re
from array import array
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

SYLLABLES = "an ble ch ed er ha ing ly nd on ou re sh st th ti wh zu ö é".split()
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def make_docs_df(spark, rows, partitions=3):
    """Create a DataFrame of `doc_id` and `text` with the given number of partitions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def words(rng, n_words):
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng, n_words):
    return " ".join(words(rng, n_words))


def replace_random_words(rng, text, n_edits):
    """Return the text after `n_edits` random word substitutions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = random_text(rng, 1)
    return " ".join(tokens)


def edge_case_rows():
    """Return rows with nulls, blanks, ties, duplicates, unusual characters and very long text."""
    rng = random.Random(7)
    shared_text = random_text(rng, 40)
    long_text = "\n".join(random_text(rng, 60) for _ in range(1500))
    return [
        (-5, ""),
        (9001, None),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, shared_text),
        (9003, shared_text),
        (9003, random_text(rng, 30)),
        (None, shared_text),
        (None, random_text(rng, 30)),
        (None, None),
        (9004, shared_text.upper()),
        (9005, shared_text.replace(" ", " \t")),
        (9006, "a\x00b \u00a0 \u2028 😀😀 中文 \x1c İß <|endoftext|>"),
        (9007, "two words"),
        (9008, "Two  words\n"),
        (9009, "=" * 3000),
        (9010, "=" * 70),
        (9011, long_text),
        (2**62, long_text[1000:] + " tail"),
    ]


def rank(doc_id):
    return 2**63 - 1 if doc_id is None else doc_id


def ascii_words(text):
    return (text or "").encode().lower().split()


def is_similar(left, right, min_percent=80):
    n_shared = len(left & right)
    return bool(left) and 100 * n_shared >= min_percent * (
        len(left) + len(right) - n_shared
    )


def without_repeated_strings(rows, length):
    """Return each row's id and the bytes remaining after substring deduplication."""
    texts = [(text or "").encode() for _, text in rows]
    min_ranks = {}
    for (doc_id, _), data in zip(rows, texts):
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            min_ranks[window] = min(min_ranks.get(window, 2**63), rank(doc_id))
    results = []
    for (doc_id, _), data in zip(rows, texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_ranks[data[start : start + length]] < rank(doc_id):
                removed_mask[start : start + length] = b"\1" * length
        results.append(
            (
                doc_id,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def without_similar_lines(rows, min_percent=80):
    """Return each row's id and deduplicated text, comparing every line with all earlier lines."""
    inverted_index = defaultdict(lambda: array("q"))
    set_sizes = array("q")
    results = []
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        kept_lines = []
        for line in (text or "").split("\n"):
            word_set = set(ascii_words(line))
            postings = np.frombuffer(
                b"".join(inverted_index[word] for word in word_set), np.int64
            )
            n_shared = np.bincount(postings, minlength=len(set_sizes))
            n_union = len(word_set) + np.array(set_sizes) - n_shared
            if not (word_set and np.any(100 * n_shared >= min_percent * n_union)):
                kept_lines.append(line)
            for word in word_set:
                inverted_index[word].append(len(set_sizes))
            set_sizes.append(len(word_set))
        results.append((doc_id, None if text is None else "\n".join(kept_lines)))
    return results


def smallest_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def near_duplicate_clusters(rows, shingle_words):
    """Return each row's id, shingle count and connected component id."""
    shingles = {}
    for row_index, (doc_id, text) in enumerate(rows):
        tokens = ascii_words(text)
        starts = range(max(len(tokens) - shingle_words + 1, 1)) if tokens else ()
        shingles[rank(doc_id), row_index] = {
            tuple(tokens[start : start + shingle_words]) for start in starts
        }
    edges = (
        pair
        for pair in combinations(shingles, 2)
        if is_similar(*map(shingles.get, pair))
    )
    roots = smallest_reachable(shingles, edges)
    return [
        (rows[node[1]][0], len(shingles[node]), rows[roots[node][1]][0])
        for node in shingles
    ]


def text_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    text = text or ""
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def to_multiset(df, *columns):
    """Collect the given DataFrame columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))
