"""Hashed word and character n-gram features, and a linear model that scores them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barwright.llm.common import arrays
from barwright.llm.common.samples import Sample
from barwright.llm.common.texts import Texts

BUCKET_BITS = 18
N_BUCKETS = 2**BUCKET_BITS
MAX_CHAR_NGRAM = 5

_SPACE = np.uint32(ord(" "))
_MULTIPLIER = np.uint32(0x9E3779B1)
_MINI_BATCH_SIZE = 8


def hash_ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket of every n-gram and the per-text offsets, for each n-gram type.

    The types are word unigrams, word bigrams, and character n-grams of length three or more within
    a space-padded word. Hashing is case-sensitive. All bigrams that repeat a word share one bucket,
    so repetition is detected even for words not seen in training.
    """
    texts = Texts.of(column)
    words = texts.words()
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][words.counts > 0]] = 1
    for ngrams in (hashes, arrays.mix64(hashes - prev_hashes)):
        yield (ngrams >> np.uint64(64 - BUCKET_BITS)).view(np.int64), words.offsets

    starts = np.flatnonzero(texts.starts_character())
    codes = texts.packed(starts, np.diff(starts, append=len(texts.data))).astype(
        np.uint32
    )
    codes = np.concatenate(
        [[_SPACE], np.where(texts.is_space()[starts], _SPACE, codes)]
    )
    offsets = starts.searchsorted(texts.offsets)
    ngrams = (codes[:-1] * _MULTIPLIER + codes[1:]) * _MULTIPLIER
    within_word = np.ones(len(ngrams), bool)
    for last in range(2, MAX_CHAR_NGRAM):
        ngrams = ((ngrams ^ ngrams >> 15)[:-1] + codes[last:]) * _MULTIPLIER
        within_word = within_word[:-1] & (codes[last - 1 : -1] != _SPACE)
        positions = np.flatnonzero(within_word)
        yield ngrams[positions] >> (32 - BUCKET_BITS), positions.searchsorted(offsets)


@dataclass(frozen=True)
class NgramScorer:
    """Linear model whose log odds are the bias plus the mean n-gram weight (0 if no n-grams)."""

    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, log_odds: float) -> NgramScorer:
        """Create a scorer that returns the same log odds for every text."""
        return cls(np.zeros(N_BUCKETS, np.float32), log_odds)

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds of label 1 for each text, without truncating it."""
        totals = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for buckets, offsets in hash_ngrams(texts):
            totals += arrays.segment_reduce(
                np.add, self.weights.take(buckets), offsets, np.float64
            )
            counts += np.diff(offsets)
        return totals / np.maximum(counts, 1) + self.bias


class MiniBatch:
    """Features and labels for a mini-batch of texts, limited to the `buckets` that occur in it."""

    def __init__(self, texts: pa.Array, labels: np.ndarray) -> None:
        features = list(hash_ngrams(texts))
        ngrams = np.concatenate([buckets for buckets, _ in features])
        doc_idx = np.concatenate(
            [arrays.segment_ids(np.diff(offsets)) for _, offsets in features]
        )
        encoded = pa.array(ngrams.astype(np.int32)).dictionary_encode()
        self.labels = labels
        self.buckets = encoded.dictionary.to_numpy().copy()
        cells = doc_idx * len(self.buckets) + encoded.indices.to_numpy()
        tf = np.bincount(
            cells, 1 / np.bincount(doc_idx)[doc_idx], len(labels) * len(self.buckets)
        )
        # Compress the matrix: it is mostly zeros, and all batches stay in memory between epochs.
        self._shares = pa.compress(
            tf.astype(np.float32).tobytes(), "zstd", asbytes=True
        )

    def shares(self) -> np.ndarray:
        """Return normalized term frequencies, with one row per text and one column per bucket."""
        shape = len(self.labels), len(self.buckets)
        decompressed = pa.decompress(self._shares, 4 * shape[0] * shape[1], "zstd")
        return np.frombuffer(decompressed, np.float32).reshape(shape)


def iter_sgd_steps(
    sample: Sample, n_steps: int, seed: int
) -> Iterator[tuple[MiniBatch, float]]:
    """Yield mini-batches, shuffled each epoch, with a linearly decaying learning rate factor."""
    slices = arrays.batch_slices(
        np.ones(len(sample.labels), np.int64), _MINI_BATCH_SIZE
    )
    batches = [MiniBatch(sample.texts[rows], sample.labels[rows]) for rows in slices]
    rng = np.random.default_rng(seed)
    epochs = [rng.permutation(len(batches)) for _ in range(-(-n_steps // len(batches)))]
    for step, batch_idx in enumerate(np.concatenate(epochs)[:n_steps]):
        yield batches[batch_idx], 1 - step / n_steps
