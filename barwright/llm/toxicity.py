"""Toxicity scoring on deobfuscated text.

A few words make a document toxic regardless of its length, so this score sums term weights, whereas
a quality score takes a mean. The model is a logistic regression on the distinct words that match a
learned vocabulary of *terms*: whole words and word prefixes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import arrays
from barwright.llm.common.columns import text_or_empty
from barwright.llm.common.samples import Sample, SampleLimits, draw_labelled_sample
from barwright.llm.common.texts import Spans, Texts, make_text_udf, text_batch_slices
from barwright.llm.deobfuscation import Deobfuscator
from barwright.runtime.shipping import ship_package

STEM_BYTES = (5, 6, 7)
MAX_TERMS = 2**14

# Term selection threshold: log-likelihood ratio of a term's toxic rate to the base rate, in nats.
_MIN_LIKELIHOOD_RATIO = 6.0
_N_STEPS = 300
_HIDDEN_SHARE = 0.3
_L1 = 0.05
_L2 = 0.02
_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on hashed `terms`. `bias` is the log odds when no term matches."""

    deobfuscator: Deobfuscator
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
    ) -> ToxicityModel:
        """Train the deobfuscator on all documents and the classifier on a labelled sample.

        `labels` has `doc_id` and `label` columns, where 1 means toxic. `limits` caps the sample.
        """
        sample = draw_labelled_sample(
            docs.withColumn("text", _valid_text()), labels, limits
        )
        return cls.fit(Deobfuscator.train(docs), sample)

    @classmethod
    def fit(cls, deobfuscator: Deobfuscator, sample: Sample) -> ToxicityModel:
        """Select terms and fit their weights. Falls back to the prior if a class is missing."""
        if not sample.has_both_labels:
            return cls(deobfuscator, np.empty(0, np.uint64), np.empty(0), sample.prior)
        batches = list(text_batch_slices(sample.texts))
        bags = [
            _BagOfWords(deobfuscator.restore(sample.texts[batch])) for batch in batches
        ]
        terms = _select_toxic_terms(bags, [sample.labels[batch] for batch in batches])
        matches = [bag.matches(terms) for bag in bags]
        doc_idx = np.concatenate(
            [batch.start + idx for batch, (idx, _) in zip(batches, matches)]
        )
        term_idx = np.concatenate([idx for _, idx in matches])
        weights, bias = _fit_weights(doc_idx, term_idx, len(terms), sample.labels)
        nonzero = weights > 0
        return cls(
            deobfuscator, terms[nonzero], weights[nonzero], bias + sample.prior_shift
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, based on its full content."""
        matches = _BagOfWords(self.deobfuscator.restore(texts)).matches(self.terms)
        return arrays.sigmoid(
            self.bias + _sum_term_weights(self.weights, *matches, len(texts))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability as `score`. Empty texts get the lowest possible score."""
        ship_package(docs.sparkSession)
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            lambda texts: pa.array(model_bc.value.probabilities(texts)),
            "double",
            _BATCH_BYTES,
        )
        return docs.withColumn("score", score_udf(_valid_text()))

    def restore(self, docs: DataFrame) -> DataFrame:
        """Add the deobfuscated model input as `restored_text`, for reviewing predictions."""
        ship_package(docs.sparkSession)
        deobfuscator_bc = docs.sparkSession.sparkContext.broadcast(self.deobfuscator)
        restore_udf = make_text_udf(
            lambda texts: deobfuscator_bc.value.restore(texts), "string", _BATCH_BYTES
        )
        return docs.withColumn("restored_text", restore_udf(_valid_text()))


class _BagOfWords:
    """The distinct words in each deobfuscated text, where a word is a run of letters."""

    def __init__(self, deobfuscated: pa.Array) -> None:
        texts = Texts.of(deobfuscated)
        words = texts.runs((texts.data - np.uint8(ord("a")) < 26) | (texts.data > 127))
        encoded = words.values().dictionary_encode()
        pairs = np.sort(
            arrays.segment_ids(words.counts) << 32 | encoded.indices.to_numpy()
        )
        pairs = pairs[arrays.run_start_mask(pairs)]
        self._doc = (pairs >> 32).astype(np.int32)
        self._word = pairs.astype(np.int32)

        vocab = Texts.of(encoded.dictionary)
        starts = vocab.offsets[:-1]
        lengths = np.diff(vocab.offsets)
        # A term that includes the word's trailing newline matches only that whole word.
        term_lengths = [np.minimum(lengths, n_bytes) for n_bytes in STEM_BYTES] + [
            lengths
        ]
        self._terms = np.column_stack(
            [Spans(vocab, starts, n).hashes() for n in term_lengths]
        )

    def matches(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a document index and a row of term indices per matching (document, word) pair.

        An index of -1 marks a prefix or whole word that is not in `terms`.
        """
        term_idx = (
            pc.index_in(self._terms.ravel(), pa.array(terms)).fill_null(-1).to_numpy()
        )
        term_idx = term_idx.reshape(self._terms.shape)
        pair_idx = np.flatnonzero((term_idx >= 0).any(axis=1)[self._word])
        return self._doc[pair_idx], term_idx[self._word[pair_idx]]

    def frequencies(
        self, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all terms with their overall and toxic document frequencies."""
        terms, term_idx = np.unique(self._terms, return_inverse=True)
        pairs = np.sort((term_idx[self._word] << 32 | self._doc[:, None]).ravel())
        pairs = pairs[arrays.run_start_mask(pairs)]
        return (
            terms,
            np.bincount(pairs >> 32),
            np.bincount(pairs >> 32, labels[pairs % 2**32]),
        )


def _select_toxic_terms(
    bags: list[_BagOfWords], labels: list[np.ndarray]
) -> np.ndarray:
    """Select the terms most over-represented in toxic texts, ranked by log-likelihood ratio."""
    terms, n_docs, n_toxic = map(
        np.concatenate, zip(*map(_BagOfWords.frequencies, bags, labels))
    )
    terms, term_idx = np.unique(terms, return_inverse=True)
    n_docs = np.bincount(term_idx, n_docs)
    n_toxic = np.bincount(term_idx, n_toxic)
    base_rate = (n_toxic.sum() + 1) / (n_docs.sum() + 2)
    toxic_rate = np.clip(n_toxic / n_docs, base_rate, 1 - 1e-9)
    llr = n_toxic * np.log(toxic_rate / base_rate)
    llr += (n_docs - n_toxic) * np.log((1 - toxic_rate) / (1 - base_rate))
    candidates = np.flatnonzero(
        llr >= min(_MIN_LIKELIHOOD_RATIO, llr.max(initial=0) / 2)
    )
    return terms[candidates[np.argsort(-llr[candidates], kind="stable")[:MAX_TERMS]]]


def _fit_weights(
    doc_idx: np.ndarray, term_idx: np.ndarray, n_terms: int, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights by projected RMSProp.

    Each step applies word dropout. Without it, an insult that only co-occurs with others would get
    no weight of its own.
    """
    rng = np.random.default_rng(0)
    params = np.zeros(n_terms + 1)
    squared_grads = np.full(n_terms + 1, 1e-9)
    for step in range(_N_STEPS):
        keep_mask = rng.random(len(doc_idx)) >= _HIDDEN_SHARE
        scores = _sum_term_weights(
            params[:-1], doc_idx[keep_mask], term_idx[keep_mask], len(labels)
        )
        errors = arrays.sigmoid(params[-1] + scores) - labels
        rows, cols = np.nonzero(keep_mask[:, None] & (term_idx >= 0))
        weight_grad = (
            np.bincount(term_idx[rows, cols], errors[doc_idx[rows]], n_terms)
            + _L1
            + _L2 * params[:-1]
        )
        gradient = np.append(weight_grad, errors.sum())
        squared_grads = 0.9 * squared_grads + gradient**2
        params -= 0.5 * (1 - step / _N_STEPS) * gradient / np.sqrt(squared_grads)
        np.maximum(params[:-1], 0, out=params[:-1])
    # Multiples of 2**-16 sum exactly in any order, so batching never changes a score.
    return np.rint(params[:-1] * 2**16) / 2**16, float(params[-1])


def _sum_term_weights(
    weights: np.ndarray, doc_idx: np.ndarray, term_idx: np.ndarray, n_docs: int
) -> np.ndarray:
    return np.bincount(doc_idx, np.append(weights, 0)[term_idx].sum(axis=1), n_docs)


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())
