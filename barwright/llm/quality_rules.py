"""Filter documents with count-based heuristics and a calibrated n-gram logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import arrays, ngrams
from barwright.llm.common.columns import PassthroughColumns, text_or_empty
from barwright.llm.common.ngrams import NgramScorer
from barwright.llm.common.samples import Sample, SampleLimits, draw_labelled_sample
from barwright.llm.common.texts import (
    Spans,
    Texts,
    hash_phrases,
    make_text_udf,
    text_batch_slices,
)
from barwright.runtime.shipping import ship_package

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


def train_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> NgramScorer:
    """Train on a sample of the documents in `labels` (`doc_id`, `label`), capped by `limits`."""
    return fit_calibrated(draw_labelled_sample(docs, labels, limits))


def apply_quality_rules(
    docs: DataFrame, model: NgramScorer, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add text counts, the model's `probability` of good quality and filter flags to each row.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by an
    8-gram that repeats within the text). `base_failed` flags texts with too few words, including
    empty ones, or too many repeated words. The rest are `kept` if they reach `min_probability`.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        probability = arrays.sigmoid(broadcast_model.value.log_odds(texts))
        return pa.record_batch(
            {**_compute_text_counts(texts), "probability": probability}
        ).to_struct_array()

    schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), "probability double"]
    )
    passthrough = PassthroughColumns(
        docs, without=(*_COUNT_COLUMNS, "probability", "base_failed", "kept")
    )
    metrics = passthrough.beside(
        measures=make_text_udf(compute_metrics, schema, 2**17)(text_or_empty())
    )
    n_words = F.col("measures.n_words")
    is_repetitive = (
        100 * F.col("measures.n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    passed = ~base_failed & (
        F.col("measures.probability") >= thresholds.min_probability
    )
    return passthrough.restored(
        metrics, "measures.*", base_failed.alias("base_failed"), passed.alias("kept")
    )


def fit_calibrated(sample: Sample) -> NgramScorer:
    """Fit on a stratified 75% split and calibrate on the holdout set with Platt scaling.

    Calibration is skipped if there are too few rows to hold out both classes. If the sample is
    missing either class, the model always predicts the smoothed prior of label 1.
    """
    if not sample.has_both_labels:
        return NgramScorer.constant(sample.prior)
    rank_in_class = np.where(
        sample.labels, np.cumsum(sample.labels), np.cumsum(1 - sample.labels)
    )
    is_holdout = rank_in_class % _CALIBRATION_STRIDE == 0
    holdout = sample.part(np.flatnonzero(is_holdout))
    if not holdout.has_both_labels:
        model = fit_logistic(sample)
        return NgramScorer(model.weights, model.bias + sample.prior_shift)
    model = fit_logistic(sample.part(np.flatnonzero(~is_holdout)))
    scores = np.concatenate(
        [model.log_odds(holdout.texts[s]) for s in text_batch_slices(holdout.texts)]
    )
    slope, intercept = fit_platt_scaling(scores, holdout.labels)
    return NgramScorer(
        model.weights * slope, model.bias * slope + intercept + holdout.prior_shift
    )


def fit_logistic(
    sample: Sample,
    n_steps: int = 3000,
    lr: float = 1000.0,
    bias_lr: float = 0.1,
    seed: int = 0,
) -> NgramScorer:
    """Fit logistic regression on relative n-gram frequencies by stochastic gradient descent."""
    weights = np.zeros(ngrams.N_BUCKETS, np.float32)
    bias = 0.0
    for batch, decay in ngrams.iter_sgd_steps(sample, n_steps, seed):
        features = batch.shares()
        errors = arrays.sigmoid(features @ weights[batch.buckets] + bias) - batch.labels
        errors = (errors * decay / len(errors)).astype(np.float32)
        weights[batch.buckets] -= lr * errors @ features
        bias -= bias_lr * float(errors.sum())
    return NgramScorer(weights, bias)


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log odds, using Newton's method.

    Targets are smoothed so that the slope stays finite even if the classes are perfectly separable.
    """
    n_pos, n_neg = labels.sum(), (labels == 0).sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    features, coefs = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def log_loss(coefs: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, features @ coefs) - targets * (features @ coefs))

    for _ in range(50):
        probs = arrays.sigmoid(features @ coefs)
        hessian = features.T * (probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - targets))
        coefs = min(
            (coefs - step / 2**n_halvings for n_halvings in range(8)), key=log_loss
        )
    return float(coefs[0]), float(coefs[1])


def _compute_text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    texts = Texts.of(column)
    words = texts.words()
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return {
        "n_words": words.counts,
        "word_chars": texts.count(texts.starts_character() & ~texts.is_space()),
        "n_symbols": texts.count(is_symbol.take(texts.data)),
        "n_dup_lines": _count_duplicate_lines(column),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(column: pa.Array) -> np.ndarray:
    doc_lines = pc.split_pattern(column.cast(pa.binary()), b"\n")
    lines = doc_lines.flatten()
    doc_idx = pc.list_parent_indices(doc_lines).to_numpy()
    keys = doc_idx * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.array(pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]"), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(doc_idx[is_duplicate], minlength=len(column))


def _count_repeated_words(words: Spans) -> np.ndarray:
    n_windows = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
    window_hashes = hash_phrases(words.hashes(), starts, REPEAT_WINDOW)
    window_hashes += arrays.segment_ids(n_windows).view(np.uint64)
    window_ids = pa.array(window_hashes).dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return arrays.segment_reduce(np.add, is_covered, words.offsets, np.int64)
