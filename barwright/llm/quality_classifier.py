"""Score document quality with supervised subword embeddings (fastText-style).

Based on Joulin, Grave, Bojanowski and Mikolov, "Bag of Tricks for Efficient Text Classification"
(2016): each hashed word and character n-gram has a learned embedding, a document is represented by
the mean of its embeddings, and a softmax layer maps that to class probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from barwright.llm.common import arrays, ngrams
from barwright.llm.common.columns import text_or_empty
from barwright.llm.common.samples import Sample, SampleLimits, draw_labelled_sample
from barwright.llm.common.texts import make_text_udf
from barwright.runtime.shipping import ship_package


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier with one embedding per n-gram bucket and a linear output layer."""

    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
    ) -> QualityClassifier:
        """Train on a sample of the documents in `labels` (`doc_id`, `label`), capped by `limits`."""
        return cls.fit(draw_labelled_sample(docs, labels, limits))

    @classmethod
    def fit(
        cls,
        sample: Sample,
        dimensions: int = 16,
        n_steps: int = 2000,
        embedding_lr: float = 200.0,
        output_lr: float = 0.1,
        seed: int = 0,
    ) -> QualityClassifier:
        """Minimize cross-entropy by stochastic gradient descent.

        Each embedding contributes little to a document's mean, so embeddings use a much higher
        learning rate than the output layer. If either class is missing, the model always predicts
        the smoothed prior of label 1.
        """
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((ngrams.N_BUCKETS, dimensions), np.float32)
        output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
        if not sample.has_both_labels:
            return cls(embeddings, output, np.array([0, sample.prior]))

        biases = np.zeros(2, np.float32)
        for batch, decay in ngrams.iter_sgd_steps(sample, n_steps, seed):
            features = batch.shares()
            vectors = embeddings.take(batch.buckets, axis=0)
            doc_vectors = features @ vectors
            errors = _softmax(doc_vectors @ output + biases)
            errors[np.arange(len(errors)), batch.labels] -= 1
            errors *= decay / len(errors)
            embeddings[batch.buckets] = vectors - features.T @ (
                embedding_lr * errors @ output.T
            )
            output -= output_lr * doc_vectors.T @ errors
            biases -= output_lr * errors.sum(axis=0)
        return cls(embeddings, output, biases + [0, sample.prior_shift])

    def scorer(self) -> ngrams.NgramScorer:
        """Collapse the model into an equivalent linear scorer with one weight per bucket."""
        weight_diff = self.output[:, 1] - self.output[:, 0]
        return ngrams.NgramScorer(
            self.embeddings @ weight_diff, self.biases[1] - self.biases[0]
        )

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Texts with no words score equally."""
        ship_package(spark)
        scorer = spark.sparkContext.broadcast(self.scorer())

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(arrays.sigmoid(scorer.value.log_odds(texts)))

        return make_text_udf(score_batch, "double", 2**17)(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1, based only on each row's text."""
        return docs.withColumn(
            "score", self.probability(docs.sparkSession, text_or_empty())
        )

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter `docs` to rows that score at least `min_score`, leaving the schema unchanged."""
        return docs.filter(
            self.probability(docs.sparkSession, text_or_empty()) >= min_score
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
