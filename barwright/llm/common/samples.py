"""Size-limited sampling of labelled texts for classifiers trained in a single process."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.common.columns import text_or_empty
from barwright.runtime.scratch import checkpointed
from barwright.runtime.session import create_local_dataframe


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes in a training sample, split evenly between the two labels."""

    max_rows: int = 4096
    max_bytes: int = 16 * 2**20


@dataclass(frozen=True)
class Sample:
    """Shuffled, untruncated texts with binary labels, and the population log odds of label 1."""

    texts: pa.Array
    labels: np.ndarray
    prior: float

    @property
    def has_both_labels(self) -> bool:
        """Whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior_shift(self) -> float:
        """Offset to add to learned log odds to correct for oversampling the minority class."""
        return self.prior - _log_odds(
            int(self.labels.sum()), int((self.labels == 0).sum())
        )

    def part(self, indices: np.ndarray) -> Sample:
        """Return the subsample at the given row indices."""
        return Sample(self.texts.take(indices), self.labels[indices], self.prior)


def draw_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Sample:
    """Draw a stratified sample, by id hash, of documents whose `label` in `labels` is 0 or 1.

    Null ids and ids with conflicting labels are excluded. Duplicate ids keep the minimum text.
    A text that exceeds its label's remaining byte budget is skipped, never truncated.
    """
    spark = docs.sparkSession
    doc_id = F.col("doc_id").cast("long")
    id_hash = F.xxhash64("doc_id")
    texts = docs.select(doc_id.alias("doc_id"), text_or_empty().alias("text"))
    valid_labels = checkpointed(
        labels.select(doc_id.alias("doc_id"), F.col("label").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "label")
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(id_hash)
        .limit(limits.max_rows // 2)
        for label in (0, 1)
    )
    candidates = checkpointed(
        texts.join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "label", id_hash.alias("draw"))
        .agg(F.min("text").alias("text"))
    )

    remaining_bytes = [limits.max_bytes // 2] * 2
    selected = []
    sizes = candidates.select(
        "draw", "doc_id", "label", F.octet_length("text")
    ).collect()
    for _, candidate_id, label, n_bytes in sorted(sizes):
        if n_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= n_bytes
            selected.append({"doc_id": candidate_id})
    ids = F.broadcast(
        create_local_dataframe(spark, selected, candidates.select("doc_id").schema)
    )
    table = candidates.join(ids, "doc_id").toArrow().sort_by("draw")
    prior = _log_odds(label_counts.get(1, 0), label_counts.get(0, 0))
    return Sample(table["text"].combine_chunks(), table["label"].to_numpy(), prior)


def _log_odds(n_positive: int, n_negative: int) -> float:
    return math.log((n_positive + 1) / (n_negative + 1))
