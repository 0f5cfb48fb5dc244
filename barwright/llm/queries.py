"""Predefined corpus queries over a folder of `documents`, `labels` and `pages` tables.

Each query applies one operator to a full table and reports results for every row. The classifiers
train on a subset of the labels and flag the remaining documents as `held_out` for evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import warc
from barwright.llm.common.columns import text_or_empty
from barwright.llm.exact_dedup import mark_exact_duplicates
from barwright.llm.line_dedup import remove_similar_lines
from barwright.llm.mixing import mix_sources
from barwright.llm.near_dedup import MinHash, mark_near_duplicates
from barwright.llm.packing import pack_documents
from barwright.llm.quality_classifier import QualityClassifier
from barwright.llm.quality_rules import apply_quality_rules, train_quality_model
from barwright.llm.substring_dedup import remove_duplicate_substrings
from barwright.llm.tokens import Tokenizer, tokenizer_file
from barwright.llm.toxicity import ToxicityModel
from barwright.runtime.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CAPTURE_TIME = "2025-09-06T00:00:00Z"


@dataclass(frozen=True)
class LabelConfig:
    """The label column, held-out fold and decision threshold for a binary classifier."""

    column: str
    n_folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether `doc_id` hashes to the held-out fold. Null ids are never held out."""
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return (checksum % self.n_folds).eqNullSafe(self.held_out_fold)

    def training_labels(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read `doc_id` and `label` for the training split."""
        labels = read_table(spark, folder, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", F.col(self.column).alias("label"))

    def verdicts(self, scored: DataFrame) -> DataFrame:
        """Return each document's held-out flag, score and predicted label."""
        predicted = (F.col("score") >= self.threshold).cast("int").alias("predicted")
        return scored.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", predicted
        )


QUALITY = LabelConfig("quality", n_folds=5, held_out_fold=0, threshold=0.3)
TOXICITY = LabelConfig("toxic", n_folds=3, held_out_fold=1, threshold=0.7)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer(spark: SparkSession) -> Tokenizer:
    """Load the tokenizer used for source mixing and packing."""
    return Tokenizer.load(spark, tokenizer_file(TOKENIZER_FILE), END_OF_DOCUMENT)


def build_piece_report(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's metadata and token id checksum, followed by `extra_cols`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    metadata_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, *metadata_cols, "row_id", *extra_cols
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and summarize the result per row."""
    deduped = remove_duplicate_substrings(_read_documents(spark, folder), min_length=50)
    n_removed = F.expr(
        "aggregate(removed.length, 0L, (total, length) -> total + length)"
    )
    return deduped.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% similarity of their four-word shingles."""
    marked = mark_near_duplicates(
        _read_documents(spark, folder), MinHash(shingle_words=4)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return marked.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Select documents per epoch to rebalance sources, with a token budget of the corpus size."""
    n_tokens = default_tokenizer(spark).count(text_or_empty()).alias("n_tokens")
    token_counts = read_table(spark, folder, "documents").select(
        "doc_id", "source", n_tokens
    )
    return mix_sources(token_counts, F.col("n_tokens"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical up to whitespace and flag the one to keep per group."""
    return mark_exact_duplicates(_read_documents(spark, folder), with_text=False)


def exact_dedup_sql() -> str:
    """Return the DuckDB SQL equivalent of `exact_dedup`."""
    return (
        resources.files(__package__)
        .joinpath("exact_dedup.sql")
        .read_text(encoding="utf-8")
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic after deobfuscating its words."""
    docs = _read_documents(spark, folder)
    model = ToxicityModel.train(docs, TOXICITY.training_labels(spark, folder))
    return TOXICITY.verdicts(model.score(docs))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC and read them back, resolving revisits to their response payloads."""
    pages = read_table(spark, folder, "pages")
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(warc.pages_to_chunks(pages, CAPTURE_TIME), archive_path)
    return warc.summarize_archived_pages(warc.read_archives(spark, archive_path))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = _read_documents(spark, folder)
    model = train_quality_model(docs, QUALITY.training_labels(spark, folder))
    scored = apply_quality_rules(docs, model)
    return scored.select(*scored.drop("text", "probability").columns, "probability")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line."""
    return remove_similar_lines(_read_documents(spark, folder), min_percent=80)


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report each piece's position."""
    return build_piece_report(
        pack_documents(_read_documents(spark, folder), default_tokenizer(spark), 2048)
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good quality."""
    docs = _read_documents(spark, folder)
    model = QualityClassifier.train(docs, QUALITY.training_labels(spark, folder))
    return QUALITY.verdicts(model.score(docs))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
