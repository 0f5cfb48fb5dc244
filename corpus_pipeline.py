"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
All stages except the last preserve the input schema. For the handling of nulls, duplicate rows and
empty tables, see the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import queries
from barwright.llm.common.columns import stored, text_or_empty
from barwright.llm.line_dedup import drop_similar_lines
from barwright.llm.mixing import sample_mixture
from barwright.llm.near_dedup import MinHash, drop_near_duplicates
from barwright.llm.packing import pack_documents
from barwright.llm.quality_classifier import QualityClassifier


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop low-scoring documents."""
    model = QualityClassifier.train(
        docs, queries.QUALITY.training_labels(spark, sf_dir)
    )
    return model.keep(docs, queries.QUALITY.threshold)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that lose all their lines."""
    deduped_df = drop_similar_lines(docs, min_percent=80)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice has two rows."""
    return sample_mixture(docs, queries.default_tokenizer(spark).count(text_or_empty()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's token ids and position."""
    pieces_df = pack_documents(docs, queries.default_tokenizer(spark), capacity=2048)
    return queries.build_piece_report(pieces_df, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
