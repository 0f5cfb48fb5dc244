import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from barwright.llm import queries
from tests.llm import corpus


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    # Add duplicates without line breaks, which line dedup misses, and skew the data to one source.
    quality_docs = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where(
        "n_chars > 4000"
    )
    overrides = {
        "doc_id": F.col("doc_id") + 10**6,
        "text": F.translate("text", "\n", " "),
    }
    skewed_source = F.when(F.col("doc_id") % 3 == 0, "web").otherwise(F.col("source"))
    docs = docs.union(quality_docs.withColumns(overrides)).withColumn(
        "source", skewed_source
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    outputs = []
    original_stored = corpus_pipeline.stored

    def stored_spy(df):
        outputs.append(original_stored(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", stored_spy)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert [df.dtypes for df in outputs[:-1]] == [docs.dtypes] * 4
    quality_docs, line_deduped, near_deduped, mixed = (
        df.select("doc_id", "text").collect() for df in outputs[:-1]
    )

    labels_pdf = labels.toPandas().assign(
        kept=lambda pdf: pdf.doc_id.isin(dict(quality_docs))
    )
    assert (labels_pdf.kept == labels_pdf.quality).mean() > 0.99
    assert dict(line_deduped) == {
        doc_id: text
        for doc_id, text in corpus.without_similar_lines(quality_docs)
        if text
    }
    assert outputs[1].where("n_chars != length(text)").isEmpty()
    component_ids = {
        component_id
        for _, _, component_id in corpus.near_duplicate_clusters(line_deduped, 5)
    }
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(
        component_ids
    ) and len(component_ids) < len(line_deduped)
    sample_counts = Counter(doc_id for doc_id, _ in mixed)
    assert sample_counts.keys() < component_ids and max(sample_counts.values()) == 2
    assert (
        Counter(piece.doc_id for piece in pieces_df.where("start = 0").collect())
        == sample_counts
    )
