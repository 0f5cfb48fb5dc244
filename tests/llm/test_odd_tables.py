"""Test every operator and stage on empty tables and edge-case rows with column name conflicts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barwright.llm import queries
from barwright.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from barwright.llm.quality_rules import apply_quality_rules, train_quality_model
from barwright.llm.substring_dedup import remove_duplicate_substrings
from barwright.llm.toxicity import ToxicityModel
from barwright.runtime.session import run_concurrently
from tests.llm import corpus

CONFLICTING_COLUMNS = "kept Score rank row node key to sender epoch n_tokens n_lines length _0 _1 a.b".split()
QUERIES = (
    "substring_dedup near_dedup source_mixing exact_dedup toxicity warc_round_trip quality_rules"
    " line_dedup packing quality_classifier"
).split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    # The last row's text is deliberately not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 9100L, cast(unhex('61FF20E4B8') AS string)")
    docs = corpus.make_docs_df(spark, corpus.edge_case_rows()).union(invalid_utf8_df)
    extra_columns = {
        "source": F.when(F.col("doc_id") % 2 == 1, "odd"),
        "seen_at": F.lit("2025-01-01 12:00:00").cast("timestamp"),
        "tags": F.create_map(F.lit("k"), F.array(F.lit(1))),
    }
    return docs.withColumns(
        extra_columns | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


def assert_columns_unchanged(df, columns):
    assert corpus.to_multiset(df, *(f"`{name}`" for name in columns)).keys() == {
        ("mine",) * len(columns)
    }


def test_empty_tables_produce_empty_results(spark, sample_inputs, tmp_path):
    for name in ("documents", "labels", "pages"):
        empty_df = queries.read_table(spark, sample_inputs, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs = [corpus_pipeline.run, *(getattr(queries, name) for name in QUERIES)]
    results = run_concurrently(
        spark, *(lambda job=job: job(spark, str(tmp_path)).collect() for job in jobs)
    )
    assert results == [[]] * len(jobs)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_input_columns(spark, sample_inputs, odd_docs, name, stage):
    result_df = stage(spark, odd_docs, sample_inputs)
    assert result_df.dtypes == odd_docs.dtypes
    assert_columns_unchanged(result_df, CONFLICTING_COLUMNS)


def test_packing_ignores_extra_columns(spark, sample_inputs, odd_docs):
    pieces_df = corpus_pipeline.pack_sequences(spark, odd_docs, sample_inputs)
    assert corpus.to_multiset(
        pieces_df.filter("start = 0"), "doc_id"
    ) == corpus.to_multiset(odd_docs, "doc_id")


def test_output_columns_overwrite_only_input_columns_with_same_name(spark, odd_docs):
    labels = spark.sql(
        "SELECT id AS doc_id, int(id % 2) AS label FROM range(9001, 9011)"
    )
    results_by_column = {
        "kept": [
            remove_duplicate_substrings(odd_docs),
            mark_exact_duplicates(odd_docs),
            apply_quality_rules(odd_docs, train_quality_model(odd_docs, labels)),
        ],
        "Score": [ToxicityModel.train(odd_docs, labels).score(odd_docs)],
    }
    for output_column, result_dfs in results_by_column.items():
        for df in result_dfs:
            assert df.filter(F.isnotnull(output_column)).count() == odd_docs.count()
            assert df.select(output_column).dtypes[0][1] != "string"
            assert_columns_unchanged(
                df, [name for name in CONFLICTING_COLUMNS if name != output_column]
            )


def test_exact_dedup_keeps_one_of_two_identical_rows(spark, odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert corpus.to_multiset(
        deduped_df.filter("doc_id IN (9003, 9005)"), "doc_id"
    ) == Counter({(9003,): 2})
