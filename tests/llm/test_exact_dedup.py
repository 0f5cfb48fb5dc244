from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from barwright.llm import queries
from barwright.llm.exact_dedup import (
    MAX_FILTER_BYTES,
    mark_exact_duplicates,
    is_duplicate_candidate,
)
from tests.llm import corpus


def deduplicate_with_sql(docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        return Counter(conn.sql(queries.exact_dedup_sql()).fetchall())


def test_query_matches_reference_sql(spark, sample_inputs):
    expected = deduplicate_with_sql(
        queries.read_table(spark, sample_inputs, "documents")
    )
    assert (
        corpus.to_multiset(queries.exact_dedup(spark, sample_inputs), "*") == expected
    )


@pytest.mark.parametrize("max_filter_bytes", [8, MAX_FILTER_BYTES])
def test_edge_cases_and_hot_key_match_sql_for_any_filter_size(spark, max_filter_bytes):
    rows = corpus.edge_case_rows() + [
        (n, "hot" if n % 3 else f"text {n // 4}") for n in range(900)
    ]
    docs = corpus.make_docs_df(spark, rows, partitions=5)
    assert corpus.to_multiset(
        mark_exact_duplicates(docs, False, max_filter_bytes), "*"
    ) == deduplicate_with_sql(docs)


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(0, 20_000, 1, 4).union(spark.range(1000))
    candidates_df = ids_df.filter(
        is_duplicate_candidate(ids_df, F.xxhash64("id"), MAX_FILTER_BYTES)
    )
    assert candidates_df.filter("id < 1000").count() == 2000
    assert candidates_df.filter("id >= 1000").count() < 20
