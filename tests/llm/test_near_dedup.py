import random
from collections import Counter

from barwright.llm import near_dedup, queries
from barwright.llm.components import connected_components
from barwright.llm.near_dedup import MinHash, mark_near_duplicates
from tests.llm import corpus

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def test_connected_components_of_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(1000), 150)
    chain = nodes[:70]
    star = nodes[70:140]
    cycle = nodes[140:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    )
    expected = corpus.smallest_reachable(nodes, edges).items()
    assert sorted(map(tuple, components_df.collect())) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_large_cluster_near_threshold_and_edge_cases_match_brute_force(spark):
    rng = random.Random(4)
    base_text = mutated_text = corpus.random_text(rng, 100)
    texts = [
        corpus.replace_random_words(rng, base_text, rng.randint(0, 5))
        for _ in range(200)
    ]
    texts += [corpus.replace_random_words(rng, text, 1) for text in texts[:60]]
    texts += [
        mutated_text := corpus.replace_random_words(rng, mutated_text, 2)
        for _ in range(12)
    ]
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *corpus.edge_case_rows()]
    marked_df = mark_near_duplicates(
        corpus.make_docs_df(spark, rows), MinHash(shingle_words=4, lane_size=16)
    )
    expected = corpus.near_duplicate_clusters(rows, 4)
    assert corpus.to_multiset(marked_df, *RESULT_COLUMNS) == Counter(expected)
    assert marked_df.filter("kept AND doc_id = 9003").count() == 2
    assert marked_df.filter(
        "doc_id < 9000 AND kept != (doc_id = component_id)"
    ).isEmpty()


def test_pages_sharing_only_boilerplate_are_not_compared_across_sub_buckets(
    spark, monkeypatch
):
    rng = random.Random(5)
    boilerplate = corpus.random_text(rng, 160)
    texts = [f"{boilerplate} {corpus.random_text(rng, 30)}" for _ in range(300)]
    rows = list(enumerate(texts + [f"{text} more" for text in texts[:3]]))
    candidate_counts = []
    original_linked = near_dedup._linked

    def linked_spy(candidates_df, minhash):
        candidate_counts.append(candidates_df.select("text").distinct().count())
        return original_linked(candidates_df, minhash)

    monkeypatch.setattr(near_dedup, "_linked", linked_spy)
    marked_df = mark_near_duplicates(
        corpus.make_docs_df(spark, rows), MinHash(lane_size=8)
    )
    assert corpus.to_multiset(marked_df, *RESULT_COLUMNS) == Counter(
        corpus.near_duplicate_clusters(rows, 5)
    )
    assert candidate_counts == [303, 6]


def test_query_matches_brute_force(spark, sample_inputs):
    rows = (
        queries.read_table(spark, sample_inputs, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (*row, row[0] == row[2]) for row in corpus.near_duplicate_clusters(rows, 4)
    )
    assert (
        corpus.to_multiset(
            queries.near_dedup(spark, sample_inputs), *RESULT_COLUMNS, "kept"
        )
        == expected
    )
