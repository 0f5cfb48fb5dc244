"""Near-duplicate detection using MinHash LSH, exact verification and connected components.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Nodes whose MinHash values match across a whole band share an LSH bucket. Buckets with the same
   minimum node form a *cluster*, so near-duplicates are compared a few times, not once per band.
3. A task compares the members of a cluster, first by signature and then by full shingle set, and
   returns only a spanning forest. Clusters too large for one task are split into salt buckets
   (`lane` in column and field names).
4. Across salt buckets, only members outside the cluster's largest component probe for matches, and
   only if enough of their shingles occur in other members. This avoids all-pairs comparison for
   large groups of near-duplicates or of pages with common boilerplate, without losing connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import arrays
from barwright.llm.common.bundles import Bundles, ShuffleRouter, get_shuffle_partitions
from barwright.llm.common.columns import (
    MAX_RANK,
    PassthroughColumns,
    id_to_rank,
    stored,
    text_or_empty,
)
from barwright.llm.common.groups import aggregate_by_key
from barwright.llm.common.texts import (
    Texts,
    hash_phrases,
    make_text_udf,
    text_batch_slices,
)
from barwright.llm.components import connected_components
from barwright.operators.joins import materialize_lookup
from barwright.runtime.scratch import checkpointed
from barwright.runtime.shipping import ship_package

_RESULT_COLUMNS = ("n_shingles", "component_id", "kept")
_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, buckets array<long>"
_NODE_TYPE = "struct<rank: long, row: long>"
# Upper bound on the probability that the signature check rejects a pair at the threshold.
_FALSE_NEGATIVE_RATE = 1e-8
# A member with more shingles than this counts as multiple documents when sizing salt buckets.
_SHINGLES_PER_PLACE = 1024
_SHINGLES_PER_BATCH = 2**20


@dataclass(frozen=True)
class MinHash:
    """The similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, LSH misses about one in eight million pairs at the threshold.
    `lane_size` is the number of typical-size documents that one task compares pairwise.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 40
    band_size: int = 5
    lane_size: int = 256

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.n_bands, self.band_size, self.lane_size)
        if min(sizes) < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("sizes must be positive, and min_percent from 1 to 100")

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching MinHash values for a pair to go on to exact verification."""
        n = self.n_bands * self.band_size
        p = self.min_percent
        pmf = (
            math.comb(n, k) * p**k * (100 - p) ** (n - k) / 100**n for k in range(n + 1)
        )
        return next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf > _FALSE_NEGATIVE_RATE
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened 64-bit hashes of each text's distinct shingles, and per-text offsets."""
        words = Texts.of(texts).lower().words()
        width = np.minimum(words.counts, self.shingle_words)
        counts = np.where(words.counts > 0, words.counts - width + 1, 0)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        shingles = hash_phrases(words.hashes(), starts, np.repeat(width, counts))
        offsets = arrays.lengths_to_offsets(counts)
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        is_first = arrays.run_start_mask(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], arrays.lengths_to_offsets(is_first)[offsets]

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, set digest, signature (a byte per hash) and LSH buckets."""
        shingles, offsets = self.shingle_sets(texts)
        n_hashes = self.n_bands * self.band_size
        # Multiplying by an odd number modulo 2**64 is a universal hash family in the high bits.
        multipliers = arrays.mix64(
            np.arange(1, n_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        min_hashes = np.empty((len(texts), n_hashes), np.uint64)
        for i, multiplier in enumerate(multipliers):
            min_hashes[:, i] = arrays.segment_reduce(
                np.minimum, shingles * multiplier, offsets
            )
        min_hashes = arrays.mix64(min_hashes)
        buckets = min_hashes.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        checksums = [
            arrays.segment_reduce(np.add, h, offsets)
            for h in (shingles, arrays.mix64(shingles))
        ]
        fields = {
            "n_shingles": np.diff(offsets),
            "digest": arrays.rows_to_binary_array(np.column_stack(checksums)),
            "signature": arrays.rows_to_binary_array(min_hashes.astype(np.uint8)),
            "buckets": arrays.to_list_array(
                buckets, np.arange(len(texts) + 1) * self.n_bands
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def links(self, members: pa.Table) -> pa.Table:
        """Compare probes (`asks`) with candidates (`answers`) and return edges that merge components."""
        is_probe, is_candidate = arrays.columns_of(members, "asks", "answers")
        components = members["component"].combine_chunks()
        _, first_indices, labels = np.unique(
            components.field("row").to_numpy(), return_index=True, return_inverse=True
        )
        signatures = np.frombuffer(b"".join(members["signature"].to_pylist()), np.uint8)
        signatures = signatures.reshape(len(members), -1)
        shingle_sets = _ShingleSets(*self.shingle_sets(members["text"]))
        is_candidate = is_candidate.copy()

        for probe in np.flatnonzero(is_probe):
            is_candidate[probe] = False
            candidates = np.flatnonzero(is_candidate & (labels != labels[probe]))
            agreement = np.count_nonzero(
                signatures[candidates] == signatures[probe], axis=1
            )
            candidates = candidates[agreement >= self.min_agreement]
            if len(candidates):
                matches = candidates[
                    shingle_sets.are_similar(probe, candidates, self.min_percent)
                ]
                labels[np.isin(labels, labels[matches])] = labels[probe]
        roots = first_indices[labels[first_indices]]
        is_merged = roots != first_indices
        endpoints = [
            components.take(indices[is_merged]) for indices in (first_indices, roots)
        ]
        return pa.table(endpoints, ["node", "root"])


def mark_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group documents into connected components of pairs that meet the Jaccard threshold.

    Shingles are ASCII-lowercased word n-grams. A text with fewer than `shingle_words` words forms
    a single shingle, and a text with no words never matches.

    Returns every row with `n_shingles`, `component_id` (the smallest id in its component, or null
    if all ids are null) and `kept`. Exactly one row per component is kept, even if several share
    that id.
    """
    ship_package(docs.sparkSession)
    docs = docs.withColumn("text", F.col("text").cast("string"))
    passthrough = PassthroughColumns(docs, without=_RESULT_COLUMNS)
    node = F.struct(
        id_to_rank().alias("rank"), F.monotonically_increasing_id().alias("row")
    )
    sketch = make_text_udf(minhash.sketches, _SKETCH_SCHEMA, 2**18)(text_or_empty())
    rows = stored(
        passthrough.beside(node=node, sketch=sketch)
        .select("*", "sketch.*")
        .drop("sketch")
    )

    distinct_sets = checkpointed(
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), F.count("*").alias("n_rows"))
    )
    pivots = checkpointed(
        _find_candidate_clusters(rows.join(distinct_sets, "node", "left_semi"))
    )
    # Only clustered documents are read again, and they are shuffled only if there are many.
    clustered_ids = materialize_lookup(pivots.select("row"))
    text = F.col(passthrough.number_of("text")).alias("text")
    members = rows.select("node", "node.row", "n_shingles", "signature", text)
    members = stored(
        members.join(clustered_ids, "row", "left_semi").join(pivots, "row")
    )

    components = distinct_sets.join(_find_components(members, minhash), "node", "left")
    components = components.filter("n_rows > 1 OR root IS NOT NULL")
    roots = materialize_lookup(
        components.select("digest", F.coalesce("root", "node").alias("root"))
    )
    root = F.coalesce("root", "node")
    return passthrough.restored(
        rows.join(roots, "digest", "left"),
        "n_shingles",
        F.nullif(root["rank"], F.lit(MAX_RANK)).alias("component_id"),
        (root["row"] == F.col("node.row")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `mark_near_duplicates` marks as kept, with only the input columns."""
    passthrough = PassthroughColumns(docs)
    text_col = passthrough.number_of("text")
    rows = passthrough.beside(doc_id=F.col("doc_id")).withColumnRenamed(
        text_col, "text"
    )
    deduped = mark_near_duplicates(rows, minhash).filter("kept")
    return passthrough.restored(deduped.withColumnRenamed("text", text_col))


def _find_candidate_clusters(nodes: DataFrame) -> DataFrame:
    """Map each `row` in a shared LSH bucket to its `pivots`, the minimum row of each such bucket."""
    buckets = nodes.select("node.row", F.explode("buckets").alias("bucket"))
    bucket_stats = aggregate_by_key(
        buckets, "bucket", F.min("row").alias("pivot"), F.count("*").alias("size")
    )
    collisions = buckets.join(bucket_stats.filter("size > 1"), "bucket")
    return collisions.groupBy("row").agg(F.collect_set("pivot").alias("pivots"))


def _find_components(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the component `root` of each `node` that is connected to a smaller node."""
    weight = F.greatest(F.col("n_shingles") / _SHINGLES_PER_PLACE, F.lit(1.0))
    memberships = members.withColumns(
        {
            "pivot": F.explode("pivots"),
            "load": F.least(weight / minhash.lane_size, F.lit(0.5)),
        }
    ).drop("pivots")
    cluster_sizes = memberships.groupBy("pivot").agg(
        F.ceil(F.sum("load")).alias("n_lanes")
    )
    skewed_clusters = materialize_lookup(cluster_sizes.filter("n_lanes > 1"))

    # Give each member two salts so that near-duplicates get connected across salt buckets.
    n_salts = F.coalesce(2 * F.col("n_lanes"), F.lit(1))
    salts = F.array_distinct(F.array(_hash_salt(n_salts, 0), _hash_salt(n_salts, 1)))
    salted = memberships.join(skewed_clusters, "pivot", "left").withColumn(
        "component", F.col("node")
    )
    salted = _assign_comparison_group(
        salted, F.lit(0), F.explode(salts), asks=True, answers=True
    )
    roots = connected_components(_linked(salted, minhash))
    if not skewed_clusters.count():
        return roots

    unresolved = memberships.join(skewed_clusters, "pivot", "left_semi").join(
        roots, "node", "left"
    )
    unresolved = unresolved.withColumn("component", F.coalesce("root", "node")).drop(
        "root"
    )
    candidates = _prune_candidates(members, unresolved, minhash)
    cross_salt_blocks = _assign_cross_salt_blocks(
        unresolved.join(candidates, ["pivot", "row"], "left_semi")
    )
    return connected_components(roots.union(_linked(cross_salt_blocks, minhash)))


def _prune_candidates(
    members: DataFrame, memberships: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the `pivot` and `row` of cluster members that share enough shingles to possibly match.

    Shingles unique to one of these members count toward a pair's union but never its intersection,
    which gives an upper bound on the Jaccard similarity.
    """
    spark = members.sparkSession
    sizes = checkpointed(memberships.select("pivot", "row", "n_shingles"))
    n_shingles = sizes.agg(F.sum("n_shingles")).first()[0]
    n_groups = max(n_shingles // _SHINGLES_PER_BATCH, get_shuffle_partitions(spark))

    def emit_shingle_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for chunk in text_batch_slices(batch["text"], 4 * _SHINGLES_PER_BATCH):
                shingles, offsets = minhash.shingle_sets(batch["text"][chunk])
                rows = np.repeat(batch["row"][chunk].to_numpy(), np.diff(offsets))
                shingles, rows = _find_unique_shingle_owners(shingles, rows)
                yield pa.table(
                    {"to": shingles % n_groups, "shingle": shingles, "row": rows}
                )

    def emit_unique_owners(owners: pa.Table) -> Iterator[pa.Table]:
        rows = _find_unique_shingle_owners(
            *arrays.columns_of(owners, "shingle", "row")
        )[1]
        groups = arrays.mix64(rows.view(np.uint64)) % n_groups
        yield pa.table({"to": groups, "row": rows}).filter(rows >= 0)

    def count_unique_shingles(owners: pa.Table) -> Iterator[pa.Table]:
        yield pa.table(np.unique_counts(owners["row"].to_numpy()), ["row", "n_private"])

    texts = members.join(sizes, "row", "left_semi").select("row", "text")
    owners_schema = pa.schema({"shingle": pa.uint64(), "row": pa.int64()})
    unique_counts = (
        Bundles.from_rows(
            texts, emit_shingle_owners, owners_schema, ShuffleRouter(n_groups)
        )
        .grouped(emit_unique_owners, pa.schema({"row": pa.int64()}))
        .to_rows(count_unique_shingles, "row long, n_private long")
    )
    sizes = checkpointed(
        sizes.join(unique_counts, "row", "left").fillna({"n_private": 0})
    )
    min_aggs = (
        F.min(name).alias(f"min_{name}") for name in ("n_shingles", "n_private")
    )
    n_shared = F.col("n_shingles") - F.col("n_private")
    min_extra_shingles = F.greatest("min_n_private", F.col("min_n_shingles") - n_shared)
    can_match = 100 * n_shared >= minhash.min_percent * (
        F.col("n_shingles") + min_extra_shingles
    )
    with_bounds = sizes.join(aggregate_by_key(sizes, "pivot", *min_aggs), "pivot")
    return with_bounds.filter(can_match).select("pivot", "row")


def _assign_cross_salt_blocks(memberships: DataFrame) -> DataFrame:
    """Pair blocks of members outside a cluster's largest component with each of its salt buckets."""
    memberships = stored(memberships)
    component_loads = memberships.groupBy("pivot", "component").agg(
        F.sum("load").alias("load")
    )
    cluster_stats = component_loads.groupBy("pivot").agg(
        F.max_by("component", "load").alias("main"),
        F.ceil(F.sum("load")).alias("n_lanes"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_blocks"),
    )
    with_stats = memberships.join(
        materialize_lookup(cluster_stats.filter("n_blocks > 0")), "pivot"
    )
    all_ids = {
        n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        for n in ("n_lanes", "n_blocks")
    }
    outside_main = with_stats.filter("component != main")
    probes = _assign_comparison_group(
        outside_main,
        _hash_salt("n_blocks"),
        all_ids["n_lanes"],
        asks=True,
        answers=False,
    )
    candidates = _assign_comparison_group(
        with_stats, all_ids["n_blocks"], _hash_salt("n_lanes"), asks=False, answers=True
    )
    return probes.union(candidates)


def _hash_salt(n_salts: Column | str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("pivot", "row", F.lit(seed)), n_salts)


def _assign_comparison_group(
    memberships: DataFrame, block: Column, salt: Column, asks: bool, answers: bool
) -> DataFrame:
    group_keys = ("pivot", block.alias("block"), salt.alias("lane"))
    role_flags = (F.lit(asks).alias("asks"), F.lit(answers).alias("answers"))
    return memberships.select(
        *group_keys, *role_flags, "component", "signature", "text"
    )


def _linked(seated: DataFrame, minhash: MinHash) -> DataFrame:
    def find_edges(members: pa.Table) -> pa.Table:
        return minhash.links(members)

    groups = seated.groupBy("pivot", "block", "lane")
    return groups.applyInArrow(find_edges, f"node {_NODE_TYPE}, root {_NODE_TYPE}")


def _find_unique_shingle_owners(
    shingles: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and the row containing each, or -1 if it occurs in multiple rows."""
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, rows[first_indices], -1)


class _ShingleSets:
    """The full shingle sets of one comparison group, used for exact Jaccard verification."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        self._ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        self._marks = np.zeros(len(shingles), bool)

    def are_similar(
        self, probe: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return a mask of `candidates` with a Jaccard similarity of at least `min_percent` to `probe`."""
        probe_shingles = self._ids[self._offsets[probe] : self._offsets[probe + 1]]
        sizes = self._sizes[candidates]
        self._marks[probe_shingles] = True
        hits = self._marks[
            self._ids[arrays.concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._marks[probe_shingles] = False
        n_shared = arrays.segment_reduce(
            np.add, hits, arrays.lengths_to_offsets(sizes), np.int64
        )
        return 100 * n_shared >= min_percent * (len(probe_shingles) + sizes - n_shared)
