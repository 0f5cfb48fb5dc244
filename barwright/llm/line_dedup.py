"""Near-duplicate line removal using an exact set-similarity join with prefix filtering.

With each line's distinct words sorted by ascending frequency, two similar lines must share a word
in their prefixes. Only these prefixes are shuffled, keyed by word. Within a group, length, position
and bitmap filters prune nearly all pairs with no false negatives, and the remaining candidates are
verified against the full word sets.

One match is enough to remove a line, so candidates are generated in passes: first one per prefix
word, then more only for unresolved lines. This avoids enumerating all pairs in a large group of
similar lines. Frequent words are salted to limit skew, and only unresolved lines are replicated to
every salt bucket (`lane` in column and field names).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.llm.common import arrays
from barwright.llm.common.bundles import (
    FAN_OUT,
    SHARD_BYTES,
    Bundles,
    ShuffleRouter,
    get_shuffle_partitions,
)
from barwright.llm.common.columns import PassthroughColumns, id_to_rank, text_or_empty
from barwright.llm.common.counters import count_slots
from barwright.llm.common.texts import Texts, text_batch_slices

# `reach` is the size of the largest set that can still match if this is the first shared word.
_PREFIX_WORDS_SCHEMA = pa.schema(
    {
        "word": pa.uint32(),
        "rank": pa.int64(),
        "line": pa.int32(),
        "size": pa.int32(),
        "reach": pa.int32(),
        "low_bits": pa.uint64(),
        "high_bits": pa.uint64(),
        "has_other_lanes": pa.bool_(),
    }
)
# A null `earlier_line` (a null `text` downstream) flags a line that may have more candidates.
_CANDIDATES_SCHEMA = pa.schema(
    {"earlier_line": pa.int32(), "shard": pa.int64(), "line": pa.int32()}
)
_VERIFICATION_SCHEMA = pa.schema({"text": pa.binary(), "lines": pa.list_(pa.int32())})
_RESULT_SCHEMA = "n_lines long, n_removed_lines long"

_CANDIDATES_PER_PASS = (1, 16, None)
_WORD_BITS, _LEVEL_BITS, _SLOT_BITS = 40, 8, 22
_LEVELS_PER_DOUBLING = 4
# Target salt bucket size, as a fraction of the average word occurrences per shuffle group.
_SALT_BUCKET_FRACTION = 1 / 32
_PAIRS_PER_BATCH = 2**17
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def remove_similar_lines(
    docs: DataFrame,
    min_percent: int = 80,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove lines with a Jaccard similarity of at least `min_percent` to an earlier line.

    Lines are split on `\\n` and compared as sets of ASCII-lowercased words. They are ordered by
    document id, then by position in the document; rows with equal ids are taken in read order.
    Matching runs against the original input, so a removed line can still cause later lines to be
    removed. Blank lines are always kept.

    Returns every row with the remaining lines as `text` (nulls are preserved), `n_lines` (the
    original non-blank line count) and `n_removed_lines`. Neither `shard_bytes`, the amount of text
    a task holds at once, nor the `ShuffleRouter`'s `fan_out` affects the result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    spark = docs.sparkSession
    docs = docs.withColumn("text", F.col("text").cast("string"))
    passthrough = PassthroughColumns(docs, without=("n_lines", "n_removed_lines"))
    rows = passthrough.beside(rank=id_to_rank())
    text_col = passthrough.number_of("text")
    shards = Bundles.shards(rows, text_col, shard_bytes)
    n_groups = max(shards.rows.count(), get_shuffle_partitions(spark))
    shards = shards.routed(ShuffleRouter(n_groups, fan_out))

    # Any global word order gives the same matches, so hash collisions between counters are safe.
    counts = count_slots(docs.select(text_or_empty()), _word_slots, 2**_SLOT_BITS)
    levels = np.concatenate(
        [_quantize_log_counts(chunk) for chunk in np.split(counts, 64)]
    )
    salt_bucket_size = max(1.0, _SALT_BUCKET_FRACTION * counts.sum() / n_groups)
    join = _SimilarityJoin(
        text_col,
        min_percent,
        spark.sparkContext.broadcast(levels),
        salt_bucket_size,
        n_groups,
    )

    index = shards.each(join.index, _PREFIX_WORDS_SCHEMA)
    candidate_texts: list[Bundles] = []
    for limit in _CANDIDATES_PER_PASS:
        unresolved = [
            shards.grouped(join.reopen, _PREFIX_WORDS_SCHEMA, prev)
            for prev in candidate_texts[-1:]
        ]
        candidates = index.grouped(
            partial(join.propose, limit=limit), _CANDIDATES_SCHEMA, *unresolved
        )
        candidate_texts.append(
            shards.grouped(join.quote, _VERIFICATION_SCHEMA, candidates)
        )
    schema = StructType(
        [*rows.drop("rank").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    deduped = shards.to_rows(join.remove, schema, *candidate_texts)
    return passthrough.restored(deduped, "n_lines", "n_removed_lines")


def drop_similar_lines(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Apply `remove_similar_lines`, keeping the input columns and dropping rows that become blank."""
    passthrough = PassthroughColumns(docs)
    text_col = passthrough.number_of("text")
    rows = passthrough.beside(doc_id=F.col("doc_id")).withColumnRenamed(
        text_col, "text"
    )
    deduped = remove_similar_lines(rows, min_percent).filter(
        "n_lines = 0 OR n_removed_lines < n_lines"
    )
    return passthrough.restored(deduped.withColumnRenamed("text", text_col))


class _ShardLines:
    """The lines of a shard, identified by their position within it."""

    def __init__(self, docs: pa.Table, text: str) -> None:
        doc_lines = pc.split_pattern(
            docs[text].combine_chunks().cast(pa.binary()), b"\n"
        )
        self.texts = doc_lines.flatten()
        self.doc = pc.list_parent_indices(doc_lines).to_numpy()
        self.ranks = docs["rank"].to_numpy()[self.doc]

    def with_words(self) -> np.ndarray:
        """Return the ids of non-blank lines."""
        return pc.indices_nonzero(
            pc.match_substring_regex(self.texts, _NON_WHITESPACE_PATTERN)
        ).to_numpy()

    def originals(self) -> np.ndarray:
        """Return the ids of non-blank lines, excluding exact duplicates of earlier lines in the shard."""
        line_ids = self.with_words()
        ordered_ids = line_ids[np.argsort(self.ranks[line_ids], kind="stable")]
        content_ids = self.texts.dictionary_encode().indices.to_numpy()[ordered_ids]
        return np.sort(ordered_ids[np.unique(content_ids, return_index=True)[1]])

    def matched(self, candidate_texts: pa.Table, min_percent: int) -> np.ndarray:
        """Return the ids of lines whose exact similarity to a candidate text meets the threshold."""
        matched_ids = set()
        for batch in candidate_texts.drop_null().to_batches(1024):
            for text, line_ids in zip(
                batch["text"].to_pylist(), batch["lines"].to_pylist()
            ):
                if unmatched_ids := set(line_ids) - matched_ids:
                    earlier_words = set(text.lower().split())
                    matched_ids.update(
                        i
                        for i in unmatched_ids
                        if self._is_like(i, earlier_words, min_percent)
                    )
        return np.fromiter(matched_ids, np.int64)

    def _is_like(
        self, line_id: int, earlier_words: set[bytes], min_percent: int
    ) -> bool:
        words = set(self.texts[line_id].as_py().lower().split())
        n_shared = len(words & earlier_words)
        return 100 * n_shared >= min_percent * (
            len(words) + len(earlier_words) - n_shared
        )


@dataclass(frozen=True)
class _SimilarityJoin:
    """The stages of the similarity join. `levels` holds the quantized log count of each word slot."""

    text: str
    percent: int
    levels: Broadcast[np.ndarray]
    lane_size: float
    n_groups: int

    def index(self, docs: pa.Table) -> Iterator[pa.Table]:
        """Emit the prefix words of a shard's lines, routing each to one of its salt buckets."""
        lines = _ShardLines(docs, self.text)
        if len(distinct_ids := lines.originals()):
            words = self._prefix_words(lines, distinct_ids)
            rank, line, n_salts = arrays.columns_of(words, "rank", "line", "n_lanes")
            line_hashes = arrays.mix64(
                rank.view(np.uint64) * arrays.GOLDEN_GAMMA + line.astype(np.uint64)
            )
            yield self._addressed(
                words, line_hashes.view(np.int64) % n_salts, n_salts > 1
            )

    def reopen(self, docs: pa.Table, candidate_texts: pa.Table) -> Iterator[pa.Table]:
        """Replicate prefix words to all salt buckets for unmatched lines that may have more candidates."""
        pending_ids = pc.list_flatten(
            candidate_texts.filter(pc.field("text").is_null())["lines"]
        )
        if not len(pending_ids):
            return
        lines = _ShardLines(docs, self.text)
        unresolved_ids = np.setdiff1d(
            pending_ids.to_numpy(), lines.matched(candidate_texts, self.percent)
        )
        if len(unresolved_ids):
            words = self._prefix_words(lines, unresolved_ids)
            n_salts = words["n_lanes"].to_numpy()
            for chunk in arrays.batch_slices(n_salts, _PAIRS_PER_BATCH):
                salts = arrays.concat_ranges(0, n_salts[chunk])
                replicated = words[chunk].take(arrays.segment_ids(n_salts[chunk]))
                yield self._addressed(replicated, salts, np.zeros(len(salts), bool))

    def propose(
        self, index: pa.Table, unresolved: pa.Table | None = None, *, limit: int | None
    ) -> Iterator[pa.Table]:
        """Generate up to `limit` candidates per prefix word, for all lines or only `unresolved` ones."""
        if unresolved is None:
            yield from _PrefixIndex(index, 0, self.percent).candidates(limit)
        elif len(unresolved):
            postings = index.filter(
                pc.is_in(index["word"], unresolved["word"].combine_chunks())
            )
            combined = pa.concat_tables([postings, unresolved])
            yield from _PrefixIndex(combined, len(postings), self.percent).candidates(
                limit
            )

    def quote(self, docs: pa.Table, candidates: pa.Table) -> Iterator[pa.Table]:
        """Send each candidate line's text once to every shard that needs it for verification."""
        if len(candidates):
            requests = candidates.group_by(["shard", "earlier_line"], use_threads=False)
            requests = requests.aggregate([("line", "distinct")])
            texts = _ShardLines(docs, self.text).texts
            sizes = (
                pc.binary_length(texts)
                .take(requests["earlier_line"])
                .fill_null(0)
                .to_numpy()
            )
            for batch in map(
                requests.__getitem__, arrays.batch_slices(sizes, SHARD_BYTES)
            ):
                earlier_texts = texts.take(batch["earlier_line"])
                line_ids = batch["line_distinct"]
                yield pa.table(
                    {"to": batch["shard"], "text": earlier_texts, "lines": line_ids}
                )

    def remove(self, docs: pa.Table, *candidate_texts: pa.Table) -> Iterator[pa.Table]:
        """Yield the shard's documents with exact and near-duplicate lines removed."""
        lines = _ShardLines(docs, self.text)
        non_blank_ids = lines.with_words()
        is_removed = np.zeros(len(lines.texts), bool)
        is_removed[non_blank_ids] = True
        is_removed[lines.originals()] = False
        is_removed[lines.matched(pa.concat_tables(candidate_texts), self.percent)] = (
            True
        )

        n_lines, n_removed, n_remaining = (
            np.bincount(lines.doc[selection], minlength=len(docs))
            for selection in (non_blank_ids, is_removed, ~is_removed)
        )
        remaining = arrays.to_list_array(
            lines.texts.filter(~is_removed), arrays.lengths_to_offsets(n_remaining)
        )
        joined = pc.binary_join(remaining, b"\n").view(pa.string())
        texts = pc.if_else(docs[self.text].is_null(), docs[self.text], joined)
        results = {self.text: texts, "n_lines": n_lines, "n_removed_lines": n_removed}
        yield pa.table(dict(zip(docs.column_names, docs.columns)) | results)

    def _prefix_words(self, lines: _ShardLines, line_ids: np.ndarray) -> pa.Table:
        texts = lines.texts.take(line_ids)
        batches = (
            self._prefixes(texts[chunk], line_ids[chunk])
            for chunk in text_batch_slices(texts)
        )
        words = pa.concat_tables(batches).combine_chunks()
        return words.append_column("rank", [lines.ranks[words["line"].to_numpy()]])

    def _prefixes(self, texts: pa.Array, line_ids: np.ndarray) -> pa.Table:
        words, counts = _words(texts)
        levels = self.levels.value[words >> (_WORD_BITS - _SLOT_BITS)]
        # Pack the keys so that a single sort orders by line, then frequency, then word hash.
        keys = np.sort(
            (arrays.segment_ids(counts) << _LEVEL_BITS | levels) << _WORD_BITS | words
        )
        keys = keys[arrays.run_start_mask(keys)]
        sizes = np.bincount(keys >> (_LEVEL_BITS + _WORD_BITS))
        offsets = arrays.lengths_to_offsets(sizes)
        bits = np.left_shift(1, keys & 63)
        high_bits = arrays.segment_reduce(
            np.bitwise_xor, bits * (keys >> 6 & 1), offsets
        )
        low_bits = arrays.segment_reduce(np.bitwise_xor, bits, offsets) ^ high_bits

        prefix_lengths = sizes - _min_match_size(sizes, self.percent) + 1
        line = arrays.segment_ids(prefix_lengths)
        position = arrays.concat_ranges(0, prefix_lengths)
        prefix = keys[offsets[line] + position]
        size = sizes[line]
        occurrences = np.exp2(
            (prefix >> _WORD_BITS) % 2**_LEVEL_BITS / _LEVELS_PER_DOUBLING
        )
        n_salts = np.minimum(np.ceil(occurrences / self.lane_size), self.n_groups)
        return pa.table(
            {
                "hash": prefix % 2**_WORD_BITS,
                "line": line_ids[line],
                "size": size,
                "reach": (size - position) * (100 + self.percent) // self.percent
                - size,
                "low_bits": low_bits[line].view(np.uint64),
                "high_bits": high_bits[line].view(np.uint64),
                "n_lanes": n_salts.astype(np.int64),
            }
        )

    def _addressed(
        self, words: pa.Table, salts: np.ndarray, has_other_salts: np.ndarray
    ) -> pa.Table:
        hashes = words["hash"].to_numpy()
        return (
            words.append_column("to", [(hashes + salts) % self.n_groups])
            .append_column("word", [hashes >> (_WORD_BITS - 32)])
            .append_column("has_other_lanes", [has_other_salts])
        )


class _PrefixIndex:
    """An inverted index sorted by word and set size. Input rows from `probe_start` on are probes."""

    def __init__(self, words: pa.Table, probe_start: int, min_percent: int) -> None:
        word, size, rank = arrays.columns_of(words, "word", "size", "rank")
        keys = word.astype(np.int64) << 31 | size
        order = np.lexsort((rank, keys))
        self.words = words.take(order)
        self.keys = keys[order]
        self.percent = min_percent
        self.asking = np.flatnonzero(order >= probe_start)
        self.size = size[order].astype(np.int64)
        get_columns = partial(arrays.columns_of, self.words)
        self.reach, self.low_bits, self.high_bits = get_columns(
            "reach", "low_bits", "high_bits"
        )
        self.rank, self.shard, self.line = get_columns("rank", "sender", "line")

    def candidates(self, limit: int | None) -> Iterator[pa.Table]:
        """Scan lines within each probe's length bounds, nearest first, until `limit` pass the filters."""
        probes, size = self.asking, self.size[self.asking]
        word_key = self.keys[probes] - size
        start = self.keys.searchsorted(word_key + _min_match_size(size, self.percent))
        n_in_range = (
            self.keys.searchsorted(word_key + self.reach[probes], "right") - start
        )
        nearest = np.minimum(probes - start, n_in_range) - 1
        quota = np.full(len(probes), limit or len(self.keys))
        has_more = self.words["has_other_lanes"].to_numpy()[probes]

        buffer = []
        active = np.flatnonzero(n_in_range > 0)
        n_scanned = 0
        while len(active):
            stride = min(max(32, n_scanned), _PAIRS_PER_BATCH)
            n_to_scan = np.minimum(n_in_range[active] - n_scanned, stride)
            for chunk in arrays.batch_slices(n_to_scan, _PAIRS_PER_BATCH):
                probe_idx = np.repeat(active[chunk], n_to_scan[chunk])
                offset = nearest[probe_idx] - arrays.concat_ranges(
                    n_scanned, n_to_scan[chunk]
                )
                candidates = start[probe_idx] + np.where(
                    offset < 0, offset + n_in_range[probe_idx], offset
                )
                passed = self._passing(probes[probe_idx], candidates)
                probe_idx = probe_idx[passed]
                candidates = candidates[passed]
                within_limit = (
                    np.arange(len(probe_idx)) - probe_idx.searchsorted(probe_idx)
                    < quota[probe_idx]
                )
                buffer.append(
                    self._pairs(
                        probes[probe_idx[within_limit]], candidates[within_limit]
                    )
                )
                np.subtract.at(quota, probe_idx, 1)
                if sum(map(len, buffer)) > _PAIRS_PER_BATCH:
                    yield pa.concat_tables(buffer)
                    buffer = []
            n_scanned += stride
            active = active[n_in_range[active] > n_scanned]
            has_more[active[quota[active] == 0]] = True
            active = active[quota[active] > 0]
        yield pa.concat_tables(
            [*buffer, self._pairs(probes[has_more | (quota < 0)], None)]
        )

    def _passing(self, probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose candidate is earlier and may match, best first per probe."""
        # The bitmaps' Hamming distance is a lower bound on the size of the symmetric difference.
        distance = np.bitwise_count(
            self.low_bits[probes] ^ self.low_bits[candidates]
        ).astype(np.int64)
        distance += np.bitwise_count(
            self.high_bits[probes] ^ self.high_bits[candidates]
        )
        bound = (self.size[probes] + self.size[candidates]) * (100 - self.percent)
        excess = distance * (100 + self.percent) - bound
        pairs = np.flatnonzero(excess <= 0)
        probes = probes[pairs]
        candidates = candidates[pairs]
        is_earlier = self.line[candidates] < self.line[probes]
        for key in (self.shard, self.rank):
            is_earlier = np.where(
                key[candidates] == key[probes],
                is_earlier,
                key[candidates] < key[probes],
            )
        is_valid = is_earlier & (self.reach[candidates] >= self.size[probes])
        return pairs[is_valid][np.lexsort((excess[pairs[is_valid]], probes[is_valid]))]

    def _pairs(self, probes: np.ndarray, candidates: np.ndarray | None) -> pa.Table:
        probe_cols = {"shard": self.shard[probes], "line": self.line[probes]}
        if candidates is None:
            nulls = pa.nulls(len(probes), pa.int32())
            return pa.table(
                {"to": self.shard[probes], "earlier_line": nulls, **probe_cols}
            )
        return pa.table(
            {
                "to": self.shard[candidates],
                "earlier_line": self.line[candidates],
                **probe_cols,
            }
        )


def _quantize_log_counts(counts: np.ndarray) -> np.ndarray:
    return np.rint(np.log2(np.maximum(counts, 1)) * _LEVELS_PER_DOUBLING).astype(
        np.uint8
    )


def _min_match_size(sizes: np.ndarray, min_percent: int) -> np.ndarray:
    return -(-sizes * min_percent // 100)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and the word count of each text."""
    words = Texts.of(texts).lower().words()
    return (words.hashes() >> np.uint64(64 - _WORD_BITS)).view(np.int64), words.counts


def _word_slots(texts: pa.Array) -> np.ndarray:
    return _words(texts)[0] >> (_WORD_BITS - _SLOT_BITS)
