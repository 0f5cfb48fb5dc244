"""Deduplicate long substrings using suffix arrays built by bucket-pointer refinement.

A *window* is a substring of the minimum length, and its *anchor* is its minimizer: the q-gram with
the lowest hash. Equal windows have equal anchors, so anchors split the corpus's suffix array into
partitions that can be sorted independently. Adjacent windows usually share an anchor and are
shuffled together as one *excerpt*, which avoids emitting a record per byte.

1. Shards emit their anchors to find those that occur more than once. Unique anchors are skipped.
2. Shards deduplicate the excerpts of those anchors and shuffle them to the anchor's group. A hot
   anchor (one with many distinct excerpts) is split, and its windows are routed by their own hash.
3. Each group sorts the suffixes of its excerpts and reports the windows found in earlier documents.
4. Shards remove those windows. Matches include byte offsets, so anchors need not be recomputed.

Hashes are only used for partitioning. Matching compares the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barwright.llm.common import arrays
from barwright.llm.common.bundles import (
    FAN_OUT,
    SHARD_BYTES,
    Bundles,
    ShuffleRouter,
    get_shuffle_partitions,
)
from barwright.llm.common.columns import (
    MAX_RANK,
    PassthroughColumns,
    id_to_rank,
    text_or_empty,
)
from barwright.llm.common.texts import Spans, Texts, byte_lengths

_ANCHORS_SCHEMA = pa.schema(
    {"key": pa.uint32(), "repeated": pa.bool_(), "n_variants": pa.int32()}
)
_ANCHOR_STATUS_SCHEMA = pa.schema({"shared": pa.bool_(), "crowded": pa.bool_()})
# Bit n of `seen` is set if the window at `start + n` also occurs in an earlier document.
# A nonzero `shift` means the record reuses the bitmask of the copy at `start + shift`.
_MATCHES_SCHEMA = pa.schema(
    {"start": pa.int32(), "seen": pa.uint32(), "shift": pa.int32()}
)
# Duplicates of an excerpt within a shard carry their match result instead of the excerpt bytes.
_EXCERPTS_SCHEMA = pa.schema(
    [
        *_MATCHES_SCHEMA,
        ("key", pa.uint32()),
        ("rank", pa.int64()),
        ("excerpt", pa.binary()),
    ]
)
_RESULT_SCHEMA = "kept binary, removed array<struct<start: long, length: long>>"

_MAX_WINDOWS = 32
_ALL_SEEN_MASK = np.uint32(2**_MAX_WINDOWS - 1)
_KEY_BITS = 30
# An anchor is hot (`crowded`) if its variant count exceeds this fraction of its group's anchors.
_HOT_KEY_FRACTION = 1 / 32
_BUCKET_BYTES = 7
_BYTES_PER_BATCH = 2**15
# Largest batch for which three pointers and an index fit in one 64-bit sort key.
_SUFFIXES_PER_BATCH = 2**16 - 1
_EXCERPTS_PER_BATCH = 2**18


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove all bytes covered by a `min_length`-byte substring that occurs in an earlier document.

    Earlier means a smaller `doc_id`, so duplicates within a document or across rows with the same
    id are retained. Substrings are matched against the original input and never span documents.
    Texts shorter than `min_length` are unchanged.

    Returns every row with `text` replaced by `kept` (the remaining UTF-8 bytes) and `removed` (the
    maximal removed spans). Removal may split a multi-byte character; use `make_valid_utf8` to
    repair it. Each task needs about 15x `shard_bytes` of memory and writes to at most roughly
    `fan_out` other tasks.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    passthrough = PassthroughColumns(docs, without=("text", "kept", "removed"))
    rows = passthrough.beside(rank=id_to_rank(), text=text_or_empty())
    shards = Bundles.shards(rows, "text", shard_bytes)
    n_groups = max(2 * shards.rows.count(), get_shuffle_partitions(docs.sparkSession))
    shards = shards.routed(ShuffleRouter(n_groups, fan_out))
    make_shard = partial(_Shard, length=min_length, n_groups=n_groups)

    anchors = shards.each(lambda docs: make_shard(docs).anchors(), _ANCHORS_SCHEMA)
    anchor_status = anchors.grouped(_classify_anchors, _ANCHOR_STATUS_SCHEMA)
    excerpts = shards.grouped(
        lambda docs, status: make_shard(docs).excerpts(status),
        _EXCERPTS_SCHEMA,
        anchor_status,
    )
    matches = excerpts.grouped(
        partial(_match_excerpts, length=min_length), _MATCHES_SCHEMA
    )
    schema = StructType(
        [*rows.drop("rank", "text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    deduped = shards.to_rows(
        partial(_remove_matched_spans, length=min_length), schema, matches
    )
    return passthrough.restored(deduped, "kept", "removed")


def compute_bucket_pointers(
    texts: Texts, depth: int, skip_short: bool = False
) -> np.ndarray:
    """Sort all suffixes by their first `depth` bytes and return each suffix's bucket start index.

    Suffixes are initially bucketed by their leading q-gram. Each pass sorts the suffixes in
    unresolved buckets by the pointers at later offsets. The previous pass already refined those
    pointers, so the sorted depth at least doubles. Suffixes do not cross text boundaries.

    With `skip_short`, only suffixes of at least `depth` bytes are fully sorted. Their pointers
    preserve the sort order but may differ slightly from the true bucket starts.
    """
    positions = np.arange(len(texts.data))
    ends = np.repeat(texts.offsets[1:] - 1, np.diff(texts.offsets))
    suffix_lengths = ends - positions
    sorted_depth = min(_BUCKET_BYTES, depth)
    n_bytes = np.minimum(suffix_lengths, sorted_depth)
    keys = texts.packed(
        slice(0, len(suffix_lengths)), n_bytes
    ).byteswap() | n_bytes.view(np.uint64)
    n_bits = max(len(positions).bit_length(), 1)
    pointers_per_key = max(64 // n_bits - 1, 2)

    pointers = np.empty_like(positions)
    sorted_positions = positions
    suffixes = positions
    while True:
        keys, order = arrays.sort_with_indices(keys)
        suffixes = suffixes[order]
        is_bucket_start = arrays.run_start_mask(keys)
        pointers[suffixes] = np.maximum.accumulate(sorted_positions * is_bucket_start)
        if sorted_depth == depth:
            return pointers
        next_depth = min(pointers_per_key * sorted_depth, depth)
        is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        active = np.flatnonzero(
            is_tied & (suffix_lengths[suffixes] >= (next_depth if skip_short else 0))
        )
        sorted_positions = sorted_positions[active]
        suffixes = suffixes[active]
        keys = pointers[suffixes]
        suffix_ends = ends[suffixes]
        for offset in range(sorted_depth, next_depth, sorted_depth):
            keys <<= n_bits
            keys |= pointers[
                np.minimum(
                    suffixes + min(offset, next_depth - sorted_depth), suffix_ends
                )
            ]
        sorted_depth = next_depth


class _Shard:
    """A shard of documents, indexed as runs of consecutive windows that share an anchor."""

    def __init__(self, docs: pa.Table, length: int, n_groups: int) -> None:
        self.docs = docs
        self.length = length
        self.n_groups = n_groups
        self.texts = Texts.of(docs["text"])
        self.max_windows = min(_MAX_WINDOWS, (length + 1) // 2)
        run_batches = map(
            self._runs_from, range(0, len(self.texts.data), _BYTES_PER_BATCH)
        )
        self.starts, self.n_windows, self.keys = map(np.concatenate, zip(*run_batches))

    def anchors(self) -> Iterator[pa.Table]:
        """Yield the sorted distinct anchors, each with an approximate distinct excerpt count."""
        keys, order = arrays.sort_with_indices(self.keys)
        is_new_key = arrays.run_start_mask(keys)
        keys = keys[is_new_key]
        anchor_idx = np.cumsum(is_new_key) - 1
        is_repeated = np.bincount(anchor_idx) > 1
        repeated_idx = np.flatnonzero(is_repeated[anchor_idx])
        starts = self.starts[order[repeated_idx]]
        n_windows = self.n_windows[order[repeated_idx]]
        tail_starts = np.maximum(starts + n_windows + self.length - 9, starts)
        fingerprints = arrays.mix64(self.texts.packed(starts, 8)) + self.texts.packed(
            tail_starts, 8
        )
        variant_hashes = arrays.mix64(fingerprints) + anchor_idx[repeated_idx].view(
            np.uint64
        )
        variant_hashes, order = arrays.sort_with_indices(variant_hashes)
        distinct_idx = repeated_idx[order[arrays.run_start_mask(variant_hashes)]]
        n_variants = np.maximum(
            np.bincount(anchor_idx[distinct_idx], minlength=len(keys)), 1
        )
        yield pa.table(
            {**_addressed(keys), "repeated": is_repeated, "n_variants": n_variants}
        )

    def excerpts(self, anchor_status: pa.Table) -> Iterator[pa.Table]:
        """Yield the distinct excerpts of shared anchors, plus match records for their duplicates."""
        for starts, keys, deduped in self._shared_runs(anchor_status):
            metadata = {"start": starts[deduped.first], "rank": deduped.first_rank}
            yield _build_excerpt_records(
                **_addressed(keys[deduped.first]), **metadata, excerpt=deduped.distinct
            )

            seen = deduped.seen(np.zeros(len(deduped.distinct), np.uint32), self.length)
            shift = np.where(seen > 0, 0, starts[deduped.first][deduped.index] - starts)
            target_groups = np.full(
                len(starts), self._key_of(keys.sum(dtype=np.uint64)) >> _KEY_BITS
            )
            matches = _build_excerpt_records(
                target_groups, start=starts, seen=seen, shift=shift
            )
            yield matches.filter((seen > 0) | (shift != 0))

    def _runs_from(self, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's start, window count and anchor key for the batch at offset `first`."""
        texts = self.texts
        anchor_bytes = self.length - self.max_windows + 1
        stop = min(first + _BYTES_PER_BATCH + self.length, len(texts.data))
        hashes = texts.packed(slice(first, stop), anchor_bytes)
        hashes *= arrays.GOLDEN_GAMMA
        hashes ^= hashes >> 32
        for step in _doubling_shifts(8, anchor_bytes):
            combined = hashes[:-step] * (arrays.GOLDEN_GAMMA + np.uint64(2 * step))
            hashes = np.add(combined, hashes[step:], out=combined)
        for step in _doubling_shifts(1, self.max_windows):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        hashes = hashes[:_BYTES_PER_BATCH]

        is_run_start = arrays.run_start_mask(hashes)
        text_slice = slice(
            *texts.offsets.searchsorted([first, first + len(is_run_start)])
        )
        is_run_start[texts.offsets[text_slice] - first] = True
        starts = np.flatnonzero(is_run_start)
        text_ends = (
            texts.offsets[texts.offsets.searchsorted(first + starts, "right")] - first
        )
        ends = np.minimum(
            np.append(starts[1:], len(is_run_start)), text_ends - self.length
        )
        n_pieces = -(-np.maximum(ends - starts, 0) // self.max_windows)
        run_idx = arrays.segment_ids(n_pieces)
        starts = starts[run_idx] + arrays.concat_ranges(0, n_pieces) * self.max_windows
        n_windows = np.minimum(ends[run_idx] - starts, self.max_windows).astype(
            np.uint8
        )
        return first + starts, n_windows, self._key_of(arrays.mix64(hashes[starts]))

    def _key_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_groups << _KEY_BITS)).view(np.int64)

    def _shared_runs(
        self, anchor_status: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, _DistinctExcerpts]]:
        """Yield batches of (starts, keys, excerpts) for the runs with a shared anchor."""
        anchor_idx = arrays.dense_ranks(self.keys)
        is_shared, is_hot = arrays.columns_of(anchor_status, "shared", "crowded")
        runs = np.flatnonzero(is_shared[anchor_idx])
        is_hot = is_hot[anchor_idx[runs]]
        n_pieces = np.where(is_hot, self.n_windows[runs], 1)
        for batch in arrays.batch_slices(n_pieces, _EXCERPTS_PER_BATCH):
            parent_idx = batch.start + arrays.segment_ids(n_pieces[batch])
            run_idx = runs[parent_idx]
            is_split = is_hot[parent_idx]
            starts = self.starts[run_idx] + arrays.concat_ranges(0, n_pieces[batch])
            lengths = (
                np.where(is_split, 1, self.n_windows[run_idx]).astype(np.int64)
                + self.length
                - 1
            )
            excerpts = self._bytes_at(starts, lengths)
            keys = self.keys[run_idx]
            windows = Texts.of(excerpts.filter(is_split))
            window_hashes = Spans(
                windows, windows.offsets[:-1], lengths[is_split]
            ).hashes()
            keys[is_split] = self._key_of(window_hashes)
            doc_idx = self.texts.offsets.searchsorted(starts, "right") - 1
            yield starts, keys, _DistinctExcerpts(
                excerpts, self.docs["rank"].to_numpy()[doc_idx]
            )

    @cached_property
    def _longest_excerpts(self) -> np.ndarray:
        width = self.max_windows + self.length - 1
        return sliding_window_view(np.pad(self.texts.data, (0, width)), width)

    def _bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        rows = self._longest_excerpts[starts]
        offsets = np.repeat(np.arange(len(rows) + 1) * rows.shape[1], 2)[:-1]
        offsets[1::2] += lengths
        return arrays.to_binary_array(rows, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )


class _DistinctExcerpts:
    """Deduplicated excerpts, so that a frequently repeated passage is processed only once.

    `index` maps each occurrence to its distinct excerpt. `first` maps each distinct excerpt back to
    an occurrence with the lowest rank, `first_rank`.
    """

    def __init__(self, excerpts: pa.Array, ranks: np.ndarray) -> None:
        encoded = excerpts.dictionary_encode()
        self.distinct = encoded.dictionary
        self.index = encoded.indices.to_numpy()
        self.first_rank = np.full(len(self.distinct), MAX_RANK)
        np.minimum.at(self.first_rank, self.index, ranks)
        self._is_later = ranks > self.first_rank[self.index]
        earliest_idx = np.flatnonzero(~self._is_later)
        self.first = np.empty(len(self.distinct), np.int64)
        self.first[self.index[earliest_idx]] = earliest_idx

    def seen(self, first_masks: np.ndarray, length: int) -> np.ndarray:
        """Return the `seen` bitmask of every occurrence, given those of the first occurrences."""
        n_unused_bits = (
            _MAX_WINDOWS + length - 1 - byte_lengths(self.distinct)
        ).astype(np.uint32)
        full_masks = _ALL_SEEN_MASK >> n_unused_bits
        return np.where(self._is_later, full_masks[self.index], first_masks[self.index])


def _classify_anchors(anchors: pa.Table) -> Iterator[pa.Table]:
    """Flag shared and hot anchors, yielding one status per record in the order its shard sent it."""
    keys, is_repeated, n_variants = arrays.columns_of(
        anchors, "key", "repeated", "n_variants"
    )
    anchor_idx = arrays.dense_ranks(keys)
    is_shared = is_repeated | (np.bincount(anchor_idx) > 1)[anchor_idx]
    is_hot = (np.bincount(anchor_idx, n_variants - 1) > _HOT_KEY_FRACTION * len(keys))[
        anchor_idx
    ]
    yield pa.table({"to": anchors["sender"], "shared": is_shared, "crowded": is_hot})


def _match_excerpts(records: pa.Table, length: int) -> Iterator[pa.Table]:
    """Find windows that occur in an earlier document and route the matches back to their shards."""
    has_excerpt = records["excerpt"].is_valid().to_numpy()
    ranks, keys, match_masks = arrays.columns_of(records, "rank", "key", "seen")
    deduped = _DistinctExcerpts(
        records["excerpt"].drop_null().combine_chunks(), ranks[has_excerpt]
    )
    keys, order = arrays.sort_with_indices(
        keys[has_excerpt][deduped.first].astype(np.int64)
    )
    sizes = np.diff(np.flatnonzero(arrays.run_start_mask(keys)), append=len(keys))
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]

    seen = np.zeros(len(keys), np.uint32)
    offsets = arrays.lengths_to_offsets(sizes)
    n_suffixes = arrays.segment_reduce(
        np.add, byte_lengths(deduped.distinct)[order] + 1, offsets
    )
    for batch in arrays.batch_slices(n_suffixes, _SUFFIXES_PER_BATCH):
        excerpt_idx = order[offsets[batch.start] : offsets[batch.stop]]
        texts = Texts.of(deduped.distinct.take(excerpt_idx))
        seen[excerpt_idx] = _find_duplicate_windows(
            texts, deduped.first_rank[excerpt_idx], length
        )
    match_masks = match_masks.copy()
    match_masks[has_excerpt] = deduped.seen(seen, length)
    locations = {
        "to": records["sender"],
        "start": records["start"],
        "shift": records["shift"],
    }
    matches = pa.table({**locations, "seen": match_masks})
    yield matches.filter((match_masks > 0) | ~has_excerpt)


def _remove_matched_spans(
    docs: pa.Table, verdicts: pa.Table, length: int
) -> Iterator[pa.Table]:
    """Yield a shard's documents with their `kept` bytes and `removed` spans appended."""
    texts = Texts.of(docs["text"])
    starts, seen, shift = arrays.columns_of(verdicts, "start", "seen", "shift")
    seen_by_offset = np.zeros(len(texts.data), np.uint32)
    seen_by_offset[starts] = seen
    bits = seen_by_offset[starts + shift].astype(np.uint64) << (
        starts % _MAX_WINDOWS
    ).astype(np.uint64)
    bitmap = np.zeros(len(texts.data) // _MAX_WINDOWS + 2, np.uint64)
    np.bitwise_or.at(bitmap, starts // _MAX_WINDOWS, bits)
    bitmap[1:] |= bitmap[:-1] >> _MAX_WINDOWS
    bitmap_bytes = bitmap.astype("<u4").view(np.uint8)
    is_removed = np.unpackbits(
        bitmap_bytes, count=len(texts.data), bitorder="little"
    ).view(bool)
    for step in _doubling_shifts(1, length):
        is_removed[step:] |= is_removed[:-step].copy()

    runs = texts.runs(is_removed)
    relative_starts = runs.starts - np.repeat(texts.offsets[:-1], runs.counts)
    spans = pa.StructArray.from_arrays(
        [relative_starts, runs.lengths], ["start", "length"]
    )
    n_removed = arrays.segment_reduce(np.add, runs.lengths, runs.offsets)
    is_removed[texts.offsets[1:] - 1] = True
    kept_offsets = arrays.lengths_to_offsets(np.diff(texts.offsets) - 1 - n_removed)
    kept_bytes = arrays.to_binary_array(texts.data[~is_removed], kept_offsets)
    deduped = docs.append_column("kept", kept_bytes)
    yield deduped.append_column("removed", arrays.to_list_array(spans, runs.offsets))


def _find_duplicate_windows(
    excerpts: Texts, ranks: np.ndarray, length: int
) -> np.ndarray:
    n_windows = np.diff(excerpts.offsets) - length
    pointers = compute_bucket_pointers(excerpts, length, skip_short=True)
    buckets = pointers[arrays.concat_ranges(excerpts.offsets[:-1], n_windows)]
    window_ranks = np.repeat(ranks, n_windows)
    min_ranks = np.full(len(excerpts.data), MAX_RANK)
    np.minimum.at(min_ranks, buckets, window_ranks)
    bits = (min_ranks[buckets] < window_ranks).astype(np.int64) << arrays.concat_ranges(
        0, n_windows
    )
    return arrays.segment_reduce(
        np.bitwise_or, bits, arrays.lengths_to_offsets(n_windows)
    )


def _build_excerpt_records(
    to: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build records for `_match_excerpts`. Numeric columns default to 0 and `excerpt` to null."""
    defaults = dict.fromkeys(_EXCERPTS_SCHEMA.names, np.zeros(len(to), np.uint8))
    return pa.table(
        {"to": to, **defaults, "excerpt": pa.nulls(len(to), pa.binary()), **columns}
    )


def _addressed(keys: np.ndarray) -> dict[str, np.ndarray]:
    return {"to": keys >> _KEY_BITS, "key": keys & (2**_KEY_BITS - 1)}


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield shifts that grow a span from `width` to `target_width`, at most doubling per step."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step
