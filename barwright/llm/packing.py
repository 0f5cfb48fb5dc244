"""Pack documents into training sequences using minimum bin slack (MBS) bin packing.

Documents are split into full-window pieces plus a remainder. Packing is planned on the histogram
of piece lengths, whose size is bounded by the window capacity regardless of corpus size. The plan
lists the multisets of lengths that fill a window and how often each is used. Each piece's position
is then computed from its index among the pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.llm import tokens
from barwright.llm.common import arrays
from barwright.llm.common.columns import stored, text_or_empty
from barwright.llm.common.groups import with_shuffled_offsets
from barwright.llm.common.texts import text_batch_slices
from barwright.runtime.session import create_local_dataframe

ID_BYTES = 4

_PIECES_SCHEMA = (
    "doc_id long, row_id long, doc_tokens long, start long, length long, ids binary"
)
_SLOTS_SCHEMA = (
    "length long, first long, end long, per_window long, position long, stride long"
)


@dataclass(frozen=True)
class PackingPattern:
    """A window layout (piece count by length) and the number of windows that use it."""

    pieces: Mapping[int, int]
    n_windows: int

    @property
    def fill(self) -> int:
        """Number of tokens in one window with this pattern."""
        return sum(length * count for length, count in self.pieces.items())


def pack_documents(
    docs: DataFrame,
    tokenizer: tokens.Tokenizer,
    capacity: int = 2048,
    max_slack: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Tokenize `docs` and pack all tokens into sequences of at most `capacity` tokens.

    A document is split only if it exceeds `capacity`, or if the unused fraction of its best-fit
    window exceeds `max_slack`. These underfilled windows are concatenated and re-split.
    An empty text yields just the end-of-document token, and duplicate rows are packed separately.

    Returns one row per piece: `doc_id`, `row_id` (distinguishes rows with the same id),
    `doc_tokens`, the piece's `start` and `length` in its document, its token `ids` as little-endian
    32-bit integers, its `sequence_id` and its `offset` in that sequence. Other columns are dropped.
    """
    if capacity < 1 or not 0 <= max_slack <= 1:
        raise ValueError("capacity must be positive, and max_slack from 0 to 1")
    pieces = stored(_tokenize_and_split(docs, tokenizer, capacity))
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = _assign_slots(plan_windows(histogram, capacity), capacity, max_slack)
    # Safe to broadcast: the capacity bounds the number of patterns and the lengths per pattern.
    plan = F.broadcast(
        create_local_dataframe(
            docs.sparkSession, slots, StructType.fromDDL(_SLOTS_SCHEMA)
        )
    )

    sort_key = F.xxhash64("doc_id", "row_id", "start", F.lit(seed))
    numbered = with_shuffled_offsets(pieces, "number", ["length"], sort_key, F.lit(1))
    position = F.expr(
        "position + (number - first) DIV per_window * stride"
        " + (number - first) % per_window * length"
    )
    assigned = numbered.join(plan, "length").filter("number >= first AND number < end")
    return _split_at_sequence_ends(assigned.withColumn("position", position), capacity)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group `pack_documents` output into one row per sequence, with unpadded `ids` and `pieces`."""
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(piece)).alias("all")
    )
    ids = F.aggregate("all", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"]))
    metadata = F.transform("all", lambda piece: piece.dropFields("ids"))
    return grouped.select("sequence_id", ids.alias("ids"), metadata.alias("pieces"))


def plan_windows(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack all pieces greedily, choosing the best-fit window for the longest remaining piece."""
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    patterns = []
    while remaining:
        pieces = find_best_fit_window(remaining, capacity)
        n_windows = min(remaining[length] // count for length, count in pieces.items())
        patterns.append(PackingPattern(pieces, n_windows))
        for length, count in pieces.items():
            remaining[length] -= count * n_windows
            if not remaining[length]:
                del remaining[length]
    return patterns


def find_best_fit_window(remaining: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the minimum-slack multiset of lengths that includes the first one in `remaining`.

    Solves subset sum with a bitset: bit n of `sums` is set if the lengths tried so far can sum to
    n. Backtracking uses as few of the later, shorter lengths as possible, saving them for other
    windows.
    """
    longest = next(iter(remaining))
    slack = capacity - longest
    sums = 1
    slack_mask = (2 << slack) - 1
    history = []
    for length in (length for length in remaining if length <= slack):
        history.append((length, sums))
        available = min(remaining[length] - (length == longest), slack // length)
        multiplier = 1
        while available > 0:
            sums |= sums << length * min(multiplier, available) & slack_mask
            available = available - multiplier
            multiplier = 2 * multiplier
        if sums >> slack:
            break

    pieces = Counter([longest])
    total = sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        while not prev_sums >> total & 1:
            pieces[length] += 1
            total -= length
    return pieces


def _tokenize_and_split(
    docs: DataFrame, tokenizer: tokens.Tokenizer, capacity: int
) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], tokens.BATCH_BYTES):
                ids, n_tokens = tokenizer.encode(batch["text"][row_slice])
                n_pieces = -(-n_tokens // capacity)
                doc_idx, starts = (
                    arrays.segment_ids(n_pieces),
                    arrays.concat_ranges(0, n_pieces) * capacity,
                )
                lengths = np.minimum(n_tokens[doc_idx] - starts, capacity)
                keys = {
                    name: batch[name][row_slice].take(doc_idx)
                    for name in ("doc_id", "row_id")
                }
                metadata = {
                    "doc_tokens": n_tokens[doc_idx],
                    "start": starts,
                    "length": lengths,
                }
                id_bytes = arrays.to_binary_array(
                    ids.astype("<u4"), arrays.lengths_to_offsets(lengths)
                )
                yield pa.record_batch({**keys, **metadata, "ids": id_bytes})

    inputs = (
        F.col("doc_id").cast("long"),
        F.monotonically_increasing_id(),
        text_or_empty(),
    )
    return (
        docs.select(*inputs)
        .toDF("doc_id", "row_id", "text")
        .mapInArrow(split_batches, _PIECES_SCHEMA)
    )


def _assign_slots(
    patterns: list[PackingPattern], capacity: int, max_slack: float
) -> Iterator[dict[str, int]]:
    """Map each length's piece ranges [`first`, `end`) to positions in the concatenated sequences."""

    def is_underfilled(pattern: PackingPattern) -> bool:
        return capacity - pattern.fill > max_slack * capacity

    n_assigned, window_start = Counter(), 0
    for pattern in sorted(patterns, key=is_underfilled):
        position = window_start
        stride = pattern.fill if is_underfilled(pattern) else capacity
        for length, count in pattern.pieces.items():
            first = n_assigned[length]
            n_assigned[length] += count * pattern.n_windows
            piece_range = {"length": length, "first": first, "end": n_assigned[length]}
            yield {
                **piece_range,
                "per_window": count,
                "position": position,
                "stride": stride,
            }
            position += length * count
        window_start += stride * pattern.n_windows


def _split_at_sequence_ends(pieces: DataFrame, capacity: int) -> DataFrame:
    head_length = F.least("length", capacity - F.col("position") % capacity)
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("taken")),
        F.struct(
            head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
        ),
    )
    return (
        pieces.select("*", F.inline(parts))
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "row_id",
            "doc_tokens",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, int(skipped * {ID_BYTES} + 1), int(taken * {ID_BYTES})) AS ids",
            f"(position + skipped) DIV {capacity} AS sequence_id",
            f"(position + skipped) % {capacity} AS offset",
        )
    )
