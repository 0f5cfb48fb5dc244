"""Encode text as token IDs using a tokenizer file."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from barwright.llm.common.texts import Texts, make_text_udf, text_batch_slices
from barwright.runtime.files import Location
from barwright.runtime.shipping import ship_package

# Words are deduplicated per batch, so larger batches need fewer lookups overall.
BATCH_BYTES = 4 * 2**20
MAX_CACHE_BYTES = 48 * 2**20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Encoded both whole and word by word to detect whether a tokenizer ignores whitespace.
_PROBE_TEXT = (
    " It's  12,5 %\tof the\r\n\nÉcole's ΟΔΟΣ \u0301a\x0b\x0c(中文), isn't it? of the "
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder` (default: the local `TOKENIZER_DIR`)."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast tokenizer, so executors need no file access. Appends `end_id` to documents."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Tokenizer:
        """Load a `tokenizers` JSON file from any file system that Spark supports."""
        ship_package(spark)
        return cls(
            spark.sparkContext.broadcast(Location(spark, path).read_text()), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all documents and each document's token count."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        # Workers are reused after this stage and would otherwise retain their peak Arrow memory.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1

    def count(self, text: Column) -> Column:
        """Count the tokens in a document, including the end token."""
        count_udf = make_text_udf(
            lambda texts: pa.array(self.encode(texts)[1]), "long", BATCH_BYTES
        )
        return count_udf(text)


class _Encoder:
    """Encodes each distinct word once if the tokenizer ignores whitespace, else whole texts."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)
        probe = pa.array([_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._word_by_word(probe)[0], self._whole(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text."""
        if self._by_word:
            return self._word_by_word(texts)
        ids = self._whole(texts)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        texts, id_batches = texts.cast(pa.binary()).fill_null(b""), [
            pa.array([], _TOKEN_IDS_TYPE)
        ]
        for batch_slice in text_batch_slices(texts, 2**17):
            decoded = [
                text.decode(errors="replace") for text in texts[batch_slice].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Texts.of(texts).words()
        encoded = words.values().dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each word's token IDs, caching them up to `MAX_CACHE_BYTES`.

        The cache needs no eviction because common words tend to be seen early.
        """
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self._word_ids, self._whole(new_words)])
        if self._words.nbytes + new_words.nbytes + word_ids.nbytes <= MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
