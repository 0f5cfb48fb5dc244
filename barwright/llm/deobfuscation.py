"""Text deobfuscation with a noisy-channel model.

Words are obfuscated by substituting homoglyphs, inserting separators or repeating letters. Each
character of a candidate word therefore becomes a set of lattice arcs that keep it, replace it with
a letter it resembles, or delete it. Viterbi decoding finds the path that minimizes the channel cost
plus the cost under a character language model trained on the corpus. Costs are negative log
probabilities.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barwright.llm.common import arrays
from barwright.llm.common.columns import text_or_empty
from barwright.llm.common.counters import count_slots
from barwright.llm.common.texts import Spans, Texts

# Maps digits, symbols and Cyrillic letters to the Latin letters they can represent.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "bg",
        "7": "t",
    },
    **{
        "8": "b",
        "9": "g",
        "!": "il",
        "$": "s",
        "(": "c",
        "*": "aeiou",
        "+": "t",
        "@": "a",
    },
    **{"|": "il", "€": "e", "а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c"},
}
# Characters that may separate letters: space, punctuation, soft hyphen and zero-width characters.
SEPARATORS = " *,-./_|~·\u00ad\u200b\u200c\u200d"

_HOMOGLYPH_COST = 3.0
_SPACING_COST = 1.0
_LONE_SEPARATOR_COST = 5.0
_WORD_BREAK_COST = 3.0
_STRETCHING_COST, _DOUBLING_COST = 0.5, 6.0
# The model has one class each for digits, punctuation and non-ASCII characters. This is the cost
# of emitting a specific member of a class.
_CLASS_MEMBER_COST = 2.3

_ORDER, _SYMBOL_BITS = 4, 5
_SPACE, _FOREIGN, _DIGIT, _MARK = 0, 27, 28, 29
_N_SYMBOLS = 2**_SYMBOL_BITS
_N_CONTEXTS = _N_SYMBOLS ** (_ORDER - 1)
# Longer words are decoded in chunks to bound the number of sequential steps.
_MAX_LATTICE_LENGTH = 64
_CHARS_PER_BATCH = 2**15
# Prune paths whose cost exceeds the best in their lattice by more than this.
_BEAM_THRESHOLD = 20.0

_REPEATED_CHAR_PATTERN = re.compile(r"(\D)\1{3,}")
_ORDINAL_PATTERN = r"^\d+(st|nd|rd|th)\W*$"
_HOMOGLYPH_PATTERN = f"[{re.escape(''.join(HOMOGLYPHS))}]"
_OBFUSCATION_PATTERN = "|".join(
    [
        f"[a-z]{_HOMOGLYPH_PATTERN}|{_HOMOGLYPH_PATTERN}[a-z]",
        f"([a-z]|{_HOMOGLYPH_PATTERN})[{re.escape(SEPARATORS)}]+[a-z]",
        *(2 * letter for letter in string.ascii_lowercase),
    ]
)


def _build_symbol_table() -> np.ndarray:
    """Map ASCII codes to model symbols. The last entry covers all non-ASCII codes."""
    symbols = np.full(129, _MARK, np.int32)
    symbols[list(string.whitespace.encode())] = _SPACE
    symbols[list(string.digits.encode())] = _DIGIT
    symbols[list(string.ascii_lowercase.encode())] = np.arange(1, 27)
    symbols[-1] = _FOREIGN
    return symbols


_SYMBOLS = _build_symbol_table()


@dataclass(frozen=True)
class Deobfuscator:
    """Noisy-channel decoder. `costs` holds the cost of each symbol given the previous three."""

    costs: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame) -> Deobfuscator:
        """Train the character language model on the full corpus."""
        texts = docs.select(text_or_empty())
        return cls.from_counts(
            count_slots(texts, character_grams, _N_CONTEXTS * _N_SYMBOLS)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Deobfuscator:
        """Build the model from `character_grams` counts using Witten-Bell interpolation."""
        probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for order in range(1, _ORDER + 1):
            observed = counts.reshape(-1, *[_N_SYMBOLS] * order).sum(axis=0)
            n_types = np.maximum(np.count_nonzero(observed, axis=-1, keepdims=True), 1)
            probs = (observed + n_types * probs) / (
                observed.sum(axis=-1, keepdims=True) + n_types
            )
        return cls(-np.log(probs).astype(np.float32).ravel())

    def restore(self, column: pa.Array) -> pa.Array:
        """Lowercase and deobfuscate texts, normalizing whitespace. Input must be valid UTF-8."""
        words = _merge_spaced_letters(Texts.of(pc.utf8_lower(column)).words())
        encoded = words.values().view(pa.string()).dictionary_encode()
        is_candidate = pc.and_not(
            pc.match_substring_regex(encoded.dictionary, _OBFUSCATION_PATTERN),
            pc.match_substring_regex(encoded.dictionary, _ORDINAL_PATTERN),
        )
        decoded = self.decode(encoded.dictionary.filter(is_candidate).to_pylist())
        restored = pc.replace_with_mask(
            encoded.dictionary, is_candidate, pa.array(decoded, pa.string())
        )
        return pc.binary_join(
            arrays.to_list_array(restored.take(encoded.indices), words.offsets), " "
        )

    def decode(self, words: list[str]) -> list[str]:
        """Return each word's most likely decoding. Words must be lowercase with no newlines."""
        text = _REPEATED_CHAR_PATTERN.sub(
            r"\1\1\1", "".join(f"{word}\n" for word in words)
        )
        codes = np.frombuffer(text.encode("utf-32-le"), "<i4")
        positions = arrays.concat_ranges(
            0, np.diff(np.flatnonzero(codes == ord("\n")), prepend=-1)
        )
        offsets = np.append(
            np.flatnonzero(positions % _MAX_LATTICE_LENGTH == 0), len(codes)
        )
        lengths = np.diff(offsets)
        decoded = np.empty_like(codes)
        for batch in arrays.batch_slices(lengths, _CHARS_PER_BATCH):
            span = slice(offsets[batch.start], offsets[batch.stop])
            decoded[span] = self._best_paths(
                *build_lattice(codes[span]), lengths[batch]
            )
        return decoded[decoded >= 0].tobytes().decode("utf-32-le").split("\n")[:-1]

    def _best_paths(
        self, outputs: np.ndarray, costs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi decoding on a batch of lattices. A state is a path's last three symbols."""
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        word_idx = np.arange(len(lengths))
        state = np.full(len(lengths), _SPACE)
        cost = np.zeros(len(lengths), np.float32)
        paths = word_idx
        backpointers = []
        for step in range(lengths.max()):
            path_idx, arc = np.nonzero(
                np.isfinite(costs[starts[word_idx[paths]] + step])
            )
            parent = paths[path_idx]
            word_idx, state = word_idx[parent], state[parent]
            position = starts[word_idx] + step
            output = outputs[position, arc]
            ngram = state * _N_SYMBOLS + _SYMBOLS.take(output, mode="clip")
            cost = (
                cost[parent] + costs[position, arc] + (output >= 0) * self.costs[ngram]
            )
            is_final = lengths[word_idx] == step + 1
            state = np.where(
                is_final, _SPACE, np.where(output >= 0, ngram % _N_CONTEXTS, state)
            )

            best = _prune_beam(word_idx, state, cost)
            word_idx = word_idx[best]
            state = state[best]
            cost = cost[best]
            backpointers.append(
                (parent[best], position[best], output[best], is_final[best])
            )
            paths = np.flatnonzero(~is_final[best])

        decoded = np.empty(len(outputs), np.int32)
        for parent, position, output, is_final in reversed(backpointers):
            paths = np.concatenate([paths, np.flatnonzero(is_final)])
            decoded[position[paths]] = output[paths]
            paths = parent[paths]
        return decoded


def character_grams(column: pa.Array) -> np.ndarray:
    """Return the id of the 4-gram ending at each symbol. Context resets at word boundaries."""
    texts = Texts.of(column).lower()
    symbols = _SYMBOLS.take(texts.data[texts.starts_character()], mode="clip")
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for distance in range(1, _ORDER):
        prev_symbols = np.roll(symbols, distance)
        in_word &= prev_symbols != _SPACE
        ngrams += prev_symbols * in_word << distance * _SYMBOL_BITS
    return ngrams[ngrams != _SPACE]


def build_lattice(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return arc outputs (-1 for deletion) and arc costs, with one row per input code point."""
    shape = (len(codes), 2 + max(map(len, HOMOGLYPHS.values())))
    outputs = np.full(shape, -1, np.int32)
    costs = np.full(shape, np.inf, np.float32)
    outputs[:, 0] = codes
    costs[:, 0] = _CLASS_MEMBER_COST * (_SYMBOLS.take(codes, mode="clip") >= _FOREIGN)
    costs[codes == ord(" "), 0] = _WORD_BREAK_COST

    is_end = codes == ord("\n")
    is_repeat = (codes == np.roll(codes, 1)) & ~is_end
    is_elongated = np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
    costs[is_repeat, 1] = np.where(is_elongated, _STRETCHING_COST, _DOUBLING_COST)[
        is_repeat
    ]
    is_separator = np.isin(codes, list(map(ord, SEPARATORS)))
    is_inner = is_separator & ~np.roll(is_end, 1) & ~np.roll(is_end, -1)
    is_spaced = (np.roll(is_separator, 2) | np.roll(is_separator, -2)) | np.roll(
        is_separator, 1
    )
    costs[is_inner, 1] = np.where(is_spaced, _SPACING_COST, _LONE_SEPARATOR_COST)[
        is_inner
    ]

    for glyph, letters in HOMOGLYPHS.items():
        arcs = (np.flatnonzero(codes == ord(glyph)), slice(2, 2 + len(letters)))
        outputs[arcs], costs[arcs] = list(map(ord, letters)), _HOMOGLYPH_COST
    return outputs, costs


def _prune_beam(
    word_idx: np.ndarray, state: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the index of the lowest-cost path per word and state, if it is within the beam."""
    is_start = arrays.run_start_mask(word_idx)
    min_cost = np.minimum.reduceat(cost, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]
    beam = np.flatnonzero(cost <= min_cost + _BEAM_THRESHOLD)
    node = word_idx[beam] * _N_CONTEXTS + state[beam]
    # Non-negative floats sort in the same order as their integer bit patterns.
    order = np.argsort(node << 32 | cost[beam].view(np.int32), kind="stable")
    return beam[order[arrays.run_start_mask(node[order])]]


def _merge_spaced_letters(words: Spans) -> Spans:
    """Merge each run of three or more single-character words on the same line into one span."""
    data = words.texts.data
    starts = words.starts
    ends = words.starts + words.lengths
    has_punct = [
        _SYMBOLS.take(data[idx], mode="clip") == _MARK for idx in (starts, ends - 1)
    ]
    is_single_char = words.lengths <= 1 + has_punct[0] + has_punct[1]
    line_idx = np.cumsum(data == ord("\n"), dtype=np.int32)[starts]
    continues_run = (
        is_single_char & np.roll(is_single_char, 1) & ~arrays.run_start_mask(line_idx)
    )
    is_start = ~(
        continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1))
    )
    return Spans(
        words.texts, starts[is_start], ends[np.roll(is_start, -1)] - starts[is_start]
    )
