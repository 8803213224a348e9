"""Count words, distinct words, capitals, code points and symbols in one finite-state pass over a text's bytes.

A transition table maps each (state, byte) pair to the next state and an output. The state tracks whether the
scan is inside a word and how many UTF-8 continuation bytes are still expected. Words are deduplicated in a
hash table as spans of the input buffer, so no strings are allocated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.llm.batches import (
    apply_batched,
    lengths_to_offsets,
    ranges,
    get_string_buffers,
    scramble,
)
from billferry.llm.documents import text_to_bytes, with_fields

DEFAULT_SYMBOLS = "#$%&*|"
COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_code_points",
    "n_capitals",
    "n_symbols",
)

_WHITESPACE = b" \t\n\v\f\r"

# State _IN_WORD + n means inside a word, with n continuation bytes still expected.
_BETWEEN_WORDS, _IN_WORD, _MOST_DUE = 0, 1, 3

# Output bit flags.
_CODE_POINT = 1
_CAPITAL = 2
_SYMBOL = 4
_WORD_EDGE = 8

# Bytes are split into lanes processed in lockstep. Slices are small enough for the hash table to fit in CPU cache.
_LANE_BYTES, _SLICE_BYTES = 45, 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(1, 9)], np.uint64)


def _transition(state: int, byte: int, symbols: bytes) -> tuple[int, int]:
    """Return (next state, output flags). An unexpected continuation byte counts as a separate character."""
    if state > _IN_WORD and 0x80 <= byte < 0xC0:
        return state - 1, 0
    pending_bytes = sum(lead <= byte < 0xF5 for lead in (0xC2, 0xE0, 0xF0))
    next_state = _BETWEEN_WORDS if byte in _WHITESPACE else _IN_WORD + pending_bytes
    is_boundary = (state == _BETWEEN_WORDS) != (next_state == _BETWEEN_WORDS)
    is_capital = ord("A") <= byte <= ord("Z")
    return (
        next_state,
        _CODE_POINT
        | _CAPITAL * is_capital
        | _SYMBOL * (byte in symbols)
        | _WORD_EDGE * is_boundary,
    )


class WordSpans:
    """Byte spans of the words in a batch of texts. Words from different texts never compare equal."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        text: np.ndarray,
    ) -> None:
        self._sizes = (lengths + 7) >> 3
        self._offsets = lengths_to_offsets(self._sizes)
        chunk_idx = ranges(np.zeros_like(starts), self._sizes)
        uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=1)
        self._chunks = uint64_view[np.repeat(starts, self._sizes) + 8 * chunk_idx]
        self._chunks[self._offsets[1:] - 1] &= _LOW_BYTE_MASKS[(lengths - 1) & 7]
        self._labels = (text << 32 | lengths).view(np.uint64)
        prefix_sums = np.cumsum(
            scramble(
                self._chunks + chunk_idx.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            )
        )
        self._hashes = scramble(
            np.diff(prefix_sums[self._offsets[1:] - 1], prepend=np.uint64(0))
            + self._labels
        )

    def _are_equal(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compare words by text index, length and bytes, so hash collisions cannot cause false matches."""
        is_equal = self._labels[first] == self._labels[second]
        candidates = np.flatnonzero(is_equal & (first != second))
        sizes = self._sizes[first[candidates]]
        left, right = (
            self._chunks[ranges(self._offsets[word_ids[candidates]], sizes)]
            for word_ids in (first, second)
        )
        is_equal[np.repeat(candidates, sizes)[left != right]] = False
        return is_equal

    def distinct(self) -> np.ndarray:
        """Return one index per distinct word, deduplicating with a linear-probing hash table."""
        word_ids = np.arange(len(self._labels))
        table = np.full(2 << len(word_ids).bit_length(), -1, np.int32)
        slots = self._hashes.view(np.int64) & (len(table) - 1)
        while len(word_ids):
            free = np.flatnonzero(table[slots] < 0)
            table[slots[free]] = word_ids[free]
            collisions = np.flatnonzero(~self._are_equal(word_ids, table[slots]))
            word_ids = word_ids[collisions]
            slots = (slots[collisions] + 1) & (len(table) - 1)
        return table[table >= 0]


class ByteTransducer:
    """A byte-level finite-state transducer for a given set of ASCII ``symbols``."""

    def __init__(self, symbols: str = DEFAULT_SYMBOLS) -> None:
        states = range(_IN_WORD + _MOST_DUE + 1)
        transitions = [
            _transition(state, byte, symbols.encode("ascii"))
            for state in states
            for byte in range(256)
        ]
        # Entries and indices both store the state in the high byte, so a transition is one mask and one lookup.
        self._table = np.array(
            [state << 8 | output for state, output in transitions], np.uint16
        )

    def outputs(self, data: np.ndarray) -> np.ndarray:
        """Return the output flags for each byte.

        The state depends only on the last three bytes. Each lane therefore starts three bytes early,
        which gives exactly the same result as a sequential scan.
        """
        num_lanes = len(data) // _LANE_BYTES + 1
        padded = np.pad(
            data,
            (_MOST_DUE, num_lanes * _LANE_BYTES - len(data)),
            constant_values=ord(" "),
        )
        steps = np.lib.stride_tricks.sliding_window_view(
            padded, _MOST_DUE + _LANE_BYTES
        )[::_LANE_BYTES].T.copy()
        entries = np.zeros(num_lanes, np.uint16)
        for step in steps:
            entries = self._table.take(entries & 0xFF00 | step)
            step[:] = entries
        return steps[_MOST_DUE:].T.ravel()[: len(data)]

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Compute :data:`COUNT_COLUMNS` for each text. Texts must be non-null and have one space appended."""
        data, offsets = get_string_buffers(texts)
        flags = self.outputs(data)
        starts, stops = np.flatnonzero(flags & _WORD_EDGE != 0).reshape(-1, 2).T.copy()

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(positions, offsets))

        n_words = count_per_text(starts)
        text = np.repeat(np.arange(len(texts)), n_words)
        n_distinct = np.bincount(
            text[WordSpans(data, starts, stops - starts, text).distinct()],
            minlength=len(texts),
        )
        n_code_points = (
            np.diff(offsets)
            - 1
            - count_per_text(np.flatnonzero(flags & _CODE_POINT == 0))
        )
        n_capitals, n_symbols = (
            count_per_text(np.flatnonzero(flags & bit != 0))
            for bit in (_CAPITAL, _SYMBOL)
        )
        return pa.StructArray.from_arrays(
            [n_words, n_distinct, n_code_points, n_capitals, n_symbols], COUNT_COLUMNS
        )


def with_byte_counts(docs: DataFrame, symbols: str = DEFAULT_SYMBOLS) -> DataFrame:
    """Add :data:`COUNT_COLUMNS` for ``text`` as bigint columns, without a shuffle.

    Words are split on ASCII whitespace and compared case-sensitively; capitals are A to Z. All counts are 0
    for null or empty text. Each row is processed independently, without truncation or deduplication.
    """
    return_type = f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>"
    padded_text = F.concat(text_to_bytes(), F.lit(b" "))
    return with_fields(
        docs,
        apply_batched(
            ByteTransducer(symbols).count, padded_text, return_type, _SLICE_BYTES
        ),
    )
