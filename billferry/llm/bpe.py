"""Byte-pair encoding and decoding, by merge rounds over the symbols of many words in one flat array.

Each round merges the lowest-ranked pair of every unfinished word at once. The rank of a pair is found
by binary search over the sorted pair keys, and is looked up again only next to a merge. In a very long
word, pairs too far apart to affect each other are merged in the same round, whatever their ranks.
"""

from __future__ import annotations

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billferry.llm.batches import (
    BATCH_BYTES,
    apply_batched,
    lengths_to_offsets,
    get_string_buffers,
    find_run_starts,
)
from billferry.llm.documents import text_of, with_fields
from billferry.llm.pretokens import PreTokenizer, expand_codes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def _bytes_to_unicode() -> list[str]:
    """The character that spells each byte in a vocabulary: itself if visible, else the next from U+0100."""
    stand_ins = map(chr, range(0x100, 0x200))
    return [
        letter if letter.isprintable() and letter != " " else next(stand_ins)
        for letter in map(chr, range(256))
    ]


class BpeTokenizer:
    """A byte-level BPE file of the ``tokenizers`` library, as arrays that travel with the tasks."""

    def __init__(self, path: str | Path) -> None:
        content = Path(path).read_text(encoding="utf-8")
        definition = json.loads(content)
        model = definition["model"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(f"{path} is not a plain BPE model.")
        self.pre_tokenizer = PreTokenizer(definition, Tokenizer.from_str(content))

        ids = model["vocab"]
        word_end = model["end_of_word_suffix"] or ""
        added = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self._added_texts = pa.array(list(added), pa.string())
        self._added_ids = np.array(list(added.values()), np.int32)
        self._byte_ids = np.array(
            [ids[letter] for letter in _bytes_to_unicode()], np.int32
        )
        self._last_byte_ids = np.array(
            [ids[letter + word_end] for letter in _bytes_to_unicode()], np.int32
        )
        self._spellings = self._spell(ids, added, word_end)
        self._longest_piece = max(map(len, ids))

        left, right, merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64
        ).T
        made_at = np.full(len(self._spellings), -1)
        made_at[merged] = np.arange(len(merged))
        if (np.maximum(made_at[left], made_at[right]) >= np.arange(len(merged))).any():
            raise ValueError(f"{path} ranks a merge before one that makes its parts.")
        keys = left << 32 | right
        by_key = np.argsort(keys)
        self._merged = merged.astype(np.int32)
        self._pair_keys = np.append(keys[by_key], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(by_key, _NO_MERGE).astype(np.int32)

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> BpeTokenizer:
        """A tokenizer in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        return cls(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], file_name))

    @staticmethod
    def _spell(ids: dict[str, int], added: dict[str, int], word_end: str) -> pa.Array:
        """The bytes of each id, and last an empty entry for unknown ids."""
        to_bytes = {
            ord(letter): value for value, letter in enumerate(_bytes_to_unicode())
        }
        spellings = [b""] * (max([*ids.values(), *added.values()]) + 2)
        for piece, number in ids.items():
            spaced = piece.replace(word_end, " ") if word_end else piece
            spellings[number] = spaced.translate(to_bytes).encode("latin-1", "replace")
        for text, number in added.items():
            spellings[number] = text.encode()
        return pa.array(spellings, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each non-null text."""
        codes, pre_tokens = self.pre_tokenizer.split(texts)
        word, symbols = self._pieces(pre_tokens)
        offsets = lengths_to_offsets(np.bincount(word, minlength=len(pre_tokens)))
        return expand_codes(
            codes,
            pa.ListArray.from_arrays(offsets, symbols[np.argsort(word, kind="stable")]),
        )

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """The number of ids that each pre-token becomes."""
        return pa.array(
            np.bincount(self._pieces(pre_tokens)[0], minlength=len(pre_tokens)),
            pa.int32(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        numbers = ids.flatten().fill_null(-1).to_numpy()
        unknown = len(self._spellings) - 1
        data, offsets = get_string_buffers(
            self._spellings.take(
                np.where(numbers < 0, unknown, np.minimum(numbers, unknown))
            )
        )
        bounds = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                str(data[start:stop], "utf-8", "replace")
                for start, stop in pairwise(bounds)
            ],
            pa.string(),
        )

    def _pieces(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(pre-token number, id) of every piece. Those of one pre-token are together and in order."""
        added = pc.index_in(pre_tokens, self._added_texts).fill_null(-1).to_numpy()
        ordinary = np.flatnonzero(added < 0).astype(np.int32)
        data, offsets = get_string_buffers(pre_tokens.take(ordinary))
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        word = np.repeat(ordinary, np.diff(offsets))
        ranks = self._ranks_at(np.arange(len(word)), word, symbols)

        done_words = [np.flatnonzero(added >= 0)]
        done_symbols = [self._added_ids[added[added >= 0]]]
        while len(word):
            starts = find_run_starts(word)
            lengths = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            stays = lowest != _NO_MERGE
            done_words.append(word[~stays])
            done_symbols.append(symbols[~stays])

            is_due = stays & (ranks == lowest)
            if lengths.max() > self._longest_piece:
                is_due[_find_local_minima(self._longest_piece, ranks)] = True
            merges = _drop_overlapping_merges(np.flatnonzero(is_due))
            symbols[merges] = self._merged[ranks[merges]]
            stays[merges + 1], ranks[merges] = False, -1
            left_over = np.flatnonzero(stays)
            word = word[left_over]
            symbols = symbols[left_over]
            ranks = ranks[left_over]
            is_stale = ranks < 0
            is_stale[:-1] |= is_stale[1:]
            stale = np.flatnonzero(is_stale)
            ranks[stale] = self._ranks_at(stale, word, symbols)
        return np.concatenate(done_words), np.concatenate(done_symbols)

    def _ranks_at(
        self, places: np.ndarray, word: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """The rank of merging the symbol at each place with the next one of its word."""
        following = np.minimum(places + 1, len(word) - 1)
        keys = symbols[places].astype(np.int64) << 32 | symbols[following]
        # Few pairs are distinct, and finding those is cheaper than a search for each.
        distinct = pa.array(keys).dictionary_encode()
        sought = distinct.dictionary.to_numpy()
        found = np.searchsorted(self._pair_keys, sought)
        ranks = np.where(
            self._pair_keys[found] == sought, self._pair_ranks[found], _NO_MERGE
        )
        is_pair = (following > places) & (word[following] == word[places])
        return np.where(is_pair, ranks[distinct.indices.to_numpy()], _NO_MERGE)


def _find_local_minima(reach: int, ranks: np.ndarray) -> np.ndarray:
    """Places whose pair has no lower rank within ``reach`` symbols, nor an equal one just before it.

    If no piece is longer than that, no earlier merge can take away either symbol, so the pair is bound to merge.
    """
    by_stretch = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), reach)), 1, "edge"
    )
    nearby = (
        np.lib.stride_tricks.sliding_window_view(by_stretch, 3)
        .min(1)
        .repeat(reach)[: len(ranks)]
    )
    return np.flatnonzero(
        (ranks == nearby) & (ranks != _NO_MERGE) & (ranks != np.roll(ranks, 1))
    )


def _drop_overlapping_merges(places: np.ndarray) -> np.ndarray:
    """Of adjacent places, as in a run of one letter, keep the first, the third and so on."""
    first_of_run = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) > 1, places, 0)
    )
    return places[(places - first_of_run) & 1 == 0]


def encode_texts(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``ids``: what the ``tokenizers`` library makes of ``text`` without adding special tokens.

    The string of a special token inside a text becomes that token. A null or empty text has no ids.
    Each row is encoded on its own, repeated or not, and nothing is shuffled.
    """
    return docs.withColumn(
        "ids", apply_batched(tokenizer.encode, text_of(), "array<int>")
    )


def decode_ids(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``decoded``: the text of ``ids``, with special tokens spelt out and word ends as spaces.

    Null and unknown ids are skipped, a null list gives '', and bytes that aren't UTF-8 become U+FFFD.
    """
    return encoded.withColumn(
        "decoded",
        apply_batched(tokenizer.decode, F.col("ids"), "string", BATCH_BYTES // 4),
    )


def round_trip(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """:func:`encode_texts` and then :func:`decode_ids` in one pass, which shows whether a tokenizer loses anything.

    A null or empty text has no ``ids`` and is ``decoded`` as ''. Each row is handled on its own and whole,
    repeated or not, and its other columns are kept.
    """

    def there_and_back(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    return with_fields(
        docs, apply_batched(there_and_back, text_of(), "ids array<int>, decoded string")
    )
