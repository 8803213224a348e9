"""Split texts into pre-tokens, the units within which byte-pair encoding (BPE) merges are applied."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from billferry.llm.batches import lengths_to_offsets, get_string_buffers

# Split patterns for the two supported tokenizer types: byte-level and lowercasing word-level.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Expected (normalizer, pre-tokenizer) configuration for each tokenizer type.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_BYTE_LEVEL_STEPS = (None, {**_BYTE_LEVEL_CONFIG, "use_regex": True})
_WORD_STEPS = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL_CONFIG, "use_regex": False},
        ],
    },
)

# Lookup table of bytes that may start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ASCII_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])

# Matches a chunk that is a single NFC pre-token: ASCII letters plus lowercase Latin-1 and Cyrillic letters.
_BARE_WORD = r"^ ?[A-Za-zß-öø-ÿа-џ]+$"


def expand_codes(codes: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each code with its items from ``lookup``, returning one flattened list per row."""
    items = lookup.take(codes.values)
    return pa.ListArray.from_arrays(items.offsets.take(codes.offsets), items.values)


def _split_distinct_chunks(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Split texts into dictionary-encoded chunks at guaranteed pre-token boundaries.

    A chunk starts at a space followed by a visible character, or at a comma or period after an ASCII letter.
    """
    data, offsets = get_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[before_punctuation[_IS_ASCII_LETTER[data[before_punctuation]]] + 1] = (
        True
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    ).dictionary_encode()
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds, offsets), chunks.indices
    ), chunks.dictionary.cast(pa.string())


class PreTokenizer:
    """Applies a tokenizer's normalization and splitting rules once per distinct chunk of text."""

    def __init__(self, config: Mapping, tokenizer: Tokenizer) -> None:
        steps = (config["normalizer"], config["pre_tokenizer"])
        if steps not in (_BYTE_LEVEL_STEPS, _WORD_STEPS):
            raise ValueError(
                "Only byte-level tokenizers and lower-casing word tokenizers are supported."
            )
        added_tokens = config["added_tokens"]
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            re.search("[ ,.]", token["content"]) or any(map(token.get, options))
            for token in added_tokens
        ):
            raise ValueError(
                "Added tokens must be literal strings without spaces, commas and full stops."
            )
        self._folds_case = steps == _WORD_STEPS
        pattern = _WORD_PATTERN if self._folds_case else _BYTE_LEVEL_PATTERN
        self._pattern = regex.compile(pattern)
        self._ascii_pattern = re.compile(
            pattern.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9"), re.ASCII
        )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Return each text's pre-token codes and the dictionary of distinct pre-tokens they index."""
        chunk_codes, chunks = _split_distinct_chunks(texts)
        is_bare = pc.match_substring_regex(chunks, _BARE_WORD).to_numpy(
            zero_copy_only=False
        )
        bare_words = chunks.filter(is_bare)
        pretokens = []
        counts = np.ones(len(chunks), np.int32)
        for i, chunk in enumerate(chunks.filter(~is_bare).to_pylist(), len(bare_words)):
            parts = self._split_chunk(chunk)
            pretokens += parts
            counts[i] = len(parts)
        words = (
            pc.ascii_lower(pc.ascii_ltrim(bare_words, " "))
            if self._folds_case
            else bare_words
        )
        encoded = pa.concat_arrays(
            [words, pa.array(pretokens, pa.string())]
        ).dictionary_encode()
        indices = (
            np.where(is_bare, np.cumsum(is_bare), len(bare_words) + np.cumsum(~is_bare))
            - 1
        )
        codes_by_chunk = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), encoded.indices
        ).take(indices)
        return expand_codes(chunk_codes, codes_by_chunk), encoded.dictionary

    def _split_chunk(self, chunk: str) -> list[str]:
        if self._added.search(chunk):
            return self._split_unusual(chunk)
        if chunk.isascii():
            return self._ascii_pattern.findall(
                chunk.lower() if self._folds_case else chunk
            )
        # Python lowercases sigma based on its position in the word and may not know the newest Unicode characters.
        if (
            "Σ" in chunk
            or not unicodedata.is_normalized("NFC", chunk)
            or not chunk.replace("\n", "").isprintable()
        ):
            return self._split_unusual(chunk)
        return self._pattern.findall(chunk.lower() if self._folds_case else chunk)

    def _split_unusual(self, chunk: str) -> list[str]:
        """Split out added tokens and fall back to the tokenizer's own slower rules for the remaining text."""
        pretokens = []
        for i, part in enumerate(self._added.split(chunk)):
            if i % 2:
                pretokens.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._folds_case else part
                )
                pretokens += [
                    normalized[start:stop]
                    for _, (start, stop) in self._splitter.pre_tokenize_str(normalized)
                ]
        return pretokens
