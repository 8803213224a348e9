"""Compute text quality statistics: word, symbol, line and repetition counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from billferry.llm.batches import (
    apply_batched,
    dictionary_encode_lists,
    dictionary_encode_words,
)
from billferry.llm.documents import text_of, with_fields

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside any run of three words that the text has twice or more",
    "n_distinct_words": "different words",
    "n_upper_words": "words with capital letters and no small ones",
    "n_nonletters": "code points in words that are neither letters nor marks",
    "n_digits": "decimal digits",
    "n_lines": "lines with a word",
}


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 31-bit codes, numbering them from 0 in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 31 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. Codes must be numbered in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_trigram(row_ids: np.ndarray, row_word_codes: np.ndarray) -> np.ndarray:
    # Each code belongs to a single text, so a trigram that crosses a text boundary is always unique.
    trigrams = _encode_pairs(
        _encode_pairs(row_word_codes[:-2], row_word_codes[1:-1]), row_word_codes[2:]
    )
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_covered = np.zeros(len(row_ids), bool)
    is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
    return is_covered


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    row_ids, word_codes, words = dictionary_encode_words(texts)
    row_word_codes = _encode_pairs(row_ids, word_codes)
    line_row_ids, line_codes, lines = dictionary_encode_lists(
        pc.split_pattern(texts, "\n")
    )
    has_word = ~pc.ascii_is_space(lines).to_numpy(zero_copy_only=False)[line_codes]

    def sum_over_words(values_by_code: pa.Array) -> np.ndarray:
        return np.bincount(
            row_ids,
            values_by_code.to_numpy(zero_copy_only=False)[word_codes],
            len(texts),
        )

    counts = {
        "n_words": np.bincount(row_ids, minlength=len(texts)),
        "word_chars": sum_over_words(pc.utf8_length(words)),
        "n_symbols": sum_over_words(pc.count_substring_regex(words, "[#*$%&|<>]")),
        "n_dup_lines": np.bincount(
            line_row_ids,
            has_word & ~_is_first_occurrence(_encode_pairs(line_row_ids, line_codes)),
            len(texts),
        ),
        "n_repeat_words": np.bincount(
            row_ids, _in_repeated_trigram(row_ids, row_word_codes), len(texts)
        ),
        "n_distinct_words": np.bincount(
            row_ids, _is_first_occurrence(row_word_codes), len(texts)
        ),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(words)),
        "n_nonletters": sum_over_words(pc.count_substring_regex(words, r"[^\pL\pM]")),
        "n_digits": sum_over_words(pc.count_substring_regex(words, r"\p{Nd}")),
        "n_lines": np.bincount(line_row_ids, has_word, len(texts)),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in STATISTICS], list(STATISTICS)
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the exact counts in ``STATISTICS`` as bigint columns. All are 0 for a null or empty text."""
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return with_fields(docs, apply_batched(_compute_statistics, text_of(), schema))
