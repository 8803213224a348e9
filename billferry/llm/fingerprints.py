"""Fingerprint texts by their Lempel-Ziv phrases (Raff and Nicholas, 2017).

Texts are parsed with LZ78: each phrase is the shortest string that is not yet in the dictionary.
Texts that would compress well together have similar dictionaries. The fingerprint is a bottom-k
sketch of the phrase hashes, used to estimate the Jaccard similarity of two dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.llm.batches import (
    apply_batched,
    lengths_to_offsets,
    ranges,
    find_run_starts,
    scramble,
)
from billferry.llm.documents import text_of, unique_column_name

SIGNATURE_SIZE = 128

_TEXTS_PER_BATCH = 1_024


def parse_lz78_phrases(text: str, initial_phrases: Iterable[str] = ()) -> list[str]:
    """Return the text's LZ78 dictionary in insertion order, seeded with ``initial_phrases``."""
    seen = dict.fromkeys(initial_phrases)
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen[phrase] = None
            phrase = ""
    return list(seen)


def _hash_phrases(chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash contiguous phrases in one vectorized pass, using each character and its position in the phrase."""
    offsets = lengths_to_offsets(lengths)
    packed = (
        ranges(np.ones_like(lengths), lengths).astype(np.uint64) << 32
        | chars[: offsets[-1]]
    )
    return (scramble(np.add.reduceat(scramble(packed), offsets[:-1])) >> 33).astype(
        np.int32
    )


def _iter_bottom_k_hashes(texts: Iterable[str], size: int) -> Iterator[np.ndarray]:
    """Yield each text's signature, reusing the parsed prefix shared with the previous text (e.g. an older version)."""
    prev_chars = np.empty(0, np.uint32)
    dictionary = []
    offsets = np.zeros(1, np.int64)
    hashes = np.empty(0, np.int32)
    for text in texts:
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        prefix_length = np.append(
            chars[: len(prev_chars)] == prev_chars[: len(chars)], False
        ).argmin()
        num_reused = np.searchsorted(offsets, prefix_length, "right") - 1
        prev_chars, start = chars, offsets[num_reused]
        dictionary = parse_lz78_phrases(text[start:], dictionary[:num_reused])
        lengths = np.fromiter(
            map(len, dictionary[num_reused:]), np.int64, len(dictionary) - num_reused
        )
        offsets = np.append(offsets[:num_reused], start + lengths_to_offsets(lengths))
        hashes = np.append(hashes[:num_reused], _hash_phrases(chars[start:], lengths))
        sorted_hashes = np.sort(hashes)
        yield sorted_hashes[find_run_starts(sorted_hashes)[:size]]


def _compute_signatures(size: int, rows: pa.ListArray) -> pa.ListArray:
    texts = rows.flatten().dictionary_encode()
    sketches = pa.array(
        _iter_bottom_k_hashes((text.as_py() for text in texts.dictionary), size),
        pa.list_(pa.int32()),
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(rows.value_lengths().to_numpy()),
        sketches.take(texts.indices),
    )


def with_fingerprints(
    df: DataFrame, columns: Mapping[str, str] | None = None, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add fingerprint columns holding each text's ``size`` smallest phrase hashes, in ascending order.

    ``columns`` maps text columns to output columns, by default ``text`` to ``fingerprint``. Identical texts have
    identical fingerprints and are parsed once per batch, even across columns. A null or empty text has an empty
    fingerprint. All rows are preserved, and no shuffle is needed.
    """
    columns, tmp_col = columns or {"text": "fingerprint"}, unique_column_name(
        df, "signatures"
    )
    texts = F.array(*map(text_of, columns))
    df = df.withColumn(
        tmp_col,
        apply_batched(
            partial(_compute_signatures, size),
            texts,
            "array<array<int>>",
            _TEXTS_PER_BATCH,
        ),
    )
    return df.withColumns(
        {out_col: F.col(tmp_col)[i] for i, out_col in enumerate(columns.values())}
    ).drop(tmp_col)


def estimate_jaccard(
    first: Column | str, second: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Return the fraction of the union's bottom-k hashes found in both fingerprints, or 1 if both are empty."""
    bottom_k = F.slice(F.sort_array(F.array_union(first, second)), 1, size)
    intersection = F.array_intersect(bottom_k, F.array_intersect(first, second))
    return F.coalesce(F.try_divide(F.size(intersection), F.size(bottom_k)), F.lit(1.0))
