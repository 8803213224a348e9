"""Encode texts as sentences of symbols and propagate text-level toxicity labels to those sentences.

All sentences of a clean text are clean. Sentences of a toxic text are toxic if they contain a fragment that explains
its label, and are unlabelled otherwise. A fragment is a short symbol n-gram, which may cross word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billferry.llm.batches import (
    max_by_group,
    lengths_to_offsets,
    ranges,
    get_string_buffers,
    find_run_starts,
    iter_batch_slices,
)
from billferry.llm.probminhash import Shingles
from billferry.llm.subsequence_kernel import SYMBOLS, WIDTH

# Symbols above SPACE encode letters. Rare letters are hashed into the last eight symbols.
SPACE, _SHARED = 1, 8

# The remaining character classes, which never appear in the encoded output.
_LINE_END = SYMBOLS
_STOP = SYMBOLS + 1
_IGNORED = SYMBOLS + 2

# Sentences are separated by a space, enough padding that no window overlaps both, and another space.
_SENTENCE_GAP = WIDTH + 1

_FRAGMENT_LENGTHS, _USES_PER_TEXT = (5, 7, 10), 8
_SLICE_BYTES = 1 << 16
_SHINGLE_WORDS, _SHINGLES_PER_TEXT = 4, 32


def is_original(texts: pa.Array) -> np.ndarray:
    """Return a mask that is False for near-duplicates of earlier texts, based on their lowest shingle hashes.

    Many near-duplicates of one toxic text would make its harmless words appear correlated with the label.
    """
    row_chunks = [np.empty(0, np.int64)]
    hash_chunks = [np.empty(0, np.uint64)]
    for batch_slice in iter_batch_slices(texts, _SLICE_BYTES):
        shingles = Shingles.of(texts[batch_slice], _SHINGLE_WORDS)
        counts = np.bincount(shingles.row)
        bottom_k = ranges(
            lengths_to_offsets(counts)[:-1], np.minimum(counts, _SHINGLES_PER_TEXT)
        )
        row_chunks.append(shingles.row[bottom_k] + batch_slice.start)
        hash_chunks.append(shingles.hash[bottom_k])
    row_ids = np.concatenate(row_chunks)
    first_seen = np.unique(np.concatenate(hash_chunks), return_index=True)[1]
    return 2 * np.bincount(row_ids[first_seen], minlength=len(texts)) > np.bincount(
        row_ids, minlength=len(texts)
    )


def _code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        str(get_string_buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    ).astype(np.intp)


def find_common_letters(texts: pa.Array) -> str:
    """Return the lowercase letters that are frequent enough to get a dedicated symbol."""
    counts = np.zeros(0x110000, np.int64)
    for batch_slice in iter_batch_slices(texts, _SLICE_BYTES):
        np.add.at(counts, _code_points(pc.utf8_lower(texts[batch_slice])), 1)
    letters = [code for code in np.flatnonzero(counts) if chr(code).isalpha()]
    return "".join(
        map(
            chr,
            sorted(letters, key=lambda code: -counts[code])[
                : SYMBOLS - _SHARED - SPACE - 1
            ],
        )
    )


def _classify_character(character: str, letters: str) -> int:
    if character.isalpha():
        lower = character.lower()[0]
        return (
            SPACE + 1 + letters.index(lower)
            if lower in letters
            else SYMBOLS - 1 - ord(lower) % _SHARED
        )
    if character.isspace():
        return _LINE_END if character == "\n" else SPACE
    return _STOP if character in ".!?" else _IGNORED


@dataclass(frozen=True)
class Sentences:
    """Concatenated sentences. Each one's windows start between consecutive ``bounds``; ``text`` is its source row."""

    symbols: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array, letters: str) -> Sentences:
        """Encode non-null texts, normalizing case and whitespace and joining three or more spaced-out letters."""
        code_points = _code_points(texts)
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        class_lookup = np.bincount(code_points).astype(bool).view(np.uint8)
        class_lookup[class_lookup != 0] = [
            _classify_character(chr(code), letters)
            for code in np.flatnonzero(class_lookup)
        ]
        classes = class_lookup.take(code_points)
        classes[1:][(classes[:-1] == _STOP) & (classes[1:] == SPACE)] = _LINE_END

        is_letter = (classes > SPACE) & (classes < SYMBOLS)
        nonletters = np.flatnonzero(~is_letter)
        next_letter = nonletters - np.arange(len(nonletters))
        first_letters = text_offsets - np.searchsorted(nonletters, text_offsets)
        # Number of separator symbols to insert before each letter and after the last one.
        gaps = np.zeros(len(classes) - len(nonletters) + 1, np.uint8)
        gaps[next_letter[classes[nonletters] == SPACE]] = 1
        gaps[next_letter[classes[nonletters] == _LINE_END]] = gaps[first_letters] = (
            _SENTENCE_GAP
        )
        spaced_out = np.flatnonzero(
            (gaps[:-3] > 0) & (gaps[1:-2] == 1) & (gaps[2:-1] == 1) & (gaps[3:] > 0)
        )
        gaps[spaced_out + 1] = gaps[spaced_out + 2] = 0

        after_gap = np.flatnonzero(gaps != 0)
        gap_widths = gaps[after_gap].astype(np.int64)
        gap_starts = after_gap + lengths_to_offsets(gap_widths)[:-1]
        symbols = np.ones(gap_starts[-1] + gap_widths[-1], np.uint8)
        symbols[ranges(gap_starts, gap_widths)] = 0
        symbols[symbols != 0] = classes[is_letter]
        symbols[gap_starts] = symbols[gap_starts + gap_widths - 1] = SPACE
        is_boundary = gap_widths == _SENTENCE_GAP
        text_ids = (
            np.searchsorted(first_letters, after_gap[is_boundary][:-1], "right") - 1
        )
        return cls(symbols, gap_starts[is_boundary] + 1, text_ids, len(texts))

    @classmethod
    def in_slices(cls, texts: pa.Array, letters: str) -> Iterator[Sentences]:
        """Encode texts in small batches so that intermediate arrays fit in the CPU cache."""
        return (
            cls.of(texts[batch_slice], letters)
            for batch_slice in iter_batch_slices(texts, _SLICE_BYTES)
        )

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum for each sentence, given one value per symbol position."""
        return np.maximum.reduceat(values, self.bounds)[:-1]

    def peaks(self, values: np.ndarray, threshold: float) -> np.ndarray:
        """Return the first position of the maximum in each sentence whose maximum exceeds ``threshold``."""
        positions = (
            np.flatnonzero(values[self.bounds[0] : self.bounds[-1]] > threshold)
            + self.bounds[0]
        )
        sentence_ids = np.searchsorted(self.bounds, positions, "right") - 1
        is_max = values[positions] == self.highest(values)[sentence_ids]
        return positions[is_max][find_run_starts(sentence_ids[is_max])]

    def windows(self, starts: np.ndarray) -> np.ndarray:
        """Return the windows at the given start positions, one per row."""
        return self.symbols[starts[:, None] + np.arange(WIDTH)]

    def fragments(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (position, code, text index) arrays for all fragments of ``length`` symbols within a sentence."""
        counts = np.maximum(np.diff(self.bounds) - (WIDTH - 1) - (length - 1), 0)
        codes = np.zeros(len(self.symbols) - length + 1, np.int64)
        for offset in range(length):
            codes *= SYMBOLS
            codes += self.symbols[offset : offset + len(codes)]
        positions = ranges(self.bounds[:-1] + WIDTH - 1, counts)
        return positions, codes[positions], np.repeat(self.text, counts)


def _count_fragment_occurrences(
    batch: Sentences, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (code, capped count) per fragment and text. Identical contexts, such as a repeated line, count once."""
    positions, codes, text_ids = batch.fragments(length)
    context = [
        batch.symbols[positions + offset]
        for offset in (-3, -2, -1, length, length + 1, length + 2)
    ]
    keys = np.stack(
        [np.ravel_multi_index(context, (SYMBOLS,) * len(context)), text_ids, codes]
    )
    keys = keys.take(np.lexsort(keys), 1)
    is_new = np.diff(keys, prepend=-1) != 0
    group_starts = np.flatnonzero(is_new[1:].any(0))
    return keys[-1, group_starts], np.minimum(
        np.add.reduceat(is_new.any(0), group_starts), _USES_PER_TEXT
    ).astype(np.uint8)


def _find_recurring_fragments(
    toxic: Sequence[Sentences], length: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the fragments found in at least two texts, their counts, and the total count over all fragments."""
    per_text_counts = [_count_fragment_occurrences(batch, length) for batch in toxic]
    all_codes = np.concatenate([batch_codes for batch_codes, _ in per_text_counts])
    all_codes.sort()
    duplicates = all_codes[1:][all_codes[1:] == all_codes[:-1]]
    codes = duplicates[find_run_starts(duplicates)]
    totals = np.zeros(len(codes) + 1)
    codes_with_sentinel = np.append(codes, -1)
    for batch_codes, counts in per_text_counts:
        indices = np.searchsorted(codes, batch_codes)
        np.add.at(
            totals,
            np.where(codes_with_sentinel[indices] == batch_codes, indices, -1),
            counts.astype(float),
        )
    return codes, totals[:-1], int(totals.sum())


def _find_toxic_fragments(
    toxic: Sequence[Sentences], clean: Sequence[Sentences], length: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the fragments of the given length that occur mostly in toxic texts, with their log-likelihood ratios.

    Fragments must occur in at least two texts and counts are capped per text, so no single text can skew the result.
    """
    codes, toxic_counts, toxic_total = _find_recurring_fragments(toxic, length)
    base_rate = (toxic_total + 1) / (
        toxic_total + sum(np.count_nonzero(batch.symbols) for batch in clean) + 2
    )
    counts, start = toxic_counts.copy(), 0
    # Scan clean texts incrementally, since most candidates are pruned after the first few.
    while start < len(clean):
        stop = start + min(start + 2, 8)
        clean_codes = pa.chunked_array(
            [batch.fragments(length)[1] for batch in clean[start:stop]]
        )
        counts += np.bincount(
            pc.index_in(clean_codes, pa.array(codes)).drop_null(), minlength=len(codes)
        )
        is_correlated = (toxic_counts + base_rate) / (counts + 1) > (
            1 + base_rate
        ) / 2 + 1e-9
        codes, toxic_counts, counts, start = (
            codes[is_correlated],
            toxic_counts[is_correlated],
            counts[is_correlated],
            stop,
        )
    toxic_rate = (toxic_counts + base_rate) / (counts + 1)
    return pa.array(codes), toxic_counts * np.log(toxic_rate / base_rate) + (
        counts - toxic_counts
    ) * np.log((1 - toxic_rate) / (1 - base_rate))


def extract_toxic_windows(
    toxic: Sequence[Sentences], clean: Sequence[Sentences]
) -> list[np.ndarray]:
    """Return the window around each toxic sentence's strongest evidence: full, word-cropped and fragment-cropped.

    A fragment is evidence if its association with the label is significant after multiple-testing correction and it
    has the top score in some toxic text, or if it reaches half that top score and twice the significance threshold.
    This excludes harmless words that merely co-occur with insults.
    """
    candidates = [
        _find_toxic_fragments(toxic, clean, length) for length in _FRAGMENT_LENGTHS
    ]
    codes, scores = pa.concat_arrays(
        [fragments for fragments, _ in candidates]
    ), np.concatenate([ratios for _, ratios in candidates])
    threshold = min(
        np.log1p(sum(len(batch.symbols) for batch in toxic)), scores.max(initial=0) / 2
    )
    codes, scores = codes.filter(scores >= threshold), scores[scores >= threshold]

    def find_matches(batch: Sentences) -> list[np.ndarray]:
        """Return (position, length, fragment index, text index) arrays for all matches, shortest fragments first."""
        matches = []
        for length in _FRAGMENT_LENGTHS:
            positions, batch_codes, text_ids = batch.fragments(length)
            fragment_ids = pc.index_in(batch_codes, codes).fill_null(-1).to_numpy()
            matches.append(
                np.stack(
                    [positions, np.full_like(positions, length), fragment_ids, text_ids]
                ).compress(fragment_ids >= 0, 1)
            )
        return list(np.hstack(matches))

    batch_matches = [find_matches(batch) for batch in toxic]
    is_evidence = np.zeros(len(codes), bool)
    for batch, (_, _, fragment_ids, text_ids) in zip(toxic, batch_matches, strict=True):
        max_scores = max_by_group(text_ids, scores[fragment_ids], batch.texts, 0)
        text_thresholds = np.minimum(
            max_scores, np.maximum(max_scores / 2, 2 * threshold)
        )
        is_evidence[fragment_ids[scores[fragment_ids] >= text_thresholds[text_ids]]] = (
            True
        )

    windows, lengths = [], []
    for batch, (positions, match_lengths, fragment_ids, _) in zip(
        toxic, batch_matches, strict=True
    ):
        starts = positions - (WIDTH - match_lengths) // 2
        match_scores = (scores * is_evidence)[fragment_ids]
        window_scores = max_by_group(starts, match_scores, len(batch.symbols), 0)
        peaks = batch.peaks(window_scores, 0)
        is_max = match_scores == window_scores[starts]
        windows.append(batch.windows(peaks))
        lengths.append(
            max_by_group(starts[is_max], match_lengths[is_max], len(batch.symbols), 0)[
                peaks
            ]
        )
    return _crop_windows(np.concatenate(windows), np.concatenate(lengths))


def _crop_windows(windows: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the windows unchanged, masked to the words overlapping the central fragment, and masked to the fragment."""
    columns = np.arange(WIDTH)
    first = (WIDTH - lengths[:, None]) // 2
    last = first + lengths[:, None] - 1
    is_space = windows == SPACE
    word_start = np.where(is_space & (columns <= first), columns, 0).max(
        1, keepdims=True
    )
    word_end = np.where(is_space & (columns >= last), columns, WIDTH).min(
        1, keepdims=True
    )
    crop_bounds = [(0, WIDTH), (word_start, word_end), (first, last)]
    return [
        windows * ((columns >= low) & (columns <= high)) for low, high in crop_bounds
    ]
