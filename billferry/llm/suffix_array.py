"""Blockwise suffix sorting with a difference cover (Karkkainen, 2007).

The full suffix array is never materialized: splitters partition the suffixes into buckets, which are sorted one at
a time. Suffixes are compared by their first ``PERIOD`` bytes only. For any two positions there is a shift
smaller than the period that maps both into a small sample of positions, so remaining ties are broken by looking
up two precomputed ranks, regardless of the length of the common prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

from billferry.llm.batches import scramble

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 64
DIFFERENCE_COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])

WORD_BYTES = 8

_IS_SAMPLED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IS_SAMPLED) - 1
_SAMPLED_AFTER = _IS_SAMPLED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_COMMON_SHIFT = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :]).argmax(2)

_SAMPLES_PER_SPLITTER = 32


def _refine_ties(
    order: np.ndarray,
    is_group_start: np.ndarray,
    key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> bool:
    """Sort each group of tied suffixes in place by a secondary key. Return False if there were no ties.

    ``is_group_start`` marks where each group starts in ``order``. ``key_fn`` receives the tied positions and group ids.
    """
    tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    if not len(tied):
        return False
    group_ids = np.cumsum(is_group_start[tied]) - 1
    keys = key_fn(order[tied], group_ids)
    is_split = np.zeros(group_ids[-1] + 1, bool)
    is_split[
        group_ids[1:][(keys[1:] != keys[:-1]) & (group_ids[1:] == group_ids[:-1])]
    ] = True
    split_indices = np.flatnonzero(is_split[group_ids])
    sorted_indices = split_indices[
        np.lexsort((keys[split_indices], group_ids[split_indices]))
    ]
    order[tied[split_indices]] = order[tied[sorted_indices]]
    is_group_start[tied[split_indices[1:]]] |= (
        keys[sorted_indices[1:]] != keys[sorted_indices[:-1]]
    )
    return True


class SuffixSorter:
    """Sorts a text's suffixes using the ranks of a sample, which take 9/64 of the memory of a full suffix array."""

    def __init__(self, text: np.ndarray) -> None:
        self._size = len(text)
        self._padded = np.append(text, np.zeros(PERIOD + WORD_BYTES, np.uint8))
        self._words = np.ndarray(self._size + PERIOD, ">u8", self._padded, strides=1)
        self._ranks = np.zeros(
            (self._size // PERIOD + 1) * len(DIFFERENCE_COVER), np.int32
        )

        sample = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order, is_group_start = self._sort_by_prefix(sample[sample < self._size])
        # A sampled position plus a multiple of the period is also sampled, so prefix doubling needs only the sample.
        depth, has_ties = PERIOD, True
        while has_ties:
            self._ranks[self._sample_index(order)] = np.cumsum(is_group_start)
            has_ties = _refine_ties(
                order, is_group_start, partial(self._rank_after, depth)
            )
            depth = 2 * depth

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = 1 << 15
    ) -> Iterator[np.ndarray]:
        """Yield the sorted suffixes at ``starts`` in buckets of about ``bucket_size``. Equal first words share a bucket."""
        sampled_words = np.sort(
            self._word_after(0, starts[:: max(1, bucket_size // _SAMPLES_PER_SPLITTER)])
        )
        splitters = np.unique(
            sampled_words[_SAMPLES_PER_SPLITTER::_SAMPLES_PER_SPLITTER]
        )
        bucket_ids = np.searchsorted(splitters, self._word_after(0, starts)).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket in range(len(splitters) + 1):
            order, is_group_start = self._sort_by_prefix(starts[bucket_ids == bucket])
            while _refine_ties(order, is_group_start, self._side_of_pivot):
                pass
            yield order

    def repeated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the sorted ``starts`` whose next ``length`` bytes (at least ``WORD_BYTES``) match another start's."""
        substrings = np.ndarray(
            max(self._size - length + 1, 0), f"S{length}", self._padded, strides=1
        )
        is_repeated = np.zeros(self._size, bool)
        for order in self.sorted_buckets(starts):
            last_words = self._word_after(length - WORD_BYTES, order)
            candidates = np.flatnonzero(last_words[1:] == last_words[:-1])
            matches = candidates[
                substrings[order[candidates]] == substrings[order[candidates + 1]]
            ]
            is_repeated[order[matches]] = is_repeated[order[matches + 1]] = True
        return np.flatnonzero(is_repeated)

    def _sort_by_prefix(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_group_start = np.arange(len(positions)) == 0
        for depth in range(0, PERIOD, WORD_BYTES):
            _refine_ties(positions, is_group_start, partial(self._word_after, depth))
        return positions, is_group_start

    def _side_of_pivot(
        self, positions: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        """Compare each suffix with its group's pivot, as one quicksort step vectorized across all groups."""
        group_sizes = np.bincount(group_ids)
        group_starts = np.cumsum(group_sizes) - group_sizes
        hashes = (scramble(positions[group_starts].astype(np.uint64)) >> 1).astype(
            np.int64
        )
        pivots = positions[group_starts + hashes % group_sizes][group_ids]
        shift = _COMMON_SHIFT[positions % PERIOD, pivots % PERIOD]
        return np.sign(
            self._rank_after(shift, positions) - self._rank_after(shift, pivots)
        ).astype(np.int8)

    def _word_after(
        self, depth: int, positions: np.ndarray, _group_ids: object = None
    ) -> np.ndarray:
        return self._words[positions + depth].astype(np.uint64)

    def _rank_after(
        self, depth: int | np.ndarray, positions: np.ndarray, _group_ids: object = None
    ) -> np.ndarray:
        """Return the ranks at sampled positions. Ranks past the end are negative, and lower for shorter suffixes."""
        shifted = positions + depth
        ranks = self._ranks.take(self._sample_index(shifted), mode="clip")
        return np.where(shifted < self._size, ranks, self._size - 1 - shifted)

    @staticmethod
    def _sample_index(positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        )
