"""Gap-weighted subsequence kernel (Lodhi et al., 2002) over sentence windows.

Similarity is based on the four-symbol subsequences that two windows share, including across spaces. Each
skipped symbol discounts an occurrence, so a phrase stays similar to variants with inserted letters or spaces.
Occurrences that skip more than two symbols are pruned (Seewald and Kleedorfer, 2007).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from billferry.llm.batches import ranges

ORDER, SPAN, WIDTH = 4, 6, 14

# Symbol 0 pads windows that extend past their sentence and is excluded from all subsequences.
SYMBOLS = 48

# Symbol positions within a window for each possible subsequence occurrence.
_SUBSEQUENCE_INDICES = np.array(
    [
        indices
        for indices in combinations(range(WIDTH), ORDER)
        if indices[-1] - indices[0] < SPAN
    ]
)
_CHUNK_WINDOWS = 256


@dataclass(frozen=True)
class SubsequenceKernel:
    """Inner products of windows in subsequence feature space, weighted by ``decay`` per skipped symbol.

    The kernel is normalized so that a window of distinct symbols has an inner product of 1 with itself.
    """

    decay: float

    def _weight(self, span: np.ndarray | int) -> np.ndarray:
        squared_norm = np.sum(
            self.decay ** (2 * (np.ptp(_SUBSEQUENCE_INDICES, axis=1) + 1 - ORDER))
        )
        return np.float32(self.decay ** (span - ORDER) / np.sqrt(squared_norm))

    def _occurrences(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (window index, subsequence code, weight) arrays for all occurrences."""
        symbols = windows[:, _SUBSEQUENCE_INDICES]
        window_ids, pattern_ids = np.nonzero(symbols.all(2))
        codes = np.ravel_multi_index(
            symbols[window_ids, pattern_ids].T, (SYMBOLS,) * ORDER
        )
        return (
            window_ids,
            codes,
            self._weight(np.ptp(_SUBSEQUENCE_INDICES, axis=1) + 1)[pattern_ids],
        )

    def between(self, windows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between windows and landmarks."""
        landmark_occurrences = self._occurrences(landmarks)
        order = np.argsort(landmark_occurrences[1])
        landmark_ids, landmark_codes, landmark_weights = (
            array[order] for array in landmark_occurrences
        )
        products = np.zeros((len(windows), len(landmarks)), np.float32)
        for start in range(0, len(windows), _CHUNK_WINDOWS):
            window_ids, codes, weights = self._occurrences(
                windows[start : start + _CHUNK_WINDOWS]
            )
            match_starts = np.searchsorted(landmark_codes, codes)
            match_counts = (
                np.searchsorted(landmark_codes, codes, "right") - match_starts
            )
            match_indices = ranges(match_starts, match_counts)
            flat_indices = (
                np.repeat(start + window_ids, match_counts) * len(landmarks)
                + landmark_ids[match_indices]
            )
            np.add.at(
                products.ravel(),
                flat_indices,
                np.repeat(weights, match_counts) * landmark_weights[match_indices],
            )
        return products

    def combine(self, landmarks: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return a weighted sum of the landmarks' feature vectors, with one entry per possible subsequence."""
        landmark_ids, codes, weights = self._occurrences(landmarks)
        vector = np.zeros(SYMBOLS**ORDER, np.float32)
        np.add.at(
            vector, codes, (weights * coefficients[landmark_ids]).astype(np.float32)
        )
        return vector

    def slide(self, symbols: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Compute the inner product of each sliding window over ``symbols`` with a vector from :meth:`combine`.

        Each occurrence is looked up once for all windows that contain it, regardless of the number of landmarks.
        """
        padded = np.pad(symbols, (0, WIDTH + 2 * SPAN)).astype(np.intp)
        num_positions = len(symbols) + WIDTH
        pairs = {
            gap: padded[:-gap] * SYMBOLS + padded[gap:] for gap in range(1, SPAN - 2)
        }
        prefixes = {
            gap: pair[:num_positions] * SYMBOLS**2 for gap, pair in pairs.items()
        }
        products = np.zeros(len(symbols), np.float32)
        position_scores = np.zeros(num_positions, np.float32)
        for span in range(ORDER, SPAN + 1):
            for second, third in combinations(range(1, span - 1), 2):
                codes = (
                    prefixes[second]
                    + pairs[span - 1 - third][third : third + num_positions]
                )
                position_scores += self._weight(span) * vector.take(codes)
            # Near the end of a window, only occurrences up to the current span still fit.
            for offset in range(0 if span == SPAN else WIDTH - span, WIDTH - span + 1):
                products += position_scores[offset : offset + len(symbols)]
        return products
