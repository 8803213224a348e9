"""Compute ProbMinHash signatures of weighted word shingles and the similarity they estimate (Ertl, 2020).

Each text is modeled as a frequency distribution over its shingles. The probability that two signatures match
in a given component equals the *probability Jaccard similarity* of the texts, which reduces to the
standard Jaccard similarity when no shingle repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from billferry.llm.batches import (
    dictionary_encode_words,
    lengths_to_offsets,
    ranges,
    scramble,
)

_SHINGLE_BITS = 42

# When few shingles remain active, each samples several arrivals per iteration, up to this total.
_ARRIVALS_PER_BATCH = 1 << 17

# Floating-point rounding can put a similarity that equals the threshold slightly below it.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles per text, sorted by ``row`` and ``hash``, with their relative frequency in ``share``."""

    texts: int
    row: np.ndarray
    hash: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Shingles:
        """Build shingles of ``shingle_size`` lowercased words. Shorter or empty texts yield a single shingle."""
        row, codes, vocabulary = dictionary_encode_words(texts)
        lowered = pc.utf8_lower(vocabulary).cast(pa.large_binary()).to_pylist()
        word_counts = np.bincount(row, minlength=len(texts))
        shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
        offsets = lengths_to_offsets(shingle_counts + shingle_size - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[ranges(offsets[:-1], word_counts)] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowered), np.uint64
        )[codes]

        window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for i in range(shingle_size):
            window_hashes = (
                window_hashes * np.uint64(0x9E3779B97F4A7C15)
                + padded[i : i + len(window_hashes)]
            )
        hashes = scramble(window_hashes[ranges(offsets[:-1], shingle_counts)]) >> (
            64 - _SHINGLE_BITS
        )
        rows = np.repeat(np.arange(len(texts), dtype=np.uint64), shingle_counts)
        keys, weights = np.unique(rows << _SHINGLE_BITS | hashes, return_counts=True)
        row = (keys >> _SHINGLE_BITS).astype(np.int64)
        return cls(
            len(texts),
            row,
            keys & ((1 << _SHINGLE_BITS) - 1),
            weights / shingle_counts[row],
        )


def signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a signature of ``size`` components per text, each holding the hash of its earliest-arriving shingle.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a random
    component. A shingle is pruned once its elapsed time exceeds every component minimum for its text, since it
    can no longer change the signature. Most shingles therefore sample one to three arrivals rather than ``size``.
    """
    min_times = np.full(shingles.texts * size, np.inf)
    components = np.zeros(len(min_times), np.uint64)
    row = shingles.row
    seed = shingles.hash
    rate = shingles.share
    elapsed, n_drawn = np.zeros(len(row)), 0
    while len(row):
        draws = max(1, min(n_drawn // 2, _ARRIVALS_PER_BATCH // len(row)))
        bits = scramble(
            seed
            | np.arange(n_drawn + 1, n_drawn + draws + 1, dtype=np.uint64)[:, None]
            << _SHINGLE_BITS
        )
        times = elapsed - np.log(((bits >> 32) + 0.5) / 2**32).cumsum(0) / rate
        slots = row * size + ((bits & 0xFFFFFFFF) * size >> 32).view(np.int64)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        draw_idx, shingle_idx = np.nonzero(min_times[slots] == times)
        components[slots[draw_idx, shingle_idx]] = seed[shingle_idx]

        active = np.flatnonzero(times[-1] < min_times.reshape(-1, size).max(1)[row])
        row = row[active]
        seed = seed[active]
        rate = rate[active]
        elapsed = times[-1, active]
        n_drawn = n_drawn + draws
    return components.reshape(-1, size)


def band_hashes(components: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute a 64-bit hash for each LSH band of each signature. Different bands collide only by chance."""
    hashes = np.arange(n_bands, dtype=np.uint64) << _SHINGLE_BITS
    for part in np.hsplit(components, components.shape[1] // n_bands):
        hashes = scramble(hashes + part)
    return hashes.view(np.int64)


def probability_jaccard(first: np.ndarray, second: np.ndarray) -> float:
    """Compute the exact probability Jaccard similarity of two texts from the weights of their common shingles."""
    order = np.argsort(first / second)
    first, second = first[order], second[order]
    # Relative to a given shingle, earlier shingles weigh more in the second text and later ones in the first.
    second_mass = 1 - second.sum() + np.cumsum(second)
    first_mass = 1 - np.cumsum(first)
    return float(np.sum(1 / (first_mass / first + second_mass / second)))


def link_similar(
    shingles: Shingles,
    is_probe: np.ndarray,
    threshold: float,
    initial_labels: np.ndarray | None = None,
) -> np.ndarray:
    """Label each text with the lowest row index in its connected component of the similarity graph.

    Only pairs that include a probe are compared. A pair is skipped if it is already connected or if its
    shared weights alone rule out a match. ``initial_labels`` supplies existing component labels to start from.
    """
    threshold -= ROUNDING_TOLERANCE
    codes = pa.array(shingles.hash).dictionary_encode().indices.to_numpy()
    shared = np.flatnonzero(np.bincount(codes)[codes] > 1)
    probe_lookup = np.zeros(len(codes))
    row = shingles.row[shared]
    codes = codes[shared]
    weights = shingles.share[shared]
    lengths = np.bincount(row, minlength=shingles.texts)
    starts = lengths_to_offsets(lengths)

    labels = (
        np.arange(shingles.texts) if initial_labels is None else initial_labels.copy()
    )
    is_candidate = np.bincount(row, weights, shingles.texts) >= threshold
    for probe in np.flatnonzero(is_probe & is_candidate):
        is_candidate[probe] = False
        candidates = np.flatnonzero(is_candidate & (labels != labels[probe]))
        if not len(candidates):
            continue
        probe_slice = slice(*starts[probe : probe + 2])
        entries = ranges(starts[candidates], lengths[candidates])
        probe_lookup[codes[probe_slice]] = weights[probe_slice]
        probe_weights = probe_lookup[codes[entries]]
        bounds = lengths_to_offsets(lengths[candidates])
        candidate_weights, probe_lookup[codes[probe_slice]] = (
            weights[entries] * (probe_weights > 0),
            0,
        )
        # Upper bound: the Jaccard similarity of two sets whose overlap fractions are the shared weights x and y.
        x = np.add.reduceat(probe_weights, bounds[:-1])
        y = np.add.reduceat(candidate_weights, bounds[:-1])
        for i in np.flatnonzero((x > 0) & (x * y >= threshold * (x + y - x * y))):
            low, high = sorted(labels[[probe, candidates[i]]])
            common = bounds[i] + np.flatnonzero(
                probe_weights[bounds[i] : bounds[i + 1]]
            )
            if (
                low != high
                and probability_jaccard(
                    probe_weights[common], candidate_weights[common]
                )
                >= threshold
            ):
                labels[labels == high] = low
    return labels
