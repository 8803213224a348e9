"""A HAT-trie for counting short sequences of word ids in batches (Askitis and Sinha, 2007).

Each trie node range-partitions ids across its children. A child starts as a small hash table and *bursts* when
full: it splits its range or, if one id accounts for most of its keys, moves that id to a dedicated node one
level down. This keeps tables small enough for the CPU cache, however skewed the first word is. Keys are passed
as the columns of an array with one row per trie level.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from billferry.llm.batches import lengths_to_offsets

ID = np.uint32


class _Container:
    """An open-addressing hash table for the keys in one id range. No slots are allocated while it is empty."""

    def __init__(self, width: int, limit: int) -> None:
        self._width = width
        self._bits = (2 * limit - 1).bit_length()
        self._clear(0)

    def _clear(self, capacity: int) -> None:
        self._keys, self._counts, self.size = (
            np.zeros((self._width, capacity), ID),
            np.zeros(capacity, np.int64),
            0,
        )

    @property
    def room(self) -> int:
        """The number of keys that can be inserted in one batch, even if all are new."""
        return -(-3 << self._bits >> 2) - self.size

    @property
    def reuse(self) -> float:
        """The mean number of occurrences per key."""
        return self._counts.sum() / self.size

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for at most :attr:`room` keys, which may include duplicates."""
        if not self.size:
            self._clear(1 << self._bits)
        hashes = np.zeros(len(counts), np.uint64)
        for ids in keys:
            hashes = (hashes ^ hashes >> 29 ^ ids) * np.uint64(0x9E3779B97F4A7C15)
        slots = (hashes >> 64 - self._bits).view(np.int64)
        for probe in count(1):
            self._claim(np.flatnonzero(self._counts[slots] == 0), slots, keys)
            is_match = (self._keys.take(slots, 1) == keys).all(0)
            np.add.at(self._counts, slots, counts * is_match)
            misses = np.flatnonzero(~is_match)
            if not len(misses):
                return
            keys = keys.take(misses, 1)
            counts = counts[misses]
            slots = (slots[misses] + probe) & len(self._counts) - 1

    def _claim(
        self, candidates: np.ndarray, slots: np.ndarray, keys: np.ndarray
    ) -> None:
        """Assign each empty slot to one of the candidate keys probing it."""
        target_slots = slots[candidates]
        self._counts[target_slots] = candidates
        selected = candidates[self._counts[target_slots] == candidates]
        assigned_slots = slots[selected]
        self._counts[assigned_slots] = 0
        for stored_ids, ids in zip(self._keys, keys, strict=True):
            stored_ids[assigned_slots] = ids[selected]
        self.size += len(selected)

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Remove and return all keys and their counts."""
        occupied = np.flatnonzero(self._counts != 0)
        entries = self._keys.take(occupied, 1), self._counts[occupied]
        self._clear(0)
        return entries


class _Node:
    """A trie node. Child ``n`` covers ids from ``_firsts[n]`` up to the next child's; a child node covers one id."""

    def __init__(self, width: int, limit: int) -> None:
        self._width, self._limit = width, limit
        self._firsts = [0]
        self._children = [_Container(width, limit)]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Route keys to their children, requeuing any overflow and the contents of burst containers."""
        pending = [(keys, counts)]
        while pending:
            keys, counts = pending.pop()
            child_indices = np.searchsorted(
                np.array(self._firsts[1:], ID), keys[0], "right"
            )
            order = np.argsort(
                child_indices.astype(np.min_scalar_type(len(self._children))),
                kind="stable",
            )
            bounds = lengths_to_offsets(np.bincount(child_indices))
            # Iterate in reverse because a burst shifts the indices of later children.
            for child_idx in np.flatnonzero(np.diff(bounds))[::-1]:
                child = self._children[child_idx]
                key_indices = order[bounds[child_idx] : bounds[child_idx + 1]]
                if isinstance(child, _Node):
                    child.add(keys[1:].take(key_indices, 1), counts[key_indices])
                    continue
                while len(key_indices) and child.size <= self._limit:
                    batch, key_indices = np.split(key_indices, [child.room])
                    child.add(keys.take(batch, 1), counts[batch])
                if child.size > self._limit:
                    pending += [
                        (keys.take(key_indices, 1), counts[key_indices]),
                        self._burst(child_idx),
                    ]

    def _burst(self, child_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Split a container at its median id, and return its keys and counts for reinsertion."""
        keys, counts = self._children[child_idx].drain()
        median_id = int(np.partition(keys[0], len(counts) // 2)[len(counts) // 2])
        new_children = [_Container(self._width, self._limit)]
        if 2 * np.count_nonzero(keys[0] == median_id) > len(counts):
            new_children.insert(0, _Node(self._width - 1, self._limit))
        self._children[child_idx + 1 : child_idx + 1] = new_children
        self._firsts[child_idx + 1 : child_idx + 1] = range(
            median_id, median_id + len(new_children)
        )
        return keys, counts

    def containers(
        self, prefix: tuple[int, ...] = ()
    ) -> Iterator[tuple[tuple[int, ...], _Container]]:
        """Yield (key prefix, container) for each non-empty container under this node."""
        for first_id, child in zip(self._firsts, self._children, strict=True):
            if isinstance(child, _Node):
                yield from child.containers((*prefix, first_id))
            elif child.size:
                yield prefix, child


class HatTrie:
    """A counter for keys of ``width`` ids. Containers burst when they exceed ``container_keys`` distinct keys."""

    def __init__(self, width: int, container_keys: int) -> None:
        self._root = _Node(width, container_keys)

    def __len__(self) -> int:
        return sum(container.size for _, container in self._root.containers())

    def add(self, keys: np.ndarray) -> None:
        """Increment the count of each key, given as one column of ``keys``."""
        self._root.add(keys, np.ones(keys.shape[1], np.int64))

    def spill(self, keep: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Evict whole containers, yielding (keys, counts), until at most ``keep`` keys remain.

        Containers with the fewest occurrences per key go first, since they benefit least from further aggregation.
        """
        remaining = len(self)
        for prefix, container in sorted(
            self._root.containers(), key=lambda item: item[1].reuse
        ):
            if remaining <= keep:
                return
            remaining -= container.size
            keys, counts = container.drain()
            yield np.vstack(
                [*(np.full(len(counts), word_id, ID) for word_id in prefix), keys]
            ), counts
