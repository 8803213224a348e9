"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of the same size are assigned in bulk, since the best-fit bin remains the best fit until it cannot
hold another one. Runtime therefore depends on the number of distinct sizes and bins, not the number of items.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

# Relative tolerance of the binary search for the minimum capacity.
_CAPACITY_PRECISION = 1e-5


class BinAssignment(NamedTuple):
    """A number of equally sized items assigned to one bin."""

    size: int
    items: int
    bin: int


class _BinSpace(NamedTuple):
    free: int
    bin: int


class _Node(NamedTuple):
    """A node in an AVL tree of bins, ordered by remaining capacity."""

    left: _Node | None
    room: _BinSpace
    right: _Node | None
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, space: _BinSpace, right: _Node | None) -> _Node:
    return _Node(left, space, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, space: _BinSpace, right: _Node | None) -> _Node:
    """Build a node from subtrees whose heights differ by at most two, rotating to restore AVL balance."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(left.left) >= _height(inner):
            return _make_node(left.left, left.room, _make_node(inner, space, right))
        return _make_node(
            _make_node(left.left, left.room, inner.left),
            inner.room,
            _make_node(inner.right, space, right),
        )
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(right.right) >= _height(inner):
            return _make_node(_make_node(left, space, inner), right.room, right.right)
        return _make_node(
            _make_node(left, space, inner.left),
            inner.room,
            _make_node(inner.right, right.room, right.right),
        )
    return _make_node(left, space, right)


def _insert(node: _Node | None, space: _BinSpace) -> _Node:
    if not node:
        return _make_node(None, space, None)
    if space < node.room:
        return _rebalance(_insert(node.left, space), node.room, node.right)
    return _rebalance(node.left, node.room, _insert(node.right, space))


def _pop_best_fit(
    node: _Node | None, size: int
) -> tuple[_BinSpace | None, _Node | None]:
    """Return the bin with the least free space that fits ``size``, if any, and the tree with that bin removed."""
    if not node:
        return None, None
    if node.room.free < size:
        best_fit, right = _pop_best_fit(node.right, size)
        return best_fit, _rebalance(node.left, node.room, right)
    best_fit, left = _pop_best_fit(node.left, size)
    if best_fit:
        return best_fit, _rebalance(left, node.room, node.right)
    successor, right = _pop_best_fit(node.right, size)
    return node.room, _rebalance(left, successor, right) if successor else left


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int, max_bins: int
) -> list[BinAssignment] | None:
    """Pack items largest first, given a count per positive size. Return None if more than ``max_bins`` are needed.

    An item larger than the capacity gets its own bin. Each assignment either exhausts its size or more than
    halves its bin's free space, so there is at most one assignment per distinct size plus 64 per bin.
    """
    tree, num_bins, assignments = None, 0, []
    for size, remaining in sorted(size_counts.items(), reverse=True):
        while remaining:
            space, tree = _pop_best_fit(tree, size)
            if not space:
                if num_bins == max_bins:
                    return None
                space = _BinSpace(max(capacity, size), num_bins)
                num_bins = num_bins + 1
            assignments.append(
                BinAssignment(size, min(remaining, space.free // size), space.bin)
            )
            remaining -= assignments[-1].items
            tree = _insert(
                tree, _BinSpace(space.free - size * assignments[-1].items, space.bin)
            )
    return assignments


def pack_balanced_bins(
    size_counts: Mapping[int, int], num_bins: int
) -> list[BinAssignment]:
    """Pack items into ``num_bins`` bins at the minimum capacity found by binary search (Coffman et al., 1978)."""
    # No two bins in a best-fit packing can be merged into one, so twice the mean load is a safe upper bound.
    low = 0
    high = 2 * sum(size * count for size, count in size_counts.items()) // num_bins + 1
    while high - low > max(1, high * _CAPACITY_PRECISION):
        capacity = (low + high) // 2
        if best_fit_decreasing(size_counts, capacity, num_bins) is None:
            low = capacity
        else:
            high = capacity
    return best_fit_decreasing(size_counts, high, num_bins)
