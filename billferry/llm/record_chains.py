"""Distinguish real record boundaries from false positives inside records, without a sequential file scan.

Each file split lists its *candidates*: the offsets where a record appears to start, each with the offset of its
successor. The real records are those reachable from offset 0, found by pointer jumping at two levels. Each task
first resolves every candidate to its *exit*, the offset where its chain leaves the split. Spark then follows the
exits, about one row per split, in a number of iterations logarithmic in the number of splits per file.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.workspace import IterationStore


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each successor's index in the sorted ``offsets``, or the candidate's own index if it is absent."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not a candidate in the same split."""
    pointers = _successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def is_reachable_from(
    entry: int, offsets: np.ndarray, successors: np.ndarray
) -> np.ndarray:
    """Return a mask of the split's candidates that are reachable from the offset ``entry``."""
    pointers = _successor_indices(offsets, successors)
    is_reached = offsets == entry
    for _ in range(len(offsets).bit_length()):
        is_reached[pointers[is_reached]] = True
        pointers = pointers[pointers]
    return is_reached


def resolve_split_entries(splits: DataFrame) -> DataFrame:
    """Return (file, entry, exit) for each split visited by the record chain from the start of its file.

    ``splits`` must be materialized, with a ``file`` column and the arrays ``offsets`` and ``exits``. A chain ends
    at the first offset that is not a candidate, which in a well-formed file equals the file size.
    """
    candidates = splits.selectExpr(
        "file", "inline(arrays_zip(offsets, exits)) AS (entry, exit)"
    )
    entry_points = splits.selectExpr(
        "file", "explode(array_union(exits, array(0L))) AS entry"
    )
    hops = candidates.join(entry_points.distinct(), ["file", "entry"], "left_semi")
    hops = hops.selectExpr("*", "exit AS ahead", "entry = 0 AS is_reached")
    iteration_store = IterationStore()
    while True:
        # After n iterations, each entry points 2^n hops ahead, and those under 2^n hops from the start are reached.
        hops, metrics = iteration_store.store(
            hops, open=F.expr("count_if(entry = 0 AND ahead IS NOT NULL)")
        )
        if not metrics["open"]:
            return hops.filter("is_reached").select("file", "entry", "exit")
        next_hops = hops.selectExpr("file", "entry AS ahead", "ahead AS further")
        reachable = hops.filter("is_reached AND ahead > 0").selectExpr(
            "file", "ahead AS entry", "true AS arrives"
        )
        joined = hops.join(next_hops, ["file", "ahead"], "left").join(
            reachable, ["file", "entry"], "left"
        )
        hops = joined.selectExpr(
            "file",
            "entry",
            "exit",
            "further AS ahead",
            "nvl(arrives, is_reached) AS is_reached",
        )
