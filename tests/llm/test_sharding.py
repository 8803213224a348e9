"""Tests for best-fit-decreasing bin packing against a naive reference, and for shard assignment."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billferry.llm.best_fit import best_fit_decreasing, pack_balanced_bins
from billferry.llm.sharding import assign_shards, write_shards
from billferry.operators.skew import SKEW_THRESHOLD_SETTING
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    preserves_conflicting_columns,
)
from tests.support import rows_of


@settings(deadline=None)
@given(sizes=st.lists(st.integers(1, 60), max_size=80))
def test_best_fit_runs_match_per_item_packing(sizes):
    free_space, expected = [], []
    for size in sorted(sizes, reverse=True):
        if all(space < size for space in free_space):
            free_space.append(max(50, size))
        _, best_bin = min(
            (space, bin_index)
            for bin_index, space in enumerate(free_space)
            if space >= size
        )
        free_space[best_bin] -= size
        expected.append((size, best_bin))
    runs = best_fit_decreasing(Counter(sizes), 50, len(free_space))
    assert [(run.size, run.bin) for run in runs for _ in range(run.items)] == expected
    assert (
        not free_space
        or best_fit_decreasing(Counter(sizes), 50, len(free_space) - 1) is None
    )


def test_tree_stays_balanced_on_sorted_inserts():
    assert (
        len(best_fit_decreasing(dict.fromkeys(range(5_001, 10_001), 1), 10_000, 5_000))
        == 5_000
    )


def test_packs_large_item_counts_from_histogram():
    loads = Counter()
    for run in pack_balanced_bins(
        {size: 10**9 // size for size in range(20, 2_000, 7)}, 40
    ):
        loads[run.bin] += run.size * run.items
    assert len(loads) == 40 and max(loads.values()) < 1.001 * min(loads.values())


def test_skewed_group_is_isolated_and_other_shards_are_balanced(frame, configure):
    configure({SKEW_THRESHOLD_SETTING: "100"})
    rng = Random(0)
    texts = [f"{i % 500}" + "é" * Random(i % 500).randrange(900) for i in range(600)]
    texts += ["hot" * 300] * 300
    rng.shuffle(texts)
    texts_by_shard = defaultdict(list)
    for doc_id, size, shard, slot in sorted(
        rows_of(assign_shards(frame(DOCS_SCHEMA, *enumerate(texts)), 8))
    ):
        assert (size, slot) == (
            len(texts[doc_id].encode()) + 16,
            len(texts_by_shard[shard]),
        )
        texts_by_shard[shard].append(texts[doc_id])
    assert texts_by_shard.pop(0) == ["hot" * 300] * 300
    assert (
        sum(map(len, texts_by_shard.values())) == 600
        and sum(len(set(group)) for group in texts_by_shard.values()) == 500
    )
    loads = [
        sum(len(text.encode()) + 16 for text in texts_by_shard[shard])
        for shard in range(1, 8)
    ]
    assert max(loads) < 1.01 * min(loads)


def test_fixed_capacity_uses_fewest_shards(frame):
    docs = frame(DOCS_SCHEMA, *((size, "x" * (size - 16)) for size in (70, 60, 40, 30)))
    assert dict(
        rows_of(assign_shards(docs, 9, capacity=100).select("size", "shard"))
    ) == {70: 0, 60: 1, 40: 1, 30: 0}
    with pytest.raises(ValueError, match="don't fit"):
        assign_shards(docs, 1, capacity=100)


def test_edge_case_rows_get_unique_slots(spark, awkward_docs, tmp_path):
    assert preserves_conflicting_columns(
        assign_shards(awkward_docs.selectExpr("*", "'old' AS shard"), 3)
    )
    write_shards(awkward_docs, str(tmp_path / "shards"), 3)
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written) == Counter(
        make_edge_case_rows()
    )
    assert len({(row.shard, row.slot) for row in written}) == len(written)
    assert len({row.shard for row in written if not row.text}) == 1


def test_empty_input(no_docs):
    assert assign_shards(no_docs, 3).isEmpty()
