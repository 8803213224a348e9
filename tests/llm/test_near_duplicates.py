"""Tests for ProbMinHash and near-duplicate clustering against exact all-pairs similarity."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from billferry import workspace
from billferry.llm.batches import scramble
from billferry.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from billferry.llm.probminhash import Shingles, link_similar, signatures
from billferry.operators.skew import SKEW_THRESHOLD_SETTING
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    preserves_conflicting_columns,
    words,
)
from tests.support import get_final_plan, rows_of


def count_shingles(text, size):
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    )


def reference_similarity(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            other_count * max(Fraction(c, a), Fraction(d, b))
            for (c, d), other_count in weight_pairs.items()
        )
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def brute_force_clusters(texts, shingle_size=5):
    counts, cluster_ids = [count_shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and reference_similarity(
            counts[a], counts[b]
        ) >= Fraction(4, 5):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_edits(tokens, n_edits, seed):
    positions = Random(seed).sample(range(len(tokens)), n_edits)
    return " ".join(
        f"edit{seed}" if pos in positions else token for pos, token in enumerate(tokens)
    )


def test_early_termination_does_not_change_signatures():
    shingles = Shingles.of(pa.array(["", "a a a b c", " ".join(words(300, 0))]), 1)
    size = 16
    bits = scramble(shingles.hash | np.arange(1, 600, dtype=np.uint64)[:, None] << 42)
    arrival_times = -np.log(((bits >> 32) + 0.5) / 2**32).cumsum(0) / shingles.share
    slots = shingles.row * size + ((bits & 0xFFFFFFFF) * size >> 32).astype(int)
    expected = [
        shingles.hash[np.where(slots == slot, arrival_times, np.inf).min(0).argmin()]
        for slot in range(3 * size)
    ]
    assert signatures(shingles, size).ravel().tolist() == expected


def test_signature_match_rate_approximates_weighted_similarity():
    texts = ["a a a a a a b c", "a b b b c c d", "a b c", "c d e f"]
    components = signatures(Shingles.of(pa.array(texts), 1), 4_000)
    for a, b in combinations(range(len(texts)), 2):
        exact = reference_similarity(
            count_shingles(texts[a], 1), count_shingles(texts[b], 1)
        )
        assert np.mean(components[a] == components[b]) == pytest.approx(
            float(exact), abs=0.03
        )


@pytest.mark.parametrize("seed", range(10))
def test_link_similar_matches_brute_force(seed):
    rng = Random(seed)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randrange(12))) for _ in range(30)]
    actual = link_similar(
        Shingles.of(pa.array(texts), 1), np.ones(len(texts), bool), 0.8
    )
    assert actual.tolist() == brute_force_clusters(texts, 1)


def test_link_tile_merges_clusters_through_any_member():
    first, second, third, fourth = (" ".join(words(30, seed)) for seed in range(4))
    rows = [
        (9, third),
        (5, first),
        (9, second),
        (5, second),
        (9, second),
        (7, fourth),
        (2, first),
    ]
    tile = pa.Table.from_pylist(
        [{"node": node, "text": text, "is_probe": True} for node, text in rows]
    )
    assert SimilarityConfig().link_tile(tile).to_pydict() == {
        "high": [5, 9],
        "low": [2, 2],
    }


@pytest.mark.parametrize(
    ("block_bytes", "heavy_rows"), [(1 << 20, "500000"), (20_000, "20")]
)
def test_clusters_match_brute_force(frame, configure, block_bytes, heavy_rows):
    configure({SKEW_THRESHOLD_SETTING: heavy_rows})
    variants = [apply_edits(words(200, 1), seed % 9, seed) for seed in range(60)]
    outlier_pairs = [
        apply_edits(apply_edits(words(200, 1), 9, seed // 2).split(), 1, seed)
        for seed in range(200, 212)
    ]
    chain = [" ".join(words(400, 2)[start : start + 100]) for start in range(0, 200, 8)]
    shared_prefix = [
        " ".join(words(80, 3) + words(seed - 10, seed)) for seed in range(10, 60)
    ]
    at_threshold = [
        " ".join(words(count, seed))
        for count, seed in ((44, 4), (54, 4), (44, 5), (55, 5))
    ]
    texts = [
        *variants,
        *outlier_pairs,
        *chain,
        *shared_prefix,
        *at_threshold,
        *["the same old text"] * 70,
    ]
    Random(0).shuffle(texts)
    clusters_df = near_duplicate_classes(
        frame(DOCS_SCHEMA, *enumerate(texts)), SimilarityConfig(block_bytes=block_bytes)
    )
    assert sorted(rows_of(clusters_df)) == [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in enumerate(brute_force_clusters(texts))
    ]


def measure_clustering(docs_df, **config_kwargs):
    """Return the size of each cluster and the total number of rows sent to tiles."""
    tile_row_count = docs_df.sparkSession.sparkContext.accumulator(0)

    class CountingConfig(SimilarityConfig):
        def link_tile(self, tile):
            tile_row_count.add(len(tile))
            return super().link_tile(tile)

    return (
        dict(
            rows_of(
                near_duplicate_classes(docs_df, CountingConfig(**config_kwargs))
                .groupBy("class_id")
                .count()
            )
        ),
        tile_row_count.value,
    )


@pytest.mark.parametrize(
    ("copies", "outsiders", "block_bytes"), [(8_000, 1, 1 << 20), (2_000, 6, 40_000)]
)
def test_tile_rows_are_bounded_for_cluster_preceded_by_outliers(
    frame, copies, outsiders, block_bytes
):
    tokens = words(100, 0)
    # Each outlier is about 75% similar to the cluster: enough to share its LSH buckets, but below the match threshold.
    outliers = [
        [
            f"far{n}" if pos % 30 == 10 + 3 * n else word
            for pos, word in enumerate(tokens)
        ]
        for n in range(6)
    ]
    texts = map(
        " ".join, outliers[:outsiders] + [[*tokens, f"copy{i}"] for i in range(copies)]
    )
    cluster_sizes, tile_row_count = measure_clustering(
        frame(DOCS_SCHEMA, *enumerate(texts)), block_bytes=block_bytes
    )
    assert cluster_sizes == {**dict.fromkeys(range(outsiders), 1), outsiders: copies}
    assert tile_row_count < 3 * copies


def test_tile_rows_are_bounded_for_long_near_duplicate_chain(frame):
    tokens = words(4_900, 0)
    chain = [" ".join(tokens[start : start + 100]) for start in range(0, 4_800, 8)]
    Random(0).shuffle(chain)
    cluster_sizes, tile_row_count = measure_clustering(
        frame(DOCS_SCHEMA, *enumerate(chain)), block_bytes=20_000
    )
    assert cluster_sizes == {0: len(chain)}
    # The chain spans 62 blocks, so comparing all blocks in both directions would send each text to tiles 124 times.
    assert tile_row_count < 20 * len(chain)


def test_only_skewed_keys_are_broadcast(frame, configure, monkeypatch):
    configure({SKEW_THRESHOLD_SETTING: "20"})
    plans, original_store = [], workspace._store

    def store_and_capture_plan(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, *args, **kwargs)

    monkeypatch.setattr(workspace, "_store", store_and_capture_plan)
    # Synthetic data: near duplicates preceded by one outlier, which forces them through every clustering step.
    tokens = words(100, 0)
    outlier = ["far" if pos % 30 == 10 else word for pos, word in enumerate(tokens)]
    texts = map(" ".join, [outlier, *([*tokens, f"copy{i}"] for i in range(60))])
    deduped_df = drop_near_duplicates(
        frame(DOCS_SCHEMA, *enumerate(texts)), SimilarityConfig(block_bytes=40_000)
    )
    plans.append(get_final_plan(deduped_df))
    broadcast_joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "Broadcast" in line and "Join" in line
    ]
    # A skewed key is broadcast as its hash, and as one total for each slice it is split into.
    assert (
        broadcast_joins
        and [
            line
            for line in broadcast_joins
            if "_heavy_hash" not in line and "_slice" not in line
        ]
        == []
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1]


def test_small_tables_do_not_write_one_file_per_shuffle_partition(
    spark, frame, configure, monkeypatch
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    file_counts, original_store = [], workspace._store

    def store_and_count_files(df, *args, **kwargs):
        stored_df, path = original_store(df, *args, **kwargs)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df, path

    monkeypatch.setattr(workspace, "_store", store_and_count_files)
    # Synthetic data: near duplicates preceded by one outlier (to exercise every step), plus exact duplicates.
    tokens = words(100, 0)
    outlier = ["far" if pos % 30 == 10 else word for pos, word in enumerate(tokens)]
    texts = map(
        " ".join,
        [outlier, *([*tokens, f"copy{i}"] for i in range(200)), *[words(30, 1)] * 100],
    )
    clusters_df = near_duplicate_classes(
        frame(DOCS_SCHEMA, *enumerate(texts)), SimilarityConfig(block_bytes=40_000)
    )
    cluster_ids = [0] + [1] * 200 + [201] * 100
    assert sorted(rows_of(clusters_df)) == [
        (doc_id, min_id, doc_id == min_id) for doc_id, min_id in enumerate(cluster_ids)
    ]
    # Only the edges from the first tiles may be written by more tasks than there are cores.
    assert (
        file_counts
        and sum(count > spark.sparkContext.defaultParallelism for count in file_counts)
        <= 1
    )


def test_deduplicates_edge_case_rows(awkward_docs):
    deduped_df = drop_near_duplicates(awkward_docs)
    blank_duplicates = {(1, ""), (2, " \n\t ")}
    assert Counter(rows_of(deduped_df.select("doc_id", "text"))) == Counter(
        set(make_edge_case_rows()) - blank_duplicates
    )
    assert deduped_df.columns == awkward_docs.columns and preserves_conflicting_columns(
        deduped_df
    )


def test_config_rejects_too_few_bands_for_threshold():
    assert SimilarityConfig().shared_bands == 10
    with pytest.raises(ValueError, match="more bands"):
        SimilarityConfig(threshold=0.3)


def test_empty_input_returns_no_rows(no_docs):
    assert rows_of(near_duplicate_classes(no_docs)) == []
