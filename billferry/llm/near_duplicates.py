"""Find classes of near-duplicate documents with ProbMinHash, LSH banding and exact verification.

1. Identical texts are deduplicated, and each distinct text gets the band hashes of its signature.
2. Texts connected by shared LSH buckets form a candidate component (the ``family`` column). Each bucket links
   its members only to its minimum node.
3. Exact similarities are computed within each component, in tiles of bounded size. A tile emits one link per
   text, so pairs are never enumerated and the number of matches is never capped. In a large component, a text
   is assigned only to tiles where it shares a bucket with a text of another class.

Every table here grows with the corpus, and near duplicates compress so well that Spark would underestimate their
size. All joins between these tables are therefore shuffle joins, and the driver holds only counts and skewed keys.
Most tables contain only unresolved texts, so those counts determine how many tasks materialize each one.
Tiles use the session's full parallelism because their cost is not proportional to their row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.llm.batches import apply_batched, iter_batch_slices
from billferry.llm.documents import text_to_bytes, digest, row_key, text_of
from billferry.llm.probminhash import (
    ROUNDING_TOLERANCE,
    Shingles,
    band_hashes,
    link_similar,
    signatures,
)
from billferry.operators.graph import connected_components
from billferry.operators.ordered import Sum, with_running_aggregate
from billferry.operators.picking import first_per_key
from billferry.operators.rekeying import repoint
from billferry.operators.skew import KeySizes, narrowed, salted_join, hint_shuffle_join
from billferry.workspace import (
    IterationStore,
    materialize,
    materialize_with_metrics,
    materialized,
)

# Minimum size counted for each text, which also bounds the number of texts per block.
_MIN_TEXT_BYTES = 2_048

_BLOCK_ID_EXPR = "pmod(xxhash64(node, blocks), blocks)"

_salted_shuffle_join = partial(salted_join, shuffle=True)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their shingles of ``words`` words have a probability Jaccard similarity of at least
    ``threshold``. Signatures have ``bands`` bands of ``band_rows`` values. The false negative probability is at most
    ``miss_chance`` for a pair exactly at the threshold, and far lower for more similar pairs. ``block_bytes`` is the
    amount of text a verification task reads from each side; it does not affect results.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 42
    band_rows: int = 3
    miss_chance: float = 1e-4
    block_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.words < 1 or self.shared_bands < 1:
            raise ValueError(
                "Pairs at this threshold need more bands, or fewer rows in each."
            )

    @property
    def shared_bands(self) -> int:
        """The minimum number of bands that near duplicates share, except with probability up to ``miss_chance``."""
        p_match = self.threshold**self.band_rows
        bands = self.bands
        binomial_pmf = (
            comb(bands, count) * p_match**count * (1 - p_match) ** (bands - count)
            for count in range(bands)
        )
        return sum(
            probability <= self.miss_chance for probability in accumulate(binomial_pmf)
        )

    def hash_bands(self, texts: pa.Array) -> pa.Array:
        """Compute the LSH band hashes of each text."""
        hashes = band_hashes(
            signatures(Shingles.of(texts, self.words), self.bands * self.band_rows),
            self.bands,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.bands, hashes.ravel()
        )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode (family, node, text) rows into one (family, node, shingle, share) row per distinct shingle."""
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            shingles = Shingles.of(rows["text"], self.words)
            keys = rows.select(["family", "node"]).take(shingles.row)
            yield keys.append_column(
                "shingle", shingles.hash.view(np.int64)
            ).append_column("share", shingles.share)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return (high, low) links from each node to the minimum node reachable by verified matches in the tile.

        A node may represent an entire class, in which case its texts share one link and are not compared to each other.
        """
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        shingles = Shingles.of(tile["text"].combine_chunks(), self.words)
        first_rows = np.searchsorted(nodes, nodes)
        roots = nodes[
            link_similar(
                shingles, tile["is_probe"].to_numpy(), self.threshold, first_rows
            )
        ]
        return pa.table({"high": nodes, "low": roots}).filter(
            (nodes != roots) & (first_rows == np.arange(len(nodes)))
        )


@dataclass(frozen=True)
class _CorpusStats:
    """The number of ``texts``, an upper bound on their LSH bucket ``entries``, and their total ``text_bytes``."""

    texts: int
    entries: int
    text_bytes: int


def _measured(
    texts: DataFrame, config: SimilarityConfig, bytes_column: str | None = None
) -> tuple[DataFrame, _CorpusStats]:
    """Materialize texts and collect size statistics during the write. Without ``bytes_column``, the byte count is 0."""
    stored, metrics = materialize_with_metrics(
        texts, texts=F.count("*"), text_bytes=F.sum(bytes_column or F.lit(0))
    )
    return stored, _CorpusStats(
        metrics["texts"], metrics["texts"] * config.bands, metrics["text_bytes"] or 0
    )


def _assign_lsh_buckets(
    distinct_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, bands) for each candidate text, where ``bands`` lists the buckets to search in ascending order.

    Near duplicates match in ``shared_bands`` bands, so they still share a bucket if each skips its
    ``shared_bands - 1`` largest buckets. This empties out buckets caused only by shared boilerplate.
    """
    entries = distinct_texts.select("node", F.explode("bands").alias("band"))
    bucket_sizes = (
        entries.groupBy("band").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    bands_by_size = F.sort_array(F.collect_list(F.struct("crowd", "band")))[
        "band"
    ].alias("bands")
    candidates = (
        _salted_shuffle_join(
            entries, bucket_sizes, "band", spread_by="node", how="inner"
        )
        .groupBy("node")
        .agg(bands_by_size)
    )
    rarest = F.slice("bands", 1, F.size("bands") - config.shared_bands + 1)
    return candidates.filter(F.size("bands") >= config.shared_bands).select(
        "node", F.sort_array(rarest).alias("bands")
    )


def _find_candidate_components(buckets: DataFrame, stats: _CorpusStats) -> DataFrame:
    """Return (node, family) for texts that share a bucket; ``family`` is the connected component's minimum node."""
    entries = buckets.select("node", F.explode("bands").alias("band"))
    min_nodes = entries.groupBy("band").agg(F.min("node").alias("low"))
    links = _salted_shuffle_join(
        entries, min_nodes, "band", spread_by="node"
    ).selectExpr("node AS high", "low")
    components = connected_components(
        links.filter("high > low"), shuffle=True, expected_links=stats.entries
    )
    return components.selectExpr("high AS node", "low AS family").union(
        components.select("low", "low").distinct()
    )


def _block_count(config: SimilarityConfig) -> Column:
    return F.ceil(F.sum("room") / config.block_bytes).alias("blocks")


def _join_components(distinct_texts: DataFrame, components: DataFrame) -> DataFrame:
    """Join texts to their candidate component (``family``) and add their effective size in bytes (``room``)."""
    effective_bytes = F.greatest("n_bytes", F.lit(_MIN_TEXT_BYTES)).alias("room")
    return distinct_texts.join(hint_shuffle_join(components), "node").select(
        "family", "node", "key", effective_bytes
    )


def _with_block_counts(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add ``blocks``, the number of blocks needed for each text's component."""
    block_counts = members.groupBy("family").agg(_block_count(config))
    return _salted_shuffle_join(members, block_counts, "family", spread_by="node")


def _link_tiles(tiled: DataFrame, config: SimilarityConfig) -> DataFrame:
    tiles = tiled.select("family", "tile", "node", "is_probe", "text").groupBy(
        "family", "tile"
    )
    return tiles.applyInArrow(
        lambda tile: config.link_tile(tile), "high bigint, low bigint"
    )


def _drop_isolated_texts(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop texts whose unique shingles carry too much weight for them to match any other text in their component."""
    texts = members.select("family", "node", "text")
    shingles = texts.mapInArrow(
        config.list_shingles, "family bigint, node bigint, shingle bigint, share double"
    )
    isolated = (
        shingles.groupBy("family", "shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("share").alias("share"),
        )
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.sum("share").alias("own"))
        .filter(F.col("own") > 1 - config.threshold + ROUNDING_TOLERANCE)
    )
    return members.join(hint_shuffle_join(isolated), "node", "left_anti")


def _merge_classes(
    members: DataFrame, links: DataFrame, config: SimilarityConfig, stats: _CorpusStats
) -> DataFrame:
    """Link the representatives (minimum nodes) of newly merged classes, block by block, until convergence.

    Each iteration at least halves the number of representatives, so a cluster of any size merges in a few iterations.
    """
    new_links = links
    component_sizes = KeySizes(members, ["family"])
    iteration_store = IterationStore()
    while True:
        representatives = members.drop("blocks").join(
            hint_shuffle_join(new_links.selectExpr("low AS node").distinct()), "node"
        )
        sizes = (
            representatives.groupBy("family")
            .agg(_block_count(config), F.count("*").alias("leaders"))
            .filter("leaders > 1")
        )
        sizes, metrics = materialize_with_metrics(
            narrowed(sizes, stats.texts), most=F.max("blocks")
        )
        if not metrics["most"]:
            return links
        candidates = _salted_shuffle_join(
            representatives,
            sizes,
            "family",
            spread_by="node",
            how="inner",
            sized_by=component_sizes,
        )
        new_links = materialize(
            _link_tiles(
                candidates.selectExpr(
                    "*", f"{_BLOCK_ID_EXPR} AS tile", "true AS is_probe"
                ),
                config,
            )
        )
        links, _ = iteration_store.store(
            narrowed(
                repoint(links, hint_shuffle_join(new_links), "low").union(new_links),
                stats.texts,
            )
        )
        if metrics["most"] == 1:
            return links


def _find_cross_class_buckets(classified: DataFrame) -> DataFrame:
    """Find the buckets (``bands``) that each text shares with another class, for both the probe and target sides.

    A text probes only buckets where its class is not the largest, since every cross-class pair includes such a text.
    """
    entries = classified.withColumn("band", F.explode("bands")).drop("bands")
    class_counts = entries.groupBy("band", "class").count().groupBy("band")
    bucket_stats = class_counts.agg(
        F.expr("max(struct(count, class)).class AS leader"),
        F.count("*").alias("classes"),
    )
    cross_class = _salted_shuffle_join(
        entries,
        bucket_stats.filter("classes > 1"),
        "band",
        spread_by="node",
        how="inner",
    )
    sides = cross_class.withColumn(
        "is_probe", F.expr("explode(array_distinct(array(false, class != leader)))")
    )
    bands = F.sort_array(F.collect_list("band")).alias("bands")
    return sides.groupBy("family", "node", "room", "class", "is_probe").agg(bands)


def _assign_tiles(
    sides: DataFrame, config: SimilarityConfig, stats: _CorpusStats
) -> DataFrame:
    """Return (node, class, is_probe, tile) assignments, where a tile pairs a probe block with a target block.

    A text is compared with a block only if it shares a bucket with a text of another class in that block, so cost
    scales with bucket size rather than component size. Texts are sorted by their buckets before blocking, which
    concentrates most of a text's neighbours in a few blocks.
    """
    with_offsets = with_running_aggregate(
        sides, ["family", "is_probe"], ["bands", "node"], "before", Sum("room")
    )
    blocked = with_offsets.selectExpr(
        "node",
        "class",
        "is_probe",
        "bands",
        f"before DIV {config.block_bytes} AS block",
    )
    entries = (
        materialize(narrowed(blocked, stats.entries))
        .withColumn("band", F.explode("bands"))
        .drop("bands")
    )
    opposite_blocks = entries.groupBy(
        F.expr("struct(band, NOT is_probe AS is_probe) AS seat"),
        F.expr("block AS other"),
    ).agg(F.min("class").alias("lowest"), F.max("class").alias("highest"))
    keyed_entries = entries.withColumn("seat", F.struct("band", "is_probe"))
    joined = _salted_shuffle_join(
        keyed_entries, opposite_blocks, "seat", spread_by="node", how="inner"
    )
    tile = "IF(is_probe, array(block, other), array(other, block)) AS tile"
    return (
        joined.filter("lowest != class OR highest != class")
        .selectExpr("node", "class", "is_probe", tile)
        .distinct()
    )


def _find_verified_links(
    members: DataFrame,
    buckets: DataFrame,
    config: SimilarityConfig,
    stats: _CorpusStats,
) -> DataFrame:
    """Return (high, low) links from each text with a near duplicate to the minimum node of its class.

    Each block is first compared internally and against its component's minimum node, which resolves all small
    components. In large components, texts that only share a template are pruned, and existing classes are merged
    through one representative each; both steps take linear time. Texts are compared across blocks only in buckets
    that still contain multiple classes, and connected components is run only on the classes they link.
    """
    initial_tiles = f"explode(IF(node = family, sequence(0, blocks - 1), array({_BLOCK_ID_EXPR}))) AS tile"
    links = materialize(
        _link_tiles(members.selectExpr("*", initial_tiles, "true AS is_probe"), config)
    )
    pruned = _drop_isolated_texts(members.filter("blocks > 1"), config)
    unresolved, unresolved_stats = _measured(
        narrowed(pruned, stats.texts, stats.text_bytes), config
    )
    if not unresolved_stats.texts:
        return links

    links = _merge_classes(unresolved, links, config, stats)
    bucketed = unresolved.join(
        hint_shuffle_join(links.toDF("node", "low")), "node", "left"
    ).join(hint_shuffle_join(buckets), "node")
    bucketed = bucketed.selectExpr(
        "family", "node", "room", "nvl(low, node) AS class", "bands"
    )
    with materialized(narrowed(bucketed, stats.entries)) as classified:
        sides, cross_class_stats = _measured(
            narrowed(_find_cross_class_buckets(classified), unresolved_stats.entries),
            config,
        )
    if not cross_class_stats.texts:
        return links
    tiled = (
        _assign_tiles(sides, config, cross_class_stats)
        .join(hint_shuffle_join(unresolved), "node")
        .withColumn("node", F.col("class"))
    )
    new_links = connected_components(
        _link_tiles(tiled, config),
        shuffle=True,
        expected_links=cross_class_stats.entries,
    )
    return repoint(links, hint_shuffle_join(new_links), "low").union(new_links)


def _classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (key, doc_id, first) for each row, where ``first`` is the (doc_id, key) of its class representative."""
    hashed = docs.select(
        F.monotonically_increasing_id().alias("node"),
        row_key().alias("key"),
        "doc_id",
        digest(text_to_bytes()).alias("digest"),
        F.length(text_to_bytes()).alias("n_bytes"),
        apply_batched(config.hash_bands, text_of(), "array<bigint>").alias("bands"),
    )
    fingerprints, corpus_stats = _measured(hashed, config, "n_bytes")
    distinct_texts = materialize(
        narrowed(
            first_per_key(fingerprints, "digest", "doc_id", "node"),
            corpus_stats.entries,
        )
    )
    buckets, candidate_stats = _measured(
        narrowed(_assign_lsh_buckets(distinct_texts, config), corpus_stats.entries),
        config,
    )
    memberships = _join_components(
        distinct_texts, _find_candidate_components(buckets, candidate_stats)
    )
    memberships, member_stats = _measured(
        narrowed(memberships, corpus_stats.texts), config, "room"
    )
    texts = first_per_key(
        docs.select(row_key().alias("key"), text_of().alias("text")), "key", "key"
    )
    with_texts = (
        _with_block_counts(memberships, config)
        .join(hint_shuffle_join(texts), "key")
        .drop("key")
    )
    with materialized(
        narrowed(with_texts, corpus_stats.texts, corpus_stats.text_bytes)
    ) as members:
        links = _find_verified_links(members, buckets, config, member_stats)

    linked = distinct_texts.join(
        hint_shuffle_join(links.withColumnRenamed("high", "node")), "node", "left"
    ).selectExpr(
        "digest",
        "nvl(low, node) AS class",
        "struct(doc_id IS NULL AS unnamed, doc_id, key) AS first",
    )
    classified = materialize(narrowed(linked, corpus_stats.texts))
    representatives = classified.groupBy("class").agg(F.min("first").alias("first"))
    class_by_digest = _salted_shuffle_join(
        classified.drop("first"), representatives, "class", spread_by="digest"
    )
    return _salted_shuffle_join(
        fingerprints, class_by_digest, "digest", spread_by="node"
    ).select("key", "doc_id", "first")


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates transitively into classes and return (doc_id, class_id, is_first) for each row.

    Words are split on ASCII whitespace and lowercased. A text shorter than one shingle matches only texts with
    the same words, so null, empty and blank texts form one class. Rows are classified by text even if their id
    is null or duplicated. ``class_id`` is the minimum id in the class, or null if all its ids are null.
    ``is_first`` marks the class representative and any exact duplicates of that row. Other columns
    are ignored.
    """
    return _classes(docs, config).selectExpr(
        "doc_id", "first.doc_id AS class_id", "key = first.key AS is_first"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row, the one with the lowest id, per class from :func:`near_duplicate_classes`."""
    representative_keys = (
        _classes(docs, config).filter("key = first.key").select("key").distinct()
    )
    rows = first_per_key(
        docs.select(row_key().alias("key"), F.struct("*").alias("row")), "key", "key"
    )
    return rows.join(hint_shuffle_join(representative_keys), "key", "left_semi").select(
        "row.*"
    )
