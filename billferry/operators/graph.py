"""Graph algorithms over linked accounts, with an iteration count logarithmic in the path length.

Each iteration is checkpointed to shared storage, so plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.operators.joins import lookup
from billferry.operators.skew import narrowed, salted_join, hint_shuffle_join
from billferry.workspace import IterationStore


def _init_path_segments(nodes: DataFrame) -> DataFrame:
    """Initialize each node's path segment from ``uid`` to ``root_uid``, with the next ancestor in ``above``."""
    return nodes.selectExpr(
        "uid",
        "IF(nvl(parent_id, 0) = 0, 'rooted', NULL) AS state",
        "uid AS root_uid",
        "0L AS depth",
        "nullif(parent_id, 0) AS above",
    )


def _extend_path_segments(segments: DataFrame, known_segments: DataFrame) -> DataFrame:
    """Extend each unresolved segment with the known segment of its next ancestor (pointer jumping)."""
    ancestor_segments = known_segments.selectExpr(
        "uid AS above", "struct(state, root_uid, depth, above) AS up"
    )
    return salted_join(
        segments, ancestor_segments, "above", spread_by="uid"
    ).selectExpr(
        "uid",
        "IF(up IS NULL, nvl(state, 'orphaned'), up.state) AS state",
        "nvl(up.root_uid, root_uid) AS root_uid",
        "depth + nvl(up.depth + 1, 0) AS depth",
        "up.above AS above",
    )


def resolve_hierarchy_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent_id`` from each ``uid`` to its root and return (uid, state, root_uid, depth).

    ``state`` is 'rooted' if the root has no parent (null or 0), 'orphaned' if it references a missing parent,
    and 'loop', with a null root and depth, if the path enters a cycle.

    Only non-leaf nodes take part in the iterations, each of which doubles the distance covered. An iteration
    resolves at least one acyclic path while any remain, so once it resolves none, only cyclic paths are left.
    """
    parent_ids = nodes.selectExpr("parent_id AS uid").distinct()
    segments = _init_path_segments(nodes.join(parent_ids, "uid", "left_semi"))
    prev_unresolved = None
    checkpoints = IterationStore()
    while True:
        segments, metrics = checkpoints.store(
            _extend_path_segments(segments, segments), open=F.count("above")
        )
        if metrics["open"] in (0, prev_unresolved):
            break
        prev_unresolved = metrics["open"]
    return _extend_path_segments(_init_path_segments(nodes), segments).selectExpr(
        "uid",
        "nvl(state, 'loop') AS state",
        "IF(state IS NOT NULL, root_uid, NULL) AS root_uid",
        "CAST(IF(state IS NOT NULL, depth, NULL) AS int) AS depth",
    )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its degree (``links``) and its ``lowest`` neighbour, if any has a lower id."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
    return endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.min("lower").alias("lowest")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Redirect each edge to the lowest neighbour of its lower endpoint (the "large star" step).

    Both join inputs are materialized, so adaptive query execution can split the skew from high-degree nodes.
    """
    joined = lookup(edges, nodes.dropna(), "low", "node", lowest="lowest")
    return joined.selectExpr("high", "nvl(lowest, low) AS low")


def _small_star(edges: DataFrame, sized_by: DataFrame, shuffle: bool) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour (the "small star" step)."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = salted_join(
        edges,
        min_neighbours,
        "high",
        spread_by="low",
        sized_by=sized_by,
        shuffle=shuffle,
    )
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def connected_components(
    edges: DataFrame, *, shuffle: bool = False, expected_links: int | None = None
) -> DataFrame:
    """Reduce (high, low) edges, with high > low, to one edge from each node to the lowest node in its component.

    The lowest node itself gets no row. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014); the edge count never increases.
    With ``shuffle``, edges and nodes are never broadcast, regardless of their file size.
    Each checkpoint's task count is based on its edge count; the first uses ``expected_links``, if provided.
    """
    edge_checkpoints = IterationStore()
    node_checkpoints = IterationStore()
    # At convergence, a node with a lower neighbour has no other edges.
    unconverged_count = F.expr("count_if(lowest IS NOT NULL AND links > 1)")
    edges = (
        edges.distinct()
        if expected_links is None
        else narrowed(edges.distinct(), expected_links)
    )
    while True:
        edges, edge_metrics = edge_checkpoints.store(edges, rows=F.count("*"))
        endpoint_count = 2 * edge_metrics["rows"]
        nodes = narrowed(_aggregate_neighbours(edges), endpoint_count)
        nodes, node_metrics = node_checkpoints.store(
            nodes, unsettled=unconverged_count, upper_ends=F.count("lowest")
        )
        if not node_metrics["unsettled"]:
            return edges
        # Once no node has two lower neighbours, nothing is left to merge, and an iteration needs only one join.
        is_forest = edge_metrics["rows"] == node_metrics["upper_ends"]
        redirected = _large_star(edges, hint_shuffle_join(nodes) if shuffle else nodes)
        edges = (
            redirected
            if is_forest
            else _small_star(redirected, sized_by=edges, shuffle=shuffle).distinct()
        )
        edges = narrowed(edges, endpoint_count)


def with_component(nodes: DataFrame, edges: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the lowest ``uid`` reachable through (high, low) edges, including the node's own."""
    labelled = lookup(
        nodes, connected_components(edges), "uid", "high", **{output_col: "low"}
    )
    return labelled.withColumn(output_col, F.coalesce(output_col, "uid"))


def cluster_by_shared_identifiers(
    nodes: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Add ``cluster_id``, the lowest ``uid`` transitively connected through shared (uid, mark) identifiers.

    Each node is linked only to the lowest uid with the same identifier, avoiding all-pairs edges for common values.
    """
    shared = (
        identifiers.groupBy("mark")
        .agg(F.min("uid").alias("low"), F.max("uid").alias("last"))
        .filter("low < last")
    )
    edges = salted_join(
        identifiers, shared, "mark", spread_by="uid", how="inner"
    ).selectExpr("uid AS high", "low")
    return with_component(nodes, edges.filter("high > low"), "cluster_id")


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the row count per key, or null for a null key. The join is salted by ``uid``."""
    return salted_join(
        df, df.groupBy(key).agg(F.count("*").alias(output_col)), key, spread_by="uid"
    )
