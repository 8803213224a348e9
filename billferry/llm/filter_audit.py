"""Measure how many rows each filter removes under every possible filter order.

The result depends only on which filters each document fails. The corpus is therefore scanned once and
aggregated by failure bitmask, and the metrics for every order are derived from that small set of counts.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billferry.llm.byte_transducer import DEFAULT_SYMBOLS, with_byte_counts
from billferry.llm.documents import text_to_bytes, digest, text_of
from billferry.operators.skew import salted_join
from billferry.workspace import materialize

# Seven filters produce 35,280 rows per part; eight would produce nearly ten times as many.
MAX_FILTERS = 7


def compute_filter_features(
    docs: DataFrame, part_col: str = "source", symbols: str = DEFAULT_SYMBOLS
) -> DataFrame:
    """Return each row's filter features: ``doc_id``, ``part``, the :func:`with_byte_counts` columns and ``is_copy``.

    ``is_copy`` is true if a row with a smaller id, in any part, has the same text. Rows with null ids are never
    flagged and never cause others to be flagged; repeating a row has no effect on the flag either. A null text or
    part is treated as empty, and other columns are ignored. Texts are read once and never shuffled, and a text
    may have any number of duplicates.
    """
    df = docs.select(
        "doc_id",
        text_of(part_col).alias("part"),
        digest(text_to_bytes()).alias("digest"),
        "text",
    )
    counts = with_byte_counts(df, symbols).drop("text")
    features = materialize(counts.withColumn("row", F.monotonically_increasing_id()))
    id_ranges = features.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined = salted_join(
        features, id_ranges.filter("first < last"), "digest", spread_by="row"
    )
    return joined.withColumn("is_copy", F.expr("nvl(doc_id > first, false)")).drop(
        "digest", "row", "first", "last"
    )


def _enumerate_filter_states(filter_ids: Sequence[str]) -> Column:
    """Build a constant array of (earlier, own, orders): preceding and current filter bitmasks, and matching orders."""
    orders_by_state = defaultdict(list)
    for order in permutations(filter_ids):
        bits = [1 << filter_ids.index(filter_id) for filter_id in order]
        for step, bit in enumerate(bits):
            orders_by_state[sum(bits[:step]), bit].append("".join(order))
    states = [
        {"earlier": mask, "own": bit, "orders": orders}
        for (mask, bit), orders in orders_by_state.items()
    ]
    return F.from_json(
        F.lit(json.dumps(states)),
        "array<struct<earlier: int, own: int, orders: array<string>>>",
    )


def audit_filter_orders(
    df: DataFrame,
    filters: Mapping[str, str],
    loss_metrics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return row counts for each ``part``, ``filter_order`` and ``step`` (starting at 1).

    ``filters`` maps a one-letter id to the SQL predicate that rejects a row; a null result passes. The counts are:

    - ``kept`` and ``removed``: rows remaining after the step, and rows removed by it;
    - ``redundant``: rows that fail the step's filter but were already removed;
    - ``unique_fails``: rows that fail only this filter;
    - one per (name, predicate) in ``loss_metrics``: rows removed at this step that match the predicate;
    - ``shapley``: the filter's removals summed over all orders. Divide by the number of orders for its Shapley value.

    Zero counts are included and duplicate rows are counted. Empty input produces empty output.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(
        len(filter_id) != 1 for filter_id in filters
    ):
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters, each named by one letter.")
    loss_metrics, states = loss_metrics or {}, _enumerate_filter_states(list(filters))
    fail_mask = sum(
        F.when(F.expr(condition), 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters.values())
    )
    counts = F.array(
        *(
            F.count_if(F.expr(condition))
            for condition in ("true", *loss_metrics.values())
        )
    )
    counts_by_mask = df.groupBy("part", fail_mask.alias("failed")).agg(
        counts.alias("tallies")
    )

    def count_where(condition: Column, metric_idx: int = 0) -> Column:
        return F.sum(F.when(condition, F.col("tallies")[metric_idx]).otherwise(0))

    reaches_step = F.expr("failed & earlier = 0")
    fails_step = F.expr("failed & own != 0")
    state_metrics = (
        counts_by_mask.select("*", F.posexplode(states).alias("number", "situation"))
        .select("*", "situation.earlier", "situation.own")
        .groupBy("part", "number", "earlier", "own")
        .agg(
            count_where(reaches_step & ~fails_step).alias("kept"),
            count_where(reaches_step & fails_step).alias("removed"),
            count_where(~reaches_step & fails_step).alias("redundant"),
            count_where(F.expr("failed = own")).alias("unique_fails"),
            F.array(
                *(
                    count_where(reaches_step & fails_step, i + 1)
                    for i in range(len(loss_metrics))
                )
            ).alias("lost"),
        )
    )
    orders = F.get(states, "number")["orders"]
    shapley = F.sum(F.col("removed") * F.size(orders)).over(
        Window.partitionBy("part", "own")
    )
    return state_metrics.withColumn("shapley", shapley).select(
        "part",
        F.explode(orders).alias("filter_order"),
        (F.bit_count("earlier") + 1).alias("step"),
        *("kept", "removed", "redundant", "unique_fails"),
        *(F.col("lost")[i].alias(name) for i, name in enumerate(loss_metrics)),
        "shapley",
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str],
    part_col: str = "source",
) -> DataFrame:
    """Run :func:`audit_filter_orders` on the output of :func:`compute_filter_features`, counting removals by label.

    ``good_lost`` counts removed rows whose id has ``quality`` = 1 in ``labels``, and ``toxic_lost`` those with
    ``toxic`` = 1. One matching label per id is enough. Null labels and ids never match.
    """
    flags = labels.groupBy("doc_id").agg(
        F.expr("max(quality = 1) AS is_good"), F.expr("max(toxic = 1) AS is_toxic")
    )
    features = compute_filter_features(docs, part_col).join(flags, "doc_id", "left")
    return audit_filter_orders(
        features, filters, {"good_lost": "is_good", "toxic_lost": "is_toxic"}
    )
