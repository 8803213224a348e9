"""Assign documents to shards by best-fit-decreasing bin packing, co-locating identical texts.

Spark sizes and ranks the groups of identical texts. Bin packing runs only on the size histogram and maps rank
ranges to shards, so the texts themselves are not shuffled until they are written.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.llm.best_fit import (
    BinAssignment,
    best_fit_decreasing,
    pack_balanced_bins,
)
from billferry.llm.documents import text_to_bytes, digest, row_key
from billferry.operators.ordered import number_rows
from billferry.operators.picking import first_per_key
from billferry.operators.skew import salted_join
from billferry.workspace import materialized

# Per-row storage in a shard in addition to the text: an id and a length.
ROW_OVERHEAD_BYTES = 16

# Sizes are rounded up to ten significant bits (0.2%), so the histogram has under 30,000 entries for any input.
_STEP = "shiftleft(1L, greatest(length(bin(bytes)) - 10, 0))"
_ROUNDED_SIZE = f"(bytes + {_STEP} - 1) DIV {_STEP} * {_STEP} AS rounded"

_ADDED_COLUMNS = ("size", "shard", "slot")


def _map_groups_to_shards(
    ranked_df: DataFrame, assignments: list[BinAssignment]
) -> DataFrame:
    """Map groups to shards. Assignments and ranks both descend by size, so each assignment covers the next rank range."""
    plan = pa.table(
        {
            "rounded": pa.array(
                [assignment.size for assignment in assignments], pa.int64()
            ),
            "items": pa.array(
                [assignment.items for assignment in assignments], pa.int64()
            ),
            "last_rank": pa.array(
                accumulate(assignment.items for assignment in assignments), pa.int64()
            ),
            "shard": pa.array(
                [assignment.bin for assignment in assignments], pa.int32()
            ),
        }
    )
    joined_df = ranked_df.join(
        F.broadcast(ranked_df.sparkSession.createDataFrame(plan)), "rounded"
    )
    return joined_df.filter("rank > last_rank - items AND rank <= last_rank").select(
        "group", "shard"
    )


def assign_shards(
    docs: DataFrame, num_shards: int, *, capacity: int | None = None
) -> DataFrame:
    """Drop ``text`` and add each row's ``size`` in bytes, its ``shard`` and its zero-based ``slot`` in that shard.

    Without ``capacity``, rows are packed into shards 0 to ``num_shards`` - 1 at the smallest capacity that fits,
    which balances the shard sizes. With it, rows are packed into as few shards of ``capacity`` bytes as best fit
    finds, raising ``ValueError`` if that exceeds ``num_shards``. Identical texts always share a shard, and a group
    larger than the capacity gets a dedicated one. With very few groups, some shards stay empty.
    Group sizes are rounded up by at most 0.2% for packing, so an exact fit needs that much headroom.

    Slots are ordered by ``doc_id``, nulls first. Null text is treated as empty. Every row gets a slot, including
    rows with a null or duplicate id.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    passthrough_df = docs.drop("text", *_ADDED_COLUMNS)
    sized_df = docs.select(
        F.struct(*(docs[f"`{name}`"] for name in passthrough_df.columns)).alias("row"),
        "doc_id",
        digest(text_to_bytes()).alias("group"),
        (F.length(text_to_bytes()).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
    )
    with materialized(sized_df) as rows_df:
        groups_df = (
            rows_df.groupBy("group")
            .agg(F.sum("size").alias("bytes"))
            .selectExpr("group", _ROUNDED_SIZE)
        )
        ranked_df = number_rows(
            groups_df.withColumn("descending", -F.col("rounded")),
            ["descending", "group"],
            "rank",
        )
        histogram = dict(ranked_df.groupBy("rounded").count().collect())
        assignments = (
            pack_balanced_bins(histogram, num_shards)
            if capacity is None
            else best_fit_decreasing(histogram, capacity, num_shards)
        )
        if assignments is None:
            raise ValueError(
                f"Rounded up by up to 0.2%, the sizes don't fit into {num_shards} shards of {capacity} bytes."
            )
        assigned_df = salted_join(
            rows_df,
            _map_groups_to_shards(ranked_df, assignments),
            "group",
            spread_by="doc_id",
            how="inner",
        )
        numbered_df = number_rows(assigned_df, ["shard", "doc_id", "group"], "number")
    offsets_df = F.broadcast(
        numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    )
    return (
        numbered_df.join(offsets_df, "shard")
        .withColumn("slot", F.col("number") - F.col("first"))
        .select("row.*", *_ADDED_COLUMNS)
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, *, capacity: int | None = None
) -> None:
    """Write (slot, doc_id, text) as Parquet under ``path/shard=N``, failing if ``path`` already exists.

    A large shard is written by multiple tasks, as files covering consecutive slot ranges.
    """
    keyed_df = docs.select(row_key().alias("key"), "doc_id", "text")
    assignments_df = assign_shards(keyed_df, num_shards, capacity=capacity).select(
        "key", "shard", "slot"
    )
    sharded_df = salted_join(
        assignments_df,
        first_per_key(keyed_df, "key", "doc_id"),
        "key",
        spread_by="slot",
        how="inner",
    )
    sharded_df.select("shard", "slot", "doc_id", "text").orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
