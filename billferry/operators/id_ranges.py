"""Build id range predicates from a small batch to enable data skipping when scanning a large table.

The table must be sorted by id within its files. Parquet then skips pages whose min/max statistics fall
outside all of the batch's ranges, so an isolated id costs one page read in each file that spans it.
"""

from __future__ import annotations

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billferry.operators.skew import shuffle_partitions

_PAGE_BITS = 8
PAGE_ROWS = 1 << _PAGE_BITS

# Write options for tables that are looked up by id. Parquet defaults to 20,000 rows per page.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": str(PAGE_ROWS)}

# Each range adds generated code, and Spark limits how much it can compile into one codegen stage.
_MAX_GAPS = 128


def _pieces(df: DataFrame, column: str, most_gaps: int) -> list[tuple[int, int, int]]:
    """Return sorted (min, max, signed digit count) segments that cover all ids.

    Segments are split at the largest gaps and at a few additional points. The ids are range-partitioned and
    gaps are computed within each partition. Only the largest are collected to the driver.
    """
    ids = df.select(F.col(column).cast("bigint").alias("id")).dropna()
    signed_length = F.expr("IF(id < 0, -1, 1) * length(string(id)) AS shape")
    buckets = ids.groupBy(signed_length, F.shiftright("id", _PAGE_BITS)).agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )
    window = Window.partitionBy("slice", "shape")
    partitioned = buckets.repartitionByRange("low").withColumn(
        "slice", F.spark_partition_id()
    )
    prev_high = F.lag("high").over(window.orderBy("low"))
    max_high = F.max("high").over(window)
    candidates = partitioned.select(
        "low", prev_high.alias("before"), max_high.alias("last"), "shape"
    )
    # The first bucket of each partition, and of each of the 38 signed lengths, has no gap and always starts a segment.
    max_segments = most_gaps + shuffle_partitions(df) + 38
    starts = sorted(
        candidates.orderBy(F.expr("low - before").desc_nulls_first(), "low")
        .limit(max_segments)
        .collect()
    )
    ends = [*(start.before for start in starts[1:]), None]
    return [
        (row.low, row.last if end is None else end, row.shape)
        for row, end in zip(starts, ends, strict=False)
    ]


def compute_id_ranges(
    df: DataFrame, column: str, most_gaps: int = _MAX_GAPS
) -> list[tuple[int, int]]:
    """Return (min, max) ranges that cover all integer ids in a column, excluding the largest gaps.

    Gaps smaller than a Parquet page are not worth splitting on. If more than ``most_gaps`` remain, the smallest
    stay inside the ranges. All ids in a range have the same sign and digit count, so they also form a
    range when compared as strings.
    """
    segments = _pieces(df, column, most_gaps)
    gaps = {
        index: upper[0] - lower[1]
        for index, (lower, upper) in enumerate(pairwise(segments), 1)
    }
    split_points = {
        0,
        len(segments),
        *(index for index in gaps if segments[index][2] != segments[index - 1][2]),
    }
    candidate_splits = (
        index
        for index, gap in gaps.items()
        if gap > PAGE_ROWS and index not in split_points
    )
    split_points.update(nlargest(most_gaps, candidate_splits, key=gaps.get))
    return [
        (segments[start][0], segments[stop - 1][1])
        for start, stop in pairwise(sorted(split_points))
    ]


def in_ranges(column: str, ranges: list[tuple]) -> Column:
    """Build a predicate matching any of the ranges. Parquet checks it against each page's min/max statistics."""
    if len(ranges) > 1:
        return in_ranges(column, ranges[::2]) | in_ranges(column, ranges[1::2])
    return F.col(column).between(*sorted(ranges[0])) if ranges else F.lit(False)


def filter_by_id_ranges(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter ``table`` by the batch's :func:`compute_id_ranges`, returning a superset of the rows with matching ids."""
    return table.filter(in_ranges(column, compute_id_ranges(batch, column)))
