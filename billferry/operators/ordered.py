"""Computations that depend on row order: row numbering, running aggregates and as-of joins.

A plain window processes each key, or the whole table, in a single task. These operators instead range-partition
large inputs into sorted slices, process each independently, and merge in an aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from billferry.operators.joins import union_by_name
from billferry.operators.skew import ROW_BITS, KeySizes, flag_heavy_keys
from billferry.workspace import materialize


def number_rows(df: DataFrame, order: Sequence[str], output_column: str) -> DataFrame:
    """Add a global, 1-based bigint row number as ``output_column``. ``order`` must have no ties.

    Only the per-partition row counts are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    local_index = F.col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_column, F.get(F.lit(list(offsets)), partition_id) + local_index
    ).drop("_place")


def assign_first_seen_ids(
    df: DataFrame, column: str, order: Sequence[str], step: int
) -> DataFrame:
    """Assign each distinct non-null value of ``column`` an ``id`` (step, 2 * step, ...) by first occurrence."""
    first_seen = (
        df.dropna(subset=[column])
        .groupBy(column)
        .agg(F.min(F.struct(*order)).alias("_first"))
    )
    return number_rows(first_seen, ["_first"], "id").select(
        column, (F.col("id") * step).alias("id")
    )


@dataclass(frozen=True)
class Sum:
    """Running sum of a column over the preceding rows; 0 for the first row."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        """Return the sum over a window of preceding rows or slices."""
        return F.coalesce(F.sum(self.column).over(window), F.lit(0))

    def of_slice(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate for one slice."""
        return F.sum(self.column)

    def merge(self, preceding_slices: Column, current_slice: Column) -> Column:
        """Merge the aggregate of the preceding slices with the running aggregate of the current slice."""
        return preceding_slices + current_slice


@dataclass(frozen=True)
class Latest:
    """Last non-null value of a column in the preceding rows; null if there is none."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        """Return the last non-null value in a window of preceding rows or slices."""
        return F.last(self.column, ignorenulls=True).over(window)

    def of_slice(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate for one slice."""
        return F.max_by(
            self.column, F.when(F.col(self.column).isNotNull(), F.struct(*order))
        )

    def merge(self, preceding_slices: Column, current_slice: Column) -> Column:
        """Merge the aggregate of the preceding slices with the running aggregate of the current slice."""
        return F.coalesce(current_slice, preceding_slices)


@dataclass(frozen=True)
class Max:
    """Running maximum of a column over the preceding rows; null if there is none."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        """Return the maximum over a window of preceding rows or slices."""
        return F.max(self.column).over(window)

    def of_slice(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate for one slice."""
        return F.max(self.column)

    def merge(self, preceding_slices: Column, current_slice: Column) -> Column:
        """Merge the aggregate of the preceding slices with the running aggregate of the current slice."""
        return F.greatest(preceding_slices, current_slice)


Measure = Sum | Latest | Max


def _earlier(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _drop_adjacent_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop rows that tie with the previous row in ``order``. A window on the same keys and order reuses the sort."""
    is_duplicate = (
        F.lag(F.struct(*order))
        .over(Window.partitionBy(*keys).orderBy(*order))
        .eqNullSafe(F.struct(*order))
    )
    return (
        df.withColumn("_is_copy", is_duplicate).filter("NOT _is_copy").drop("_is_copy")
    )


def _with_sliced_running_aggregate(
    range_partitioned: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_column: str,
    measure: Measure,
) -> DataFrame:
    # Range partition bounds vary between evaluations, so materialize the slices before use.
    sliced = materialize(range_partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    prefix_aggregates = (
        sliced.groupBy(*slice_keys)
        .agg(measure.of_slice(order).alias(measure.column))
        .select(*slice_keys, measure.over(_earlier(keys, ["_slice"])).alias("_before"))
    )
    return (
        sliced.withColumn(output_column, measure.over(_earlier(slice_keys, order)))
        .join(prefix_aggregates, slice_keys)
        .withColumn(
            output_column, measure.merge(F.col("_before"), F.col(output_column))
        )
        .drop("_slice", "_before")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_column: str,
    measure: Measure,
    *,
    sized_by: DataFrame | KeySizes | None = None,
    is_heavy: bool | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``output_column`` with ``measure`` computed over the preceding rows of the same key, sorted by ``order``.

    ``keys`` must be non-null, and only exact duplicates may tie in ``order``; ``drop_copies`` deduplicates them
    without an extra shuffle. Regular keys use a single window; heavy (skewed) keys are range-partitioned.
    ``sized_by`` is a cheaper-to-scan DataFrame with similar key sizes, or a shared :class:`KeySizes`.
    If the heavy keys are already separated, pass ``is_heavy`` to say which subset ``df`` is and skip skew detection.
    """

    def aggregate_with_window(rows: DataFrame) -> DataFrame:
        rows = _drop_adjacent_duplicates(rows, keys, order) if drop_copies else rows
        return rows.withColumn(output_column, measure.over(_earlier(keys, order)))

    def aggregate_by_range(rows: DataFrame) -> DataFrame:
        partitioned = rows.repartitionByRange(*keys, *order)
        return _with_sliced_running_aggregate(
            partitioned.distinct() if drop_copies else partitioned,
            keys,
            order,
            output_column,
            measure,
        )

    if is_heavy is not None:
        # Materialize first: sampling the range bounds is a separate pass that would recompute the input.
        return (
            aggregate_by_range(materialize(df))
            if is_heavy
            else aggregate_with_window(df)
        )
    heavy_hashes = KeySizes.of(df, keys, sized_by).heavy
    if heavy_hashes is None:
        return aggregate_with_window(df)
    flagged = flag_heavy_keys(df, keys, heavy_hashes)
    heavy_result = aggregate_by_range(flagged.filter("_is_heavy"))
    return (
        aggregate_with_window(flagged.filter("NOT _is_heavy"))
        .unionByName(heavy_result)
        .drop("_is_heavy")
    )


def number_duplicates(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``record_key`` that suffixes duplicate logins in ``order``: login, login__2, login__3, ..."""
    running_counts = with_running_aggregate(
        df.withColumn("_one", F.lit(1)), ["login"], order, "_earlier", Sum("_one")
    )
    record_key = F.expr("IF(_earlier = 0, login, concat(login, '__', _earlier + 1))")
    return running_counts.withColumn("record_key", record_key).drop("_one", "_earlier")


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    time: str,
    tie_break: str,
    value: str,
    *,
    sized_by: DataFrame | KeySizes | None = None,
) -> DataFrame:
    """Add to each event the ``value`` of the latest history row with the same key and a strictly earlier time.

    Both DataFrames need non-null ``key``, ``time`` and ``tie_break`` columns; among history rows with the same
    time, the highest ``tie_break`` is used. The inputs are unioned into one timeline and forward-filled, so the
    cost depends on their combined size and no many-to-many join is needed.
    """
    changes = history.select(
        key,
        time,
        tie_break,
        F.col(value).alias("_value"),
        F.lit(True).alias("_is_change"),
    )
    timeline = union_by_name([events.withColumn("_is_change", F.lit(False)), changes])
    order = [time, "_is_change", tie_break]
    filled = with_running_aggregate(
        timeline, [key], order, value, Latest("_value"), sized_by=sized_by
    )
    return filled.filter(~F.col("_is_change")).drop("_is_change", "_value")
