"""Snapshot a source into a staging area so that downstream jobs read stable data without adding load to the source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from billferry.functions.dates import timestamp_ntz_literal
from billferry.operators.joins import union_by_name
from billferry.sinks import Output
from billferry.sinks.output import WriteResult
from billferry.sources import Data, Source
from billferry.sources.schema import SNAPSHOT_TABLES, check_schema
from billferry.workspace import run_concurrently

STAGED_TABLES = ("ledger", "subscribers", "bills", "attribute_values", "devices")

# Maps each append-only table to its timestamp column.
_APPEND_ONLY_TIME_COLUMNS = {"ledger": "paid_at"}


def _measure_partition_skew(name: str, table: DataFrame, connections: int) -> DataFrame:
    """Count rows in total, in the largest equal-width key range, and for the most frequent key (the first column)."""
    key_field = table.schema[0]
    partition_id = F.lit(0)
    keys = table.select(F.col(key_field.name).alias("key"))
    if isinstance(key_field.dataType, IntegralType):
        min_key, max_key = (
            bound or 0 for bound in keys.agg(F.min("key"), F.max("key")).first()
        )
        partition_id = F.expr(
            f"nvl((CAST(key AS decimal(20,0)) - ({min_key})) * {connections} DIV {max_key - min_key + 1}, 0)"
        )
    key_counts = keys.groupBy("key").count()
    partition_counts = key_counts.groupBy(partition_id.alias("part")).agg(
        F.sum("count").alias("rows"), F.max("count").alias("most")
    )
    metrics = partition_counts.selectExpr(
        "sum(rows) AS row_count",
        "max(rows) AS largest_range",
        "max(most) AS largest_key",
    )
    return metrics.select(
        F.lit(name).alias("table_name"), F.lit(key_field.name).alias("key_column"), "*"
    ).dropna()


def advise_table_splits(
    spark: SparkSession,
    data: Data,
    names: Sequence[str] = tuple(SNAPSHOT_TABLES),
    connections: int = 16,
    small_rows: int = 10_000,
) -> DataFrame:
    """Recommend how to partition each table across database connections to avoid stragglers, based on a trial copy.

    ``advice`` refers to the table's first column and the settings of :class:`~billferry.sources.Database`:
    'one_task' for up to ``small_rows`` rows; 'ranges' (``split_by``) if the column is an integer and no range
    exceeds twice the average partition size; 'hash' (``hash_by``) if no key has more rows than that average;
    otherwise 'hash_with_more_columns'. Empty tables are omitted.
    """
    source = Source.of(spark, data)
    row_count = F.col("row_count")
    skew_metrics = run_concurrently(
        spark,
        {
            name: partial(_measure_partition_skew, name, source[name], connections)
            for name in names
        },
    )
    strategy = (
        F.when(row_count <= small_rows, "one_task")
        .when(F.col("largest_range") * connections <= 2 * row_count, "ranges")
        .when(F.col("largest_key") * connections <= row_count, "hash")
        .otherwise("hash_with_more_columns")
    )
    return union_by_name(skew_metrics.values()).withColumn("advice", strategy)


def _is_before_trial(name: str, trial: datetime) -> Column:
    return (
        F.col(_APPEND_ONLY_TIME_COLUMNS[name]) < timestamp_ntz_literal(trial)
    ).eqNullSafe(True)


def _bulk_load_table(
    source: Source, output: Output, name: str, trial: datetime | None
) -> WriteResult:
    df = (
        source[name].filter(_is_before_trial(name, trial))
        if trial and name in _APPEND_ONLY_TIME_COLUMNS
        else source[name]
    )
    return output.table(name).replace(df)


def _sync_table(
    source: Source, output: Output, name: str, trial: datetime
) -> WriteResult:
    if name in _APPEND_ONLY_TIME_COLUMNS:
        return output.table(name).append(
            source[name].filter(~_is_before_trial(name, trial))
        )
    return output.table(name).replace(source[name])


def _compute_completeness_metrics(name: str, table: DataFrame) -> DataFrame:
    """Count rows, nulls and distinct ids. Integer ids are packed into 64-bit bitmaps to reduce shuffle size."""
    key_field = table.schema[0]
    key = F.col(key_field.name)
    is_integral = isinstance(key_field.dataType, IntegralType)
    bucket = F.shiftright(key.cast("bigint"), 6) if is_integral else key
    bitmask = (
        F.expr(f"shiftleft(1L, int(`{key_field.name}` & 63))")
        if is_integral
        else F.isnotnull(key).cast("int")
    )
    nulls_in_row = F.expr(
        " + ".join(f"int(`{column}` IS NULL)" for column in table.columns)
    )
    metrics = {
        "row_count": F.count("*"),
        "distinct_ids": F.bit_count(F.bit_or(bitmask)),
        "null_cells": F.sum(nulls_in_row),
    }
    bucket_metrics = table.groupBy(bucket).agg(
        *(expr.alias(metric) for metric, expr in metrics.items())
    )
    return bucket_metrics.agg(
        F.lit(name).alias("table_name"),
        *(F.expr(f"nvl(sum({metric}), 0) AS {metric}") for metric in metrics),
    )


def snapshot_source_tables(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    names: Sequence[str] = STAGED_TABLES,
    trial: datetime | None = None,
    schemas: Mapping[str, str] = SNAPSHOT_TABLES,
) -> DataFrame:
    """Stage source tables and return completeness metrics for validating the copies.

    All tables are validated against their declared ``schemas`` first, then copied once. For a live source,
    pass a ``trial`` cutoff time: the ledger is bulk loaded up to it, then a short final sync appends the
    remaining rows and reloads the smaller tables, so all copies reflect roughly the same point in time.
    """
    source = Source.of(spark, data)
    output = Output(spark, out_dir)
    for name in names:
        check_schema(name, source[name], schemas[name])
    for load_table in (_bulk_load_table, _sync_table) if trial else (_bulk_load_table,):
        run_concurrently(
            spark,
            {name: partial(load_table, source, output, name, trial) for name in names},
        )
    staged = output.as_source()
    return union_by_name(
        _compute_completeness_metrics(name, staged[name]) for name in names
    )
