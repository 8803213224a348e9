"""Lookups, inserts and updates between tables.

No join hints are used: Spark broadcasts a side when its measured size allows it, and otherwise shuffles
and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.text import ColumnOrName, as_column
from billferry.operators.picking import first_per_key


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: ColumnOrName,
    key: ColumnOrName | None = None,
    /,
    **columns: ColumnOrName,
) -> DataFrame:
    """Left join ``table`` where its ``key`` equals ``on`` and add ``columns``, which are null for unmatched rows.

    ``key`` defaults to ``on`` and must be unique in ``table``, so that the row count is preserved.
    Each keyword argument maps an output column to an expression over ``table``, replacing any
    existing column of that name.
    """
    lookup_df = table.select(
        as_column(on if key is None else key).alias("_lookup"),
        *(as_column(value).alias(name) for name, value in columns.items()),
    )
    return (
        df.withColumn("_lookup", as_column(on))
        .drop(*columns)
        .join(lookup_df, "_lookup", "left")
        .drop("_lookup")
    )


def lookup_deduplicated(
    df: DataFrame, children: DataFrame, on: ColumnOrName, key: str, *columns: str
) -> DataFrame:
    """Deduplicate ``children`` to one row per ``key``, then apply :func:`lookup`.

    ``key`` and ``columns`` are SQL expressions over ``children``. The row with the lowest ``id`` is
    kept or, if there is no ``id`` column, the one with the lowest values.
    """
    id_cols = ["id AS _id"] if "id" in children.columns else []
    deduplicated = first_per_key(
        children.selectExpr(f"{key} AS _parent", *id_cols, *columns), "_parent"
    )
    return lookup(
        df,
        deduplicated,
        on,
        "_parent",
        **{name: name for name in deduplicated.columns[1 + len(id_cols) :]},
    )


def with_title(
    df: DataFrame, lookup_df: DataFrame, code_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Add each code's title as ``output_col``, or null if the code is not in the lookup table."""
    return lookup(df, lookup_df, code_col, "code", **{output_col: "title"})


def filter_known_codes(df: DataFrame, lookup_df: DataFrame, code_col: str) -> DataFrame:
    """Keep the rows whose ``code_col`` value exists in the lookup table."""
    return df.join(
        lookup_df.select(F.col("code").alias(code_col)), code_col, "left_semi"
    )


def filter_new_rows(
    incoming: DataFrame, target: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep the incoming rows with no match in ``target`` on ``join_keys``, which must not contain nulls."""
    return incoming.join(
        target.select(*join_keys), list(join_keys), "left_anti"
    ).select(*incoming.columns)


def update_from(
    target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Update ``columns`` in the target rows that match ``changes``. Rows are never inserted or deleted.

    ``key`` must be unique in ``changes``. The added ``changed`` column flags rows whose values were modified.
    """
    joined = lookup(target, changes, key, _change=F.struct(*columns))
    change = F.col("_change")
    updated_cols = {
        name: F.when(change.isNotNull(), change[name]).otherwise(F.col(name))
        for name in columns
    }
    is_changed = change.isNotNull() & ~change.eqNullSafe(F.struct(*columns))
    return joined.withColumns({**updated_cols, "changed": is_changed}).drop("_change")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
