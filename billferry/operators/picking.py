"""Deduplicate rows by key, or select the top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_key_list(keys: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def _top_n_per_key(
    df: DataFrame, keys: list[str], order: list[Column], limit: int = 1
) -> DataFrame:
    # Spark pushes a small row_number limit below the shuffle (WindowGroupLimit), so even a skewed key
    # sends at most `limit` rows per input partition to its reducer.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= limit).drop("_rank")


def first_per_key(df: DataFrame, keys: str | Sequence[str], *order: str) -> DataFrame:
    """Keep the first row per key, sorted by ``order`` ascending with nulls last.

    ``order`` must break all ties between distinct rows of a key. For a table without an id, omit it
    to sort by all columns from left to right.
    """
    return _top_n_per_key(
        df, as_key_list(keys), [F.asc_nulls_last(name) for name in order or df.columns]
    )


def last_per_key(df: DataFrame, keys: str | Sequence[str], *order: str) -> DataFrame:
    """Like :func:`first_per_key`, but sorted descending with nulls last."""
    return _top_n_per_key(
        df, as_key_list(keys), [F.desc_nulls_last(name) for name in order or df.columns]
    )


def lowest_per_key(df: DataFrame, keys: str | Sequence[str], limit: int) -> DataFrame:
    """Keep up to ``limit`` rows per key, sorted ascending by all columns from left to right."""
    return _top_n_per_key(
        df, as_key_list(keys), [F.asc_nulls_last(name) for name in df.columns], limit
    )
