"""Apply cleansing rules from :mod:`billferry.functions` to DataFrames and record a status for each value."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = Callable[[Column], Column]


def cleanse(
    df: DataFrame, columns: Sequence[str], rule: Rule, is_valid: Rule = F.isnotnull
) -> DataFrame:
    """Apply ``rule`` to each column and add ``<column>_status``, so that invalid values can be counted.

    The status is 'unparsed' if the result fails ``is_valid``, 'ok' if it equals the original value when
    both are cast to string, and 'changed' otherwise.
    """
    result = F.col("_result")
    for name in columns:
        is_unchanged = result.cast("string").eqNullSafe(F.col(name).cast("string"))
        status = F.when(
            is_valid(result), F.when(is_unchanged, "ok").otherwise("changed")
        ).otherwise("unparsed")
        df = df.withColumn("_result", rule(F.col(name))).withColumns(
            {name: result, f"{name}_status": status}
        )
    return df.drop("_result")
