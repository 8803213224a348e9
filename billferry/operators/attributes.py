"""Operators on attribute tables (line_id, uid, attr_code, field_value), where a higher line_id is more recent."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.functions.text import unless_empty
from billferry.operators.joins import lookup

# The codes of the attributes that identify a person.
IDENTITY_ATTRIBUTES = {
    "phone": 1,
    "passport_no": 13,
    "passport_series": 14,
    "passport_issuer": 16,
    "passport_date": 17,
}


def get_identity_attributes(*names: str) -> dict[str, int]:
    """Return the subset of :data:`IDENTITY_ATTRIBUTES` with the given names."""
    return {name: IDENTITY_ATTRIBUTES[name] for name in names}


def _filter_by_codes(attributes: DataFrame, codes: Iterable[int]) -> DataFrame:
    return attributes.filter(F.col("attr_code").isin(*codes))


def _value_for_code(code: int, column: str) -> Column:
    return F.when(F.col("attr_code") == code, F.col(column))


def get_latest_versions(attributes: DataFrame) -> DataFrame:
    """Return the latest row for each account and attribute, with a ``versions`` count.

    Also supports streaming input, regardless of arrival order.
    """
    return (
        attributes.dropna(subset=["uid", "attr_code"])
        .groupBy("uid", "attr_code")
        .agg(
            F.max("line_id").alias("line_id"),
            F.max_by("field_value", "line_id").alias("field_value"),
            F.count("*").alias("versions"),
        )
    )


def with_latest_attributes(
    accounts: DataFrame, attributes: DataFrame, codes: Mapping[str, int]
) -> DataFrame:
    """Add one column per name in ``codes`` with that attribute's latest value, even if it is null."""
    if not codes:
        return accounts
    agg_exprs = [
        F.max_by("field_value", _value_for_code(code, "line_id")).alias(name)
        for name, code in codes.items()
    ]
    pivoted = (
        _filter_by_codes(attributes, codes.values()).groupBy("uid").agg(*agg_exprs)
    )
    return lookup(accounts, pivoted, "uid", **{name: name for name in codes})


def with_single_attributes(
    accounts: DataFrame,
    attributes: DataFrame,
    codes: Mapping[str, int],
    *,
    fail_on_conflict: bool = False,
) -> DataFrame:
    """Add one column per name in ``codes`` for attributes expected to have a single row per account.

    An attribute with multiple rows is set to null, and its code is listed in the added ``conflicts`` column.
    With ``fail_on_conflict``, a conflict fails the job instead.
    """
    row_counts = {
        code: F.count(_value_for_code(code, "attr_code"))
        for code in sorted(codes.values())
    }
    agg_exprs = {
        name: F.when(row_counts[code] == 1, F.max(_value_for_code(code, "field_value")))
        for name, code in codes.items()
    }
    agg_exprs["conflicts"] = unless_empty(
        F.concat_ws(",", *(F.when(n > 1, str(code)) for code, n in row_counts.items()))
    )
    pivoted = (
        _filter_by_codes(attributes, row_counts)
        .groupBy("uid")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    joined = lookup(accounts, pivoted, "uid", **{name: name for name in agg_exprs})
    if not fail_on_conflict:
        return joined
    message = F.format_string(
        "Account %s has several rows for attributes %s", "uid", "conflicts"
    )
    return joined.filter(F.assert_true(F.col("conflicts").isNull(), message).isNull())


def repeated_attributes(attributes: DataFrame, codes: Iterable[int]) -> DataFrame:
    """Return (uid, attr_code, versions) where an account has multiple rows for one of the given attributes."""
    return (
        get_latest_versions(_filter_by_codes(attributes, codes))
        .filter("versions > 1")
        .select("uid", "attr_code", "versions")
    )
