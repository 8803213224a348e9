"""Assign new account ids and update the foreign keys in child tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.numbers import total, zero_if_null
from billferry.functions.text import is_blank, is_present, remove_whitespace
from billferry.operators.joins import lookup, union_by_name
from billferry.operators.ordered import number_rows
from billferry.sources import Source
from billferry.workspace import materialize

# Tables that reference an account by ``uid``, mapped to the alias of their row count.
ACCOUNT_CHILD_TABLES = {
    "bills": "bills",
    "ledger": "entries",
    "service_logins": "services",
    "tariff_links": "links",
    "attribute_values": "attributes",
    "group_links": "memberships",
}

# Child tables with monetary amounts: table -> (amount column, alias of its sum).
CHILD_AMOUNT_COLUMNS = {"bills": ("deposit", "deposit"), "ledger": ("amount", "total")}


def read_child_table(source: Source, table_name: str) -> DataFrame:
    """Read one of :data:`ACCOUNT_CHILD_TABLES`, deduplicating the ledger on ``pay_id``."""
    return (
        source[table_name].dropDuplicates(["pay_id"])
        if table_name == "ledger"
        else source[table_name]
    )


def repoint(df: DataFrame, id_mapping: DataFrame, column: str = "uid") -> DataFrame:
    """Remap ``column`` using an (old, new) mapping with unique old ids. Unmapped ids are left unchanged."""
    joined = lookup(df, id_mapping.toDF("old", "new"), column, "old", _new="new")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def with_child_totals(
    accounts: DataFrame,
    child_tables: Source,
    table_names: Iterable[str],
    on: str = "uid",
) -> DataFrame:
    """Add per-account row counts and amount totals from the named child tables, defaulting to 0.

    The tables are aggregated by account and unioned first, so ``accounts`` is joined only once.
    """
    summaries, count_columns, sum_columns = [], [], []
    for name in table_names:
        count_columns.append(ACCOUNT_CHILD_TABLES[name])
        aggregates = [F.count("*").alias(count_columns[-1])]
        if name in CHILD_AMOUNT_COLUMNS:
            column, alias = CHILD_AMOUNT_COLUMNS[name]
            sum_columns.append(alias)
            aggregates.append(total(column).alias(alias))
        summaries.append(child_tables[name].groupBy("uid").agg(*aggregates))
    totals = (
        union_by_name(summaries)
        .groupBy("uid")
        .agg(*(F.max(name).alias(name) for name in count_columns + sum_columns))
    )
    joined = lookup(
        accounts,
        totals,
        on,
        "uid",
        **{name: name for name in count_columns + sum_columns},
    )
    return joined.fillna(0, count_columns).withColumns(
        {name: zero_if_null(name) for name in sum_columns}
    )


def assign_target_ids(
    accounts: DataFrame,
    target_users: DataFrame,
    reserved_logins: DataFrame | None = None,
) -> DataFrame:
    """Map accounts to ids in a target system that already has users; return (uid, login, state, target_uid).

    Logins are compared case-sensitively after removing whitespace. An account is 'rejected' if its login is blank,
    and 'superseded' if a higher uid has the same login or it is in ``reserved_logins``; neither gets an id. It is
    'existing' if its login matches a target user, and reuses the lowest matching id. The rest are 'new' and get
    sequential ids after the target's maximum, in byte order of their logins.
    """
    cleaned = accounts.select("uid", remove_whitespace("login").alias("login"))
    candidates = (
        cleaned.filter(is_present("login"))
        .groupBy("login")
        .agg(F.max("uid").alias("uid"))
    )
    if reserved_logins is not None:
        candidates = candidates.join(reserved_logins, "login", "left_anti")
    existing_ids = target_users.groupBy("login").agg(
        F.min("target_uid").alias("target_uid")
    )
    joined = materialize(candidates.join(existing_ids, "login", "left"))

    max_uid = target_users.agg(F.max("target_uid")).first()[0] or 0
    numbered = number_rows(joined.filter("target_uid IS NULL"), ["login"], "number")
    new_ids = numbered.select(
        "uid",
        F.lit("new").alias("state"),
        (F.col("number") + max_uid).alias("target_uid"),
    )
    assigned_ids = new_ids.union(
        joined.filter("target_uid IS NOT NULL").selectExpr(
            "uid", "'existing'", "target_uid"
        )
    )
    state = F.coalesce(
        "state", F.when(is_blank("login"), "rejected").otherwise("superseded")
    )
    return cleaned.join(assigned_ids, "uid", "left").withColumn("state", state)
