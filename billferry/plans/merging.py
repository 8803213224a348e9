"""Merge duplicate accounts, and merge a source system into a target with existing users."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.functions.numbers import total
from billferry.operators.accounts import IS_ACTIVE
from billferry.operators.joins import filter_new_rows, lookup, union_by_name
from billferry.operators.persons import (
    IDENTIFIER_COLUMNS,
    personal_identifiers,
    with_person_cluster_id,
)
from billferry.operators.rekeying import (
    CHILD_AMOUNT_COLUMNS,
    ACCOUNT_CHILD_TABLES,
    assign_target_ids,
    read_child_table,
    repoint,
    with_child_totals,
)
from billferry.operators.skew import salted_join
from billferry.sinks import Output
from billferry.sources import Data, Source
from billferry.workspace import materialize, run_concurrently

# Self-referencing foreign keys on accounts, mapped to the output columns that hold their target ids.
ACCOUNT_REFERENCES = {"parent_id": "target_parent", "company_id": "target_company"}

PASSWORD_COLUMNS = ("passwd", "passwd_aes", "passwd_cp1251", "email_pass")

_CONTACT_COLUMNS = [
    column for columns in IDENTIFIER_COLUMNS.values() for column in columns
]


class MoneyMismatchError(RuntimeError):
    """Raised when the monetary totals in a job's output do not reconcile with its input."""


def _aggregate_person_clusters(members: DataFrame) -> DataFrame:
    """Aggregate each ``cluster_id`` to its surviving ``uid``, member count, total balance and best contact data."""
    rank = F.expr(f"struct(nvl({IS_ACTIVE}, false) AS is_live, uid)")
    contact_aggs = (
        F.max_by(
            F.struct(*IDENTIFIER_COLUMNS[kind]), F.when(identifier.isNotNull(), rank)
        ).alias(kind)
        for kind, identifier in personal_identifiers().items()
    )
    clusters = members.groupBy("cluster_id").agg(
        F.max(rank)["uid"].alias("uid"),
        F.count("*").alias("members"),
        total("balance").alias("balance"),
        *contact_aggs,
    )
    return clusters.select(
        "cluster_id",
        "uid",
        "members",
        "balance",
        *(f"{kind}.*" for kind in IDENTIFIER_COLUMNS),
    )


def _merge_accounts(
    subscribers: DataFrame, clusters: DataFrame, survivor_map: DataFrame
) -> DataFrame:
    merged = subscribers.drop("balance", "members", *_CONTACT_COLUMNS).join(
        clusters, "uid"
    )
    for column in ACCOUNT_REFERENCES:
        remapped = repoint(
            merged.withColumn("_named", F.col(column)), survivor_map, column
        )
        merged = remapped.withColumn(
            column, F.expr(f"IF({column} = uid AND _named != uid, 0, {column})")
        )
    return merged.select(*subscribers.drop("members").columns, "members")


def _collect_money_totals(
    tables: Mapping[str, DataFrame] | Source,
) -> dict[str, Decimal]:
    amount_columns = {
        "subscribers": "balance",
        **{name: column for name, (column, _) in CHILD_AMOUNT_COLUMNS.items()},
    }
    totals = (
        tables[name].agg(F.lit(name).alias("name"), total(column).alias("sum"))
        for name, column in amount_columns.items()
    )
    return dict(union_by_name(totals).collect())


def merge_duplicate_accounts(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Merge each person's duplicate accounts, keeping the best contact data and all balances and services.

    Accounts are clustered as in ``cluster_duplicate_subscribers`` and ranked active first, then by descending
    uid. The top-ranked account survives with the cluster's total balance. E-mail, mobile and passport each come
    from the highest-ranked account with a valid value. Foreign keys to merged accounts are remapped to the
    survivor, except that no account becomes its own parent or company. Orphaned rows keep their uid.

    Writes ``subscribers``, its child tables and the ``survivors`` mapping. If the monetary totals read back
    differ from the input, the job fails and no table is committed. Returns each surviving account with
    its ``members`` count and its bill, service and ledger totals after the merge.
    """
    source = Source.of(spark, data)
    output = Output(spark, out_dir)
    subscribers = source["subscribers"]
    child_tables = {
        name: read_child_table(source, name) for name in ACCOUNT_CHILD_TABLES
    }
    candidates = subscribers.select(
        "uid", "status_code", "deleted_at", "balance", *_CONTACT_COLUMNS
    )
    members = materialize(with_person_cluster_id(candidates))
    clusters = materialize(_aggregate_person_clusters(members))
    cluster_survivors = clusters.selectExpr("cluster_id", "uid AS survivor")
    with output.all_or_nothing() as transaction:
        mapped = salted_join(members, cluster_survivors, "cluster_id", spread_by="uid")
        survivor_map = transaction.store(
            "survivors", mapped.select("uid", "survivor")
        ).filter("uid != survivor")
        remapped_tables = {
            name: repoint(df, survivor_map) for name, df in child_tables.items()
        }
        accounts = _merge_accounts(
            subscribers, clusters, survivor_map.filter("uid != 0")
        )
        row_counts = transaction.replace_all(
            {"subscribers": accounts, **remapped_tables}
        )
        before = _collect_money_totals({"subscribers": subscribers, **child_tables})
        after = _collect_money_totals(transaction.as_source())
        if before != after:
            raise MoneyMismatchError(
                f"The accounts held {before} before the merge and {after} after it."
            )
    output.report(**row_counts, money=after)
    merged = output.as_source()
    metric_columns = ("balance", "bills", "services", "entries", "deposit", "total")
    account_totals = with_child_totals(
        merged["subscribers"], merged, ("bills", "service_logins", "ledger")
    )
    return account_totals.select(
        "uid", "members", "login", "fio", *_CONTACT_COLUMNS, *metric_columns
    )


def _extend_id_map(source: Source, output: Output) -> dict[str, int]:
    """Add accounts not processed by an earlier run to ``id_map``, and append new users to ``target_users``."""
    id_map = output.table("id_map")
    users = output.table("target_users")
    pending = source["subscribers"]
    assigned_ids = None
    if id_map.exists():
        pending = filter_new_rows(pending, id_map.read(), ["uid"])
        assigned_ids = id_map.read().dropna()
    else:
        users.replace(source["target_users"])
    existing_users = users.read()
    write_result = id_map.append(
        assign_target_ids(pending, existing_users, assigned_ids)
    )
    new_users = (
        id_map.rows_of(write_result)
        .filter("state = 'new'")
        .select("target_uid", "login")
    )
    return {
        "id_map": write_result.rows,
        "target_users": users.append(
            union_by_name([existing_users.limit(0), new_users])
        ).rows,
    }


def _append_rekeyed_rows(
    source: Source, output: Output, name: str, new_ids: DataFrame
) -> int:
    """Rekey a table's rows to their target ids and append those not already stored."""
    df = read_child_table(source, name)
    table = output.table(name)
    rekeyed = (
        df.join(new_ids, "uid")
        .withColumn("uid", F.col("target_uid"))
        .select(*df.columns)
    )
    if table.exists():
        key_column = df.columns[0]
        rekeyed = (
            rekeyed.exceptAll(table.read())
            if key_column == "uid"
            else filter_new_rows(rekeyed, table.read(), [key_column])
        )
    return table.append(rekeyed).rows


def _find_unmigrated_rows(source: Source, name: str, id_map: DataFrame) -> DataFrame:
    """Return (table_name, uid, reason, content) for each row that is not migrated."""
    df = source[name].drop(*PASSWORD_COLUMNS)
    unmigrated = lookup(df, id_map, "uid", _state="state", _new="target_uid").filter(
        "_new IS NULL"
    )
    return read_child_table(
        Source.frames(source.spark, **{name: unmigrated}), name
    ).select(
        F.lit(name).alias("table_name"),
        "uid",
        F.coalesce("_state", F.lit("no_subscriber")).alias("reason"),
        F.to_json(F.struct(*df.columns)).alias("content"),
    )


def renumber_into_target(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Migrate all subscribers and their history into a target with existing users, avoiding id collisions.

    Each subscriber's ``state`` and ``target_uid`` come from :func:`assign_target_ids` and are stored in
    ``id_map``. New users are appended to a copy of ``target_users``, initially without a bill, and child tables
    are written with the new ids. Unmigrated rows go to ``quarantine``, with passwords removed and a
    reason: 'rejected', 'superseded' or 'no_subscriber'.

    Reruns on the same ``out_dir`` only append new source rows and never change an id or state. A late-arriving
    account whose login was already migrated is 'superseded'. Returns each subscriber with the new ids of its
    parent and company, and its row counts and monetary total in the stored tables.
    """
    source = Source.of(spark, data)
    output = Output(spark, out_dir)
    with output.all_or_nothing() as transaction:
        row_counts = _extend_id_map(source, transaction)
        id_map = transaction.table("id_map").read()
        new_ids = id_map.select("uid", "target_uid").dropna()
        quarantined = union_by_name(
            _find_unmigrated_rows(source, name, id_map)
            for name in ("subscribers", *ACCOUNT_CHILD_TABLES)
        )
        write_tasks = {
            name: partial(_append_rekeyed_rows, source, transaction, name, new_ids)
            for name in ACCOUNT_CHILD_TABLES
        }
        write_tasks["quarantine"] = (
            lambda: transaction.table("quarantine").replace(quarantined).rows
        )
        row_counts |= run_concurrently(spark, write_tasks)
    output.report(quarantined=row_counts.pop("quarantine"), added=row_counts)

    # Accounts without a target id have no stored child rows, and their null join keys would skew into one task.
    migrated = with_child_totals(
        id_map.filter("target_uid IS NOT NULL"),
        output.as_source(),
        ACCOUNT_CHILD_TABLES,
        on="target_uid",
    )
    metric_columns = [*ACCOUNT_CHILD_TABLES.values(), "total"]
    unmigrated = id_map.filter("target_uid IS NULL").withColumns(
        dict.fromkeys(metric_columns, F.lit(0))
    )
    accounts = union_by_name([migrated, unmigrated]).join(
        source["subscribers"].select("uid", *ACCOUNT_REFERENCES), "uid"
    )
    for column, name in ACCOUNT_REFERENCES.items():
        accounts = lookup(
            accounts, new_ids, F.nullif(column, F.lit(0)), "uid", **{name: "target_uid"}
        )
    return accounts.select(
        *id_map.columns, *ACCOUNT_REFERENCES.values(), *metric_columns
    )
