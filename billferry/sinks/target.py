"""Publish a job's output tables to the target database, using the target's table and column names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from billferry.operators.network import TARGET_DEVICE_FIELDS
from billferry.sinks.output import Output
from billferry.sources import Database
from billferry.workspace import materialize


@dataclass(frozen=True)
class TargetTable:
    """A mapping from an output table to a table in the target database.

    Attributes:
        stored: Table name in the job's output.
        name: Table name in the target database.
        columns: SQL expressions that derive the target columns from the stored columns.
        match: Target key columns used to detect existing rows; only new rows are
            inserted. If empty, the target table is truncated and reloaded.
        where: SQL predicate that selects the rows to publish.
        finish: SQL statement that must be run on the target database after the load.
    """

    stored: str
    name: str
    columns: Sequence[str] = ("*",)
    match: Sequence[str] = ()
    where: str = "true"
    finish: str | None = None


# An idempotent, standard SQL statement that updates only the staged bills.
UPDATE_DEPOSITS_SQL = (
    "UPDATE bills SET deposit = (SELECT staged.deposit FROM staged_deposits staged WHERE staged.id = bills.id) "
    "WHERE id IN (SELECT id FROM staged_deposits)"
)

_REMODELLED_TABLES = (
    "abon_tariffs",
    "bills",
    "builds",
    "districts",
    "fees",
    "groups",
    "internet_main",
    "payments",
    "streets",
    "users",
    "users_contacts",
    "users_pi",
)

# Tables published by each load job. The JDBC writer can't update rows or encrypt PINs, so new deposits and
# cards go to staging tables, and a single statement in the database completes the load.
JOB_TABLES = {
    "load_payments": [
        TargetTable(
            "payments",
            "payments",
            (
                "target_uid AS uid",
                "target_bill_id AS bill_id",
                "amount AS sum",
                "paid_at AS date",
                "ext_id",
            ),
            match=("ext_id",),
        )
    ],
    "load_ip_pools": [
        TargetTable(
            "ip_pools",
            "ippools",
            (
                "pool_name AS name",
                "netmask",
                "ip",
                "dns",
                "gateway",
                "vlan",
                "comments",
                "is_static AS static",
                "counts",
            ),
            match=("name", "ip", "comments"),
        )
    ],
    "load_prepaid_cards": [
        TargetTable(
            "cards",
            "staged_cards",
            (
                "serial",
                "card_number AS number",
                "admin_id AS aid",
                "expire",
                "amount AS sum",
                "pin",
                "created",
                "status",
            ),
        )
    ],
    "load_devices": [
        TargetTable(
            "devices",
            "nas",
            [f"{column} AS {field}" for column, field in TARGET_DEVICE_FIELDS.items()],
            match=("NAS_NAME", "NAS_IP", "MAC"),
            where="file_name IS NOT NULL",
        )
    ],
    "sync_balances": [
        TargetTable(
            "bills",
            "staged_deposits",
            ("bill_id AS id", "deposit"),
            where="changed",
            finish=UPDATE_DEPOSITS_SQL,
        )
    ],
    "remodel_database": [TargetTable(name, name) for name in _REMODELLED_TABLES],
}


def publish(
    output: Output, database: Database, tables: Sequence[TargetTable]
) -> list[str]:
    """Write the tables and return the post-load SQL statements that still need to be run.

    Publishing is idempotent: a rerun creates no duplicates, even after a partial failure.
    """
    for table in tables:
        df = (
            output.table(table.stored)
            .read()
            .filter(table.where)
            .selectExpr(*table.columns)
        )
        if table.match:
            existing = database.read(output.spark, table.name)
            df = df.join(
                existing,
                [df[key].eqNullSafe(existing[key]) for key in table.match],
                "left_anti",
            )
            # Materialize first so that no task reads the target table while another is writing to it.
            df = materialize(df)
        database.write(df, table.name, replace=not table.match)
    return [table.finish for table in tables if table.finish]
