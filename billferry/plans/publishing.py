"""Update the target's bills and devices from input files, recording every written value in an audit journal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.operators.balances import join_deposits_to_accounts
from billferry.operators.joins import union_by_name
from billferry.operators.network import (
    TARGET_DEVICE_FIELDS,
    find_new_devices,
    to_source_device_fields,
)
from billferry.operators.picking import last_per_key
from billferry.sinks import Output
from billferry.sinks.output import KeyedTable
from billferry.sinks.target import UPDATE_DEPOSITS_SQL
from billferry.sources import Data, Source
from billferry.sources.delimited import parse_balance_lines, parse_plain_cells
from billferry.sources.text import FILE_ORDER
from billferry.workspace import materialized

NAS_FILE_FIELDS = ("NAS_NAME", "NAS_IP", "MAC")


def _bills_table(target: Output) -> KeyedTable:
    return target.keyed_table("bills", keys=["bill_id"], newest=["revision"])


def read_published_bills(target: Output) -> DataFrame:
    """Read the latest revision of each bill written by :func:`publish_target_changes`."""
    return _bills_table(target).read().drop("revision")


def _changed_bills(source: Source, revisions: DataFrame) -> DataFrame:
    """Return a new revision, with ``old_deposit``, of each bill changed by the last balance line for its owner's login."""
    latest_balances = last_per_key(
        parse_balance_lines(source.feed("balances")), "login", *FILE_ORDER
    )
    deposits = join_deposits_to_accounts(latest_balances, source["subscribers"]).select(
        "uid", "deposit"
    )
    # A bill's owner is the same in every revision, so it is safe to join first and deduplicate only the matched bills.
    matched_bills = last_per_key(
        revisions.withColumnRenamed("deposit", "old_deposit").join(deposits, "uid"),
        "bill_id",
        "revision",
    )
    changed_bills = matched_bills.filter(
        "deposit IS DISTINCT FROM old_deposit"
    ).withColumn("revision", F.col("revision") + 1)
    return changed_bills.select(*revisions.columns, "old_deposit")


def _staged_deposits(changed_bills: DataFrame) -> DataFrame:
    return changed_bills.selectExpr("bill_id AS id", "old_deposit", "deposit")


def _added_devices(source: Source, nas: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the device file rows that match no existing device, using the target's field names."""
    fields = to_source_device_fields(fields)
    incoming = parse_plain_cells(source.feed("devices"), fields, "\t")
    existing = nas.toDF(*to_source_device_fields(nas.columns))
    return find_new_devices(incoming, existing, fields, FILE_ORDER).withColumnsRenamed(
        TARGET_DEVICE_FIELDS
    )


def _build_journal(deposits: DataFrame, devices: DataFrame) -> DataFrame:
    updates = deposits.selectExpr(
        "'bills' AS table_name",
        "string(id) AS row_key",
        "'deposit' AS field",
        "'update' AS action",
        "string(old_deposit) AS old_value",
        "string(deposit) AS new_value",
    )
    inserts = devices.unpivot(list(FILE_ORDER), None, "field", "new_value").dropna()
    row_key_sql = "concat(file_name, ':', line_no)"
    return updates.union(
        inserts.selectExpr(
            "'nas'", row_key_sql, "field", "'insert'", "NULL", "new_value"
        )
    )


def _apply_staged_changes(output: Output, changed_bills: DataFrame) -> None:
    """Write only the staged rows to the target tables and record them in the journal."""
    deposits, devices, nas = (
        output.table(name).read()
        for name in ("staged_deposits", "staged_devices", "nas")
    )
    _bills_table(output).upsert(changed_bills.drop("old_deposit"))
    output.table("nas").append(union_by_name([nas.limit(0), devices.drop(*FILE_ORDER)]))
    output.table("journal").append(_build_journal(deposits, devices))


def publish_target_changes(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    fields: Sequence[str] = NAS_FILE_FIELDS,
    dry_run: bool = False,
    balances_dir: str | None = None,
    devices_dir: str | None = None,
) -> DataFrame:
    """Apply only changed deposits and new devices to the target's ``bills`` and ``nas`` tables.

    The tables are stored in ``out_dir`` and initialized from the source. Only the differences are staged,
    in ``staged_deposits`` and ``staged_devices``, so reruns are idempotent. A changed bill is upserted
    as its next ``revision``; read the bills with :func:`read_published_bills`. The report includes the
    SQL statement that applies the staged deposits to a database target.

    Input files are read from ``balances_dir`` and ``devices_dir``, defaulting to the source's feeds.
    ``fields`` lists the columns of the device files, using the target's field names.

    Returns the journal of all runs: (table_name, row_key, field, action, old_value, new_value). A dry run
    returns the journal rows it would append, and writes nothing.
    """
    source = (
        Source.of(spark, data)
        .with_feed("balances", balances_dir)
        .with_feed("devices", devices_dir)
    )
    target = Output(spark, out_dir)
    if target.table("nas").exists():
        bills = target.table("bills").read()
        nas = target.table("nas").read()
    else:
        missing_columns = sorted(
            {"identifier", *to_source_device_fields(fields)}
            - {"", *source["devices"].columns}
        )
        devices = source["devices"].withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("string"))
        )
        bills = source["bills"].withColumn("revision", F.lit(0))
        nas = devices.withColumnsRenamed(TARGET_DEVICE_FIELDS)
    changed_bills = _changed_bills(source, bills)
    new_devices = _added_devices(source, nas, fields)
    if dry_run:
        return _build_journal(_staged_deposits(changed_bills), new_devices)
    with target.all_or_nothing() as transaction, materialized(
        changed_bills
    ) as bill_updates:
        if not transaction.table("nas").exists():
            transaction.replace_all({"bills": bills, "nas": nas})
        row_counts = transaction.replace_all(
            {
                "staged_deposits": _staged_deposits(bill_updates),
                "staged_devices": new_devices,
            }
        )
        _apply_staged_changes(transaction, bill_updates)
    target.report(**row_counts, statement=UPDATE_DEPOSITS_SQL)
    return target.table("journal").read()
