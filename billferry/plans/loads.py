"""Table-to-table loads: balances, tariff changes, cards, devices, pools and nodes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.functions.dates import timestamp_ntz_literal, normalize_date
from billferry.functions.network import dotted, ip_from_text
from billferry.functions.text import concat_keep_empty, replace_delimiters
from billferry.operators.balances import (
    join_deposits_to_accounts,
    find_rejected_balance_lines,
)
from billferry.operators.joins import lookup, union_by_name, update_from
from billferry.operators.network import find_new_devices, to_source_device_fields
from billferry.operators.picking import last_per_key
from billferry.operators.tariffs import get_current_links, tariff_periods
from billferry.options import CUTOVER_TIME, TRIAL_IMPORT_TIME
from billferry.sinks import Output
from billferry.sources import Data, Source
from billferry.sources.delimited import (
    parse_balance_lines,
    parse_card_lines,
    parse_plain_cells,
    unreadable_amounts,
)
from billferry.sources.text import FILE_ORDER
from billferry.workspace import run_concurrently

DEVICE_FILE_FIELDS = ("device_name", "ip", "mac")

# A used card has a date in its last field; an unused card has at most this many bytes there.
_MAX_UNUSED_MARKER_LENGTH = 6
_CARD_ADMIN = 1
_ADDRESSES_PER_POOL = 253


def sync_balances(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Overwrite the deposit of every bill of a login with the sum on that login's last line.

    The bills are written whole as a new table version; unknown logins and unreadable sums go to
    ``quarantine``. Returns (bill_id, uid, deposit, changed).
    """
    source = Source.of(spark, data).with_feed("balances", feed_dir)
    with Output(spark, out_dir).all_or_nothing() as output:
        latest_lines = output.store(
            "last_lines",
            last_per_key(
                parse_balance_lines(source.feed("balances")), "login", *FILE_ORDER
            ),
        )
        updated = update_from(
            source["bills"],
            join_deposits_to_accounts(latest_lines, source["subscribers"]),
            "uid",
            ["deposit"],
        )
        rejected = find_rejected_balance_lines(latest_lines, source["subscribers"])
        bills = output.table("bills")
        write_tasks = {
            "bills": partial(bills.replace, updated, changed=F.count_if("changed")),
            "quarantine": partial(output.table("quarantine").replace, rejected),
        }
        write_results = run_concurrently(spark, write_tasks)
    output.report(
        changed=write_results["bills"].figures["changed"],
        quarantined=write_results["quarantine"].rows,
    )
    return bills.read().select("bill_id", "uid", "deposit", "changed")


def delta_tariff_export(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    trial: datetime = TRIAL_IMPORT_TIME,
    as_of: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Export the subscribers whose tariff changed between the trial import and cutover.

    The trial snapshot is stored in the ``tariffs`` table, and only the changes are upserted into it.
    """
    source = Source.of(spark, data)

    def get_snapshot(timestamp: datetime) -> DataFrame:
        links = get_current_links(
            source["tariff_links"], source.codes("tariff"), timestamp
        )
        return links.select("uid", "tariff_code", "assigned_at").join(
            source["subscribers"], "uid", "left_semi"
        )

    with Output(spark, out_dir).all_or_nothing() as output:
        tariffs = output.keyed_table("tariffs", keys=["uid"], newest=["assigned_at"])
        tariffs.replace(get_snapshot(trial))
        comparison = lookup(
            get_snapshot(as_of), tariffs.read(), "uid", old_code="tariff_code"
        )
        changes = output.store(
            "changes",
            comparison.filter("tariff_code IS DISTINCT FROM old_code").selectExpr(
                "uid",
                "IF(old_code IS NULL, 'insert', 'update') AS action",
                "old_code",
                "tariff_code AS new_code",
                "assigned_at AS changed_at",
            ),
        )
        write_result = tariffs.upsert(
            changes.selectExpr(
                "uid", "new_code AS tariff_code", "changed_at AS assigned_at"
            )
        )
    output.report(changes=write_result.rows)
    return changes


def build_tariff_periods(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    as_of: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Overwrite the table of tariff periods per subscriber. The import file cannot represent this history."""
    source = Source.of(spark, data)
    periods = tariff_periods(source["tariff_links"], source.codes("tariff"), as_of)
    return Output(spark, out_dir).store(
        "tariff_periods", periods.join(source["subscribers"], "uid", "left_semi")
    )


def load_prepaid_cards(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    as_of: datetime = CUTOVER_TIME,
    feed_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Stage card files for the target's card table. PINs remain in plaintext, to be encrypted by the database.

    A dry run returns the same rows and writes nothing.
    """
    lines = parse_card_lines(
        Source.of(spark, data).with_feed("cards", feed_dir).feed("cards")
    )
    cards = lines.fillna("").select(
        *FILE_ORDER,
        "card_number",
        "pin",
        "amount",
        normalize_date("expiry", "card").alias("expire"),
        (F.octet_length("used_on") > _MAX_UNUSED_MARKER_LENGTH)
        .cast("int")
        .alias("status"),
        F.lit("").alias("serial"),
        F.lit(_CARD_ADMIN).alias("admin_id"),
        timestamp_ntz_literal(as_of).alias("created"),
    )
    if dry_run:
        return cards
    output = Output(spark, out_dir)
    output.report(
        **output.replace_all(
            {"cards": cards, "unreadable_amounts": unreadable_amounts(lines)}
        )
    )
    return output.table("cards").read()


def load_devices(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    fields: Sequence[str] = DEVICE_FILE_FIELDS,
    feed_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Append new devices from inventory files and return the rows added by this run.

    The first run seeds the output's ``devices`` table from the source; later runs deduplicate against
    that table, so the load is idempotent. A dry run returns the same rows and writes nothing.
    ``fields`` may use the target's field names, such as NAS_NAME, NAS_IP and MAC.
    """
    source = Source.of(spark, data).with_feed("devices", feed_dir)
    output = Output(spark, out_dir)
    fields = to_source_device_fields(fields)
    incoming = parse_plain_cells(source.feed("devices"), fields, "\t")
    table = output.table("devices")
    is_first_run = not table.exists()
    # The stored schema is the union of the source device columns and the file columns.
    schema_template = incoming.withColumn("identifier", F.lit("")).limit(0)
    existing = (
        union_by_name([source["devices"], schema_template])
        if is_first_run
        else table.read()
    )
    new_devices = find_new_devices(incoming, existing, fields, FILE_ORDER)
    if dry_run:
        return new_devices
    if is_first_run:
        table.replace(existing)
    write_result = table.append(union_by_name([existing.limit(0), new_devices]))
    output.report(added=write_result.rows)
    return table.rows_of(write_result).select(*new_devices.columns)


def load_ip_pools(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Convert address sectors to the target's static IP pools. Invalid addresses are loaded as null."""
    sectors = Source.of(spark, data)["devices"].filter("sector IS NOT NULL")
    pools = sectors.select(
        "device_id",
        F.col("sector").alias("pool_name"),
        ip_from_text("subnet").alias("ip"),
        ip_from_text("netmask").alias("netmask"),
        ip_from_text("gateway").alias("gateway"),
        "dns",
        "vlan",
        F.concat("iface", F.lit("/"), "device_id").alias("comments"),
        F.lit(1).alias("is_static"),
        F.lit(_ADDRESSES_PER_POOL).alias("counts"),
    )
    return Output(spark, out_dir).store("ip_pools", pools)


def export_nodes(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write each network node's owner, IP address and MAC as plain tab-separated lines, and read them back."""
    line = concat_keep_empty(
        "\t", F.col("uid").cast("string"), dotted("ip"), replace_delimiters("mac")
    )
    sink = Output(spark, out_dir).text("nodes")
    sink.replace(Source.of(spark, data)["service_logins"].select(line.alias("line")))
    return sink.read()
