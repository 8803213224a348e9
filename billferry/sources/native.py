"""Map billing systems' native tables to the snapshot schema so that the load jobs can run on them.

Each function takes the source tables, the target tables or both, depending on what the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.numbers import MONEY_TYPE
from billferry.operators.joins import union_by_name
from billferry.operators.ledger import FEE_TYPES
from billferry.operators.network import to_source_device_fields
from billferry.sources.source import Source
from billferry.workspace import materialize

# Maps columns of the native subscriber table, abon, to snapshot column names.
_ABON_COLUMNS = {
    "id": "uid",
    "password": "passwd",
    "groups": "group_code",
    "state": "status_code",
    "depozit": "balance",
    "tarif": "tariff_code",
    "second_name": "surname",
    "comment": "note",
    "pass": "passport_no",
    "pass_data": "passport_issuer",
    "apartment": "flat",
    "actual": "mobile_confirmed",
    "category": "connection_type",
}


def load_payment_history(source: Source, target: Source) -> Source:
    """Map ``bugh_plategi_stat`` and its payment types and users to the snapshot schema for the payment loads."""
    return Source.frames(
        source.spark,
        ledger=source["bugh_plategi_stat"].selectExpr(
            "plategid AS pay_id",
            "uid",
            "bughtypeid AS type_code",
            f"CAST(summa AS {MONEY_TYPE}) AS amount",
            "date AS paid_at",
        ),
        subscribers=source["users"].selectExpr("uid", "`user` AS login"),
        dictionaries=source["bugh_plategi_type"].selectExpr(
            "'pay_type' AS kind", "bughtypeid AS code"
        ),
        target_users=target["users"].selectExpr(
            "uid AS target_uid", "id AS login", "bill_id AS target_bill_id"
        ),
    )


def load_address_sectors(source: Source) -> Source:
    """Map ``sectors`` to the snapshot schema for the IP pool load."""
    renames = {
        "sectorid": "device_id",
        "mask": "netmask",
        "routers": "gateway",
        "dns_serv": "dns",
        "vlanid": "vlan",
    }
    return Source.frames(
        source.spark, devices=source["sectors"].withColumnsRenamed(renames)
    )


def load_network_nodes(source: Source) -> Source:
    """Map ``nodes`` to the snapshot schema for the node export."""
    nodes = source["nodes"].selectExpr("ownerid AS uid", "ipaddr AS ip", "mac")
    return Source.frames(source.spark, service_logins=nodes)


def load_target_accounts(target: Source) -> Source:
    """Map the target's ``users`` and ``bills`` to the snapshot schema for the balance sync."""
    return Source.frames(
        target.spark,
        subscribers=target["users"].selectExpr("uid", "id AS login"),
        bills=target["bills"].withColumnRenamed("id", "bill_id"),
    )


def load_target_devices(target: Source) -> Source:
    """Map the target's ``nas`` to the snapshot schema for the device load."""
    return Source.frames(
        target.spark,
        devices=target["nas"].toDF(*to_source_device_fields(target["nas"].columns)),
    )


def _build_subscribers(abon: DataFrame) -> DataFrame:
    derived_columns = {
        "house_id": F.col("id"),
        "passport_series": F.lit(None).cast("string"),
        "created": F.expr(
            "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', CAST(datetime AS timestamp_ntz))"
        ),
    }
    return abon.withColumns(derived_columns).withColumnsRenamed(_ABON_COLUMNS)


def _build_dictionaries(source: Source, target: Source) -> DataFrame:
    price_exprs = ("dayORmonth AS billed_by", "cost_day", "cost AS cost_month")
    return union_by_name(
        [
            source["groups"].selectExpr(
                "'group' AS kind",
                "id AS code",
                "name AS title",
                "comment AS description",
            ),
            source["streets"].selectExpr(
                "'street' AS kind", "id AS code", "street AS title"
            ),
            source["new_tarif"].selectExpr(
                "'tariff' AS kind", "id AS code", "name AS title", *price_exprs
            ),
            target["tarif_plans"].selectExpr(
                "'target_plan' AS kind", "id AS code", "tp_id AS ref_code"
            ),
        ]
    )


def _build_ledger(charges: DataFrame) -> DataFrame:
    # Charges have no id, and identical rows are distinct charges. A surrogate key prevents their deduplication.
    keyed_charges = materialize(
        charges.withColumn("pay_id", F.monotonically_increasing_id())
    )
    fees = keyed_charges.withColumns(
        {"type_code": F.lit(FEE_TYPES[0]), "amount": -F.col("summa")}
    )
    return fees.withColumnsRenamed(
        {"user": "uid", "date_start": "paid_at", "tarif": "reason"}
    )


def load_full_database(source: Source, target: Source) -> Source:
    """Map ``abon`` and its computers, modems, tariffs and charges to the snapshot schema for the remodelling jobs."""
    computers = source["comp"].withColumnsRenamed(
        {"user": "uid", "ip": "ip_text", "port": "port_name"}
    )
    modems = source["modem"].withColumnsRenamed(
        {"name_m": "device_name", "type": "model"}
    )
    null_id = F.lit(None).cast("bigint")
    return Source.frames(
        source.spark,
        subscribers=_build_subscribers(source["abon"]),
        # This system has no houses table, so derive one row from each subscriber's street and house number.
        houses=source["abon"].selectExpr(
            "id AS house_id", "street AS street_code", "house AS building"
        ),
        dictionaries=_build_dictionaries(source, target),
        service_logins=computers.withColumn("login_id", null_id),
        devices=modems.withColumn("device_id", null_id),
        ledger=_build_ledger(source["stat_serv_new"]),
    )
