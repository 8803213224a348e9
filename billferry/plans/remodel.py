"""Transform a source database into the target schema, for migrations that bypass the importer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.functions.dates import epoch_time, timestamp_ntz_literal
from billferry.functions.network import ip_from_text
from billferry.functions.numbers import MONEY_TOTAL_TYPE
from billferry.operators.accounts import contact_rows
from billferry.operators.addresses import (
    MAIN_DISTRICT,
    AddressDimensions,
    address_dimensions,
)
from billferry.operators.joins import lookup, union_by_name, with_title
from billferry.operators.ledger import FEE_TYPES, deduplicate_entries
from billferry.options import CUTOVER_TIME
from billferry.sinks import Output
from billferry.sources import Data, Source

# The tariffs that become periodic add-on charges in the target.
PERIODIC_TARIFFS = (154, 155, 156, 157, 163, 164, 165, 182, 183)

# Default target plan for subscribers whose tariff has no mapping.
FALLBACK_PLAN = 111

# Modems are identified by this IP prefix. They all belong to one service account with one plan.
MODEM_NETWORK = "172.17."
MODEM_UID = 2
MODEM_PLAN = 1

# A closed account with this status isn't disabled.
_REOPENED_STATUS = 3

# Admin id and IP address recorded on opening balance payments.
_OPENING_ADMIN, _OPENING_HOST = 2, "127.0.0.1"

# Maps each users_pi column to its source subscriber column. Only some sources have the last four.
_PERSONAL_COLUMNS = {
    "uid": "uid",
    "fio": "first_name",
    "fio2": "surname",
    "email": "email",
    "comments": "note",
    "pasport_num": "passport",
    "contract_id": "uid",
    "address_street": "street",
    "address_build": "building",
    "address_flat": "flat",
    "location_id": "location_id",
    "fio3": "third_name",
    "pasport_grant": "passport_issuer",
    "_actual_mob": "mobile_confirmed",
    "_connection_type": "connection_type",
}

# The column of each table that is summed as its control total.
_MONEY_COLUMNS = {
    "bills": "deposit",
    "payments": "sum",
    "abon_tariffs": "price",
    "fees": "sum",
}


def _internet_services(source: Source) -> DataFrame:
    owners = lookup(
        source["subscribers"],
        source.codes("target_plan"),
        "tariff_code",
        "code",
        plan="ref_code",
    )
    computers = source["service_logins"].selectExpr(
        "'computer' AS source",
        "login_id AS source_id",
        "uid",
        "ip_text AS ip",
        "mac AS cid",
        "port_name",
    )
    modems = (
        source["devices"]
        .filter(F.col("ip").startswith(MODEM_NETWORK))
        .selectExpr(
            "'modem' AS source",
            "device_id AS source_id",
            f"{MODEM_UID} AS uid",
            "ip",
            "mac AS cid",
            f"{MODEM_PLAN} AS plan",
            "concat(device_name, model) AS comments",
        )
    )
    computers = lookup(
        computers, owners, "uid", plan=F.coalesce("plan", F.lit(FALLBACK_PLAN))
    )
    return union_by_name([computers, modems]).withColumn("ip", ip_from_text("ip"))


def _build_addresses(source: Source) -> AddressDimensions:
    houses = with_title(
        source["houses"], source.codes("street"), "street_code", "street"
    )
    return address_dimensions(
        source["subscribers"], houses.select("house_id", "street", "building")
    )


def _select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a ``{new: old}`` mapping, skipping any that are missing from ``df``."""
    return df.selectExpr(
        *(f"{old} AS {new}" for new, old in column_mapping.items() if old in df.columns)
    )


def _personal_details(
    subscribers: DataFrame, addresses: AddressDimensions
) -> DataFrame:
    enriched = addresses.locate(subscribers).withColumn(
        "passport", F.concat_ws(" ", "passport_series", "passport_no")
    )
    return _select_and_rename(enriched, _PERSONAL_COLUMNS)


def _fees(ledger: DataFrame) -> DataFrame:
    """Return the deduplicated fee history. The source has no per-fee balance, so ``last_deposit`` equals ``sum``."""
    fees = deduplicate_entries(
        ledger.filter(F.col("type_code").isin(*FEE_TYPES)),
        "uid",
        "amount",
        "paid_at",
        "reason",
    )
    return fees.selectExpr(
        "uid",
        "uid AS bill_id",
        "reason AS dsc",
        "paid_at AS date",
        "-amount AS sum",
        "-amount AS last_deposit",
    )


def _build_account_tables(
    subscribers: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    accounts = subscribers.withColumns(
        {
            "registration": epoch_time("created"),
            "date": timestamp_ntz_literal(as_of),
            "ip": ip_from_text(F.lit(_OPENING_HOST)),
        }
    )
    return {
        "users": accounts.selectExpr(
            "uid",
            "login AS id",
            "group_code AS gid",
            f"IF(killed = 'killed' AND status_code IS DISTINCT FROM {_REOPENED_STATUS}, 1, 0) AS disable",
            "uid AS bill_id",
            "registration",
            "passwd AS password",
        ),
        "bills": accounts.selectExpr(
            "uid AS id", "uid", "balance AS deposit", "registration"
        ),
        "payments": accounts.selectExpr(
            "uid",
            "balance AS sum",
            "date",
            "ip",
            f"{_OPENING_ADMIN} AS aid",
            "'Migration' AS inner_describe",
        ),
        "users_contacts": contact_rows(subscribers).withColumnRenamed(
            "contact", "value"
        ),
    }


def build_target_tables(
    source: Source, as_of: datetime, periodic_tariffs: Sequence[int]
) -> dict[str, DataFrame]:
    """Build the twelve target tables, keyed by name. Passwords are left in plaintext for the database to encrypt."""
    addresses = _build_addresses(source)
    addon_tariffs = source.codes("tariff").filter(F.col("code").isin(*periodic_tariffs))
    return {
        "fees": _fees(source["ledger"]),
        **_build_account_tables(source["subscribers"], as_of),
        "users_pi": _personal_details(source["subscribers"], addresses),
        "internet_main": _internet_services(source).selectExpr(
            "uid", "ip", "cid", "port_name AS port", "plan AS tp_id", "comments"
        ),
        "streets": addresses.streets,
        "builds": addresses.builds,
        "districts": source.spark.sql(
            f"SELECT {MAIN_DISTRICT} AS id, 'Main District' AS name, '' AS comments"
        ),
        "groups": _select_and_rename(
            source.codes("group"),
            {"gid": "code", "name": "title", "descr": "description"},
        ),
        "abon_tariffs": addon_tariffs.selectExpr(
            "code AS id",
            "title AS name",
            "IF(billed_by = 'day', 0, 1) AS period",
            "IF(billed_by = 'day', cost_day, cost_month) AS price",
        ),
    }


def _control_totals(name: str, df: DataFrame) -> DataFrame:
    total_amount = (
        F.sum(_MONEY_COLUMNS[name]) if name in _MONEY_COLUMNS else F.lit(None)
    )
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        total_amount.cast(MONEY_TOTAL_TYPE).alias("total"),
    )


def remodel_database(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    as_of: datetime = CUTOVER_TIME,
    periodic_tariffs: Sequence[int] = PERIODIC_TARIFFS,
) -> DataFrame:
    """Atomically overwrite the twelve target tables, then read them back and return row counts and control totals."""
    with Output(spark, out_dir).all_or_nothing() as output:
        row_counts = output.replace_all(
            build_target_tables(Source.of(spark, data), as_of, periodic_tariffs)
        )
    output.report(**row_counts)
    return union_by_name(
        _control_totals(name, output.table(name).read()) for name in row_counts
    )


def remodel_internet_services(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``internet_services`` with all computers and modems. Computers get their owner's target plan."""
    return Output(spark, out_dir).store(
        "internet_services", _internet_services(Source.of(spark, data))
    )


def build_address_dimensions(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write the ``streets`` and ``builds`` dimension tables and return each subscriber's resolved address."""
    source = Source.of(spark, data)
    output = Output(spark, out_dir)
    addresses = _build_addresses(source)
    output.report(
        **output.replace_all({"streets": addresses.streets, "builds": addresses.builds})
    )
    return addresses.locate(source["subscribers"].select("uid", "house_id")).drop(
        "house_id"
    )


def unpivot_contacts(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``contacts`` with one row per subscriber phone or mobile number."""
    return Output(spark, out_dir).store(
        "contacts", contact_rows(Source.of(spark, data)["subscribers"])
    )
