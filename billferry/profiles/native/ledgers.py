"""Profiles for billing systems whose balance or credit must be derived from a ledger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.functions.codecs import decrypt_text, build_key_subquery
from billferry.functions.dates import epoch_date, epoch_time, timestamp_ntz_literal
from billferry.functions.network import dotted
from billferry.functions.numbers import join_with_commas, set_bits
from billferry.functions.people import split_city
from billferry.functions.text import extract_or_null
from billferry.operators.attributes import with_latest_attributes
from billferry.operators.joins import lookup_deduplicated, lookup
from billferry.operators.ledger import (
    CREDIT_FIELDS,
    is_credit,
    split_credit,
    with_ledger_balance,
)
from billferry.operators.tariffs import scheduled_changes
from billferry.options import Options, require_key_phrase
from billferry.profiles.native.common import (
    build_records_by_login,
    with_standard_columns,
)
from billferry.records import Records
from billferry.sources import Source

_STREET = "3.ADDRESS_STREET"

# Maps dopvalues attribute codes to target fields. The street attribute is a foreign key to p_street.
ATTRIBUTE_FIELDS = {
    1: "3.SPEED_IN",
    2: "3.SPEED_OUT",
    3: "3._TCP_24",
    4: "4.CID",
    5: _STREET,
    6: "3.ADDRESS_BUILD",
    7: "3._DOFIELD_7",
    8: "3.ADDRESS_FLAT",
    9: "3.PHONE",
    10: "3._COMMENTS",
    14: "3._CHECK_LINE",
    15: "3.PASPORT_NUM",
    16: "3.TAX_NUMBER",
    17: "3.REG_ADDRESS",
    19: "3.EMAIL",
    20: "3._PON",
    21: "3.ADDRESS_BLOCK",
    22: "3._SKIP_SMS",
    23: "3._PHONE2",
    24: "3._IPTV_MAC",
    25: "3.SWITCH_PASSWORD",
    27: "3._PASPORT_INFO",
    28: "3._ADS_POINT",
    29: "3._NEXT_IPTV_TP",
    30: "3._MEDIA_PLAYER",
    31: "3._ROUTER",
    32: "3._NEXT_INTERNET_TP",
    33: "3._CONNECT_PRICE",
    34: "3._BUILD_TYPE",
    35: "3._USER_TYPE",
    36: "3._REFERRER",
    37: "3._IPTV_TP",
    38: "3._SPEED_CONNECT",
    39: "3._CPE_UNITS",
}

# Attribute mapping for installations that also track switches, VLANs and IPTV devices.
NETWORK_ATTRIBUTE_FIELDS = {
    4: "4.CID",
    13: "3._SKIP_SMS",
    14: "3._PHONE3",
    20: "3._CPE_UNITS",
    21: _STREET,
    22: "3.ADDRESS_BUILD",
    23: "3.FLOOR",
    24: "3.ADDRESS_FLAT",
    25: "3.PHONE",
    26: "3._COMMENTS",
    27: "3._ADDRESS_BLOCK",
    28: "3.ENTRANCE",
    29: "3._CELL_PHONE",
    32: "3._SEX",
    33: "3.BIRTH_DATE",
    35: "3._USER_TYPE",
    36: "4.NAS_STATUS",
    45: "4.PORT",
    58: "3.EMAIL",
    62: "3._SN_ONU",
    63: "3._ONU_MAC",
    85: "3.PASPORT_NUM",
    86: "3.PASPORT_GRANT",
    87: "3.PASPORT_DATE",
    88: "3.REG_ADDRESS",
    91: "3._PHONE2",
}

_SPLIT_CREDIT_FIELDS = {**CREDIT_FIELDS, "3._SUM1": "balance", "3._SUM2": "credit"}


def ledger_balances(source: Source, options: Options) -> Records:
    """Map ``customers``, using the id as the login and the sum of each customer's ``cash`` rows as the balance."""
    customers = with_standard_columns(source["customers"], uid="id", password="pin")
    df = with_ledger_balance(
        customers, source["cash"].selectExpr("customerid AS uid", "value AS amount")
    )
    df = lookup_deduplicated(df, source["assignments"], "uid", "customerid", "tariffid")
    df = lookup_deduplicated(
        df,
        source["customerassignments"],
        "uid",
        "customerid",
        "customergroupid AS group_code",
    )
    fields = {
        "1.DISABLE": "deleted",
        "1.GID": "group_code",
        "1.REGISTRATION": epoch_date("creationdate", options.zone),
        "3.ADDRESS_STREET": "address",
        "3.CITY": "city",
        "3.COMMENTS": "message",
        "3.EMAIL": "email",
        "3.FIO": "lastname",
        "3.PHONE": "phone1",
        "3.ZIP": "zip",
        "4.TP_ID": "tariffid",
        "5.SUM": "balance",
    }
    return build_records_by_login(
        df.withColumn("login", F.col("uid").cast("string")), options, fields
    )


def _read_ledger(source: Source, options: Options) -> DataFrame:
    ledger = source["pays"].withColumn("paid_at", epoch_time("time", options.zone))
    return ledger.withColumnsRenamed(
        {"mid": "uid", "cash": "amount", "type": "type_code"}
    )


def _read_decrypted_users(
    source: Source, options: Options
) -> tuple[DataFrame, dict[str, Column | str]]:
    password = decrypt_text(
        "passwd",
        build_key_subquery(source.spark, require_key_phrase(options.key_phrase)),
    )
    users = with_standard_columns(
        source["users"], uid="id", login="name", group_code="grp"
    ).withColumn("password", password)
    return users, {
        "1.GID": "grp",
        "1.REDUCTION": "discount",
        "1.UID": "uid",
        "3.COMMENTS": "comment",
        "3.CONTRACT_DATE": epoch_date("contract_date", options.zone),
        "3.CONTRACT_ID": "contract",
        "3.FIO": "fio",
    }


def _read_users_with_attributes(
    source: Source,
    options: Options,
    attribute_fields: Mapping[int, str],
    notes: DataFrame,
) -> tuple[DataFrame, dict[str, Column | str]]:
    df, fields = _read_decrypted_users(source, options)
    attribute_fields = (
        attribute_fields
        if options.attribute_fields is None
        else options.attribute_fields
    )
    attribute_values = with_standard_columns(
        source["dopvalues"], uid="parent_id", attr_code="dopfield_id"
    )
    df = with_latest_attributes(
        df, attribute_values, {f"attribute_{code}": code for code in attribute_fields}
    )
    fields |= {key: f"attribute_{code}" for code, key in attribute_fields.items()}

    plans = source["plans2"].selectExpr("id AS code", "name AS title")
    next_tariffs = source["users"].selectExpr(
        "id AS uid", "next_paket AS next_tariff_code"
    )
    notes = with_standard_columns(
        notes, pay_id="id" if "id" in notes.columns else "reason"
    )
    tariff_changes = scheduled_changes(next_tariffs, notes, plans, options.as_of)
    df = lookup(
        df, tariff_changes, "uid", change_on="change_on", change_name="tariff_name"
    )
    df = lookup(df, plans, "paket", "code", tariff_name="title")
    df = lookup(df, source["plans3"], "paket3", "id", television="name")

    street_id = extract_or_null(
        fields.get(_STREET, F.lit("")), r"\A\s*(\d{1,18})\s*\z"
    ).cast("bigint")
    df = df.withColumn("street_id", street_id)
    df = lookup(
        df,
        source["p_street"],
        "street_id",
        F.col("street").try_cast("bigint"),
        place="name_street",
    )
    address_parts = split_city("place")
    return df, fields | {
        _STREET: address_parts["street"],
        "3.CITY": address_parts["city"],
        "3._NEXT_PAKET": "next_paket",
        "4.IP": "ip",
        "4.TP_NAME": "tariff_name",
        "9.TP_NAMES": join_with_commas(set_bits("srvs")),
        "11.CHANGE_TP_NAME": "next_paket3",
        "11.TP_NAME": "television",
        "13.DATE": "change_on",
        "13.TP_NAME": "change_name",
    }


def versioned_attributes(source: Source, options: Options) -> Records:
    """Map ``users`` with versioned attributes from ``dopvalues``, and credit and scheduled changes from ``pays``."""
    ledger = _read_ledger(source, options)
    df, fields = _read_users_with_attributes(
        source, options, ATTRIBUTE_FIELDS, notes=ledger
    )
    df = split_credit(df, ledger.filter(is_credit()))
    fields |= {
        **_SPLIT_CREDIT_FIELDS,
        "3._FIELD_5": "street_id",
        "3._STARTDAY": "start_day",
    }
    return build_records_by_login(df, options, fields)


def versioned_attributes_with_network(source: Source, options: Options) -> Records:
    """Map the :func:`versioned_attributes` schema plus VLAN, switch, district and IPTV device, ignoring ledger rows."""
    df, fields = _read_users_with_attributes(
        source,
        options,
        NETWORK_ATTRIBUTE_FIELDS,
        notes=_read_ledger(source, options).limit(0),
    )
    active_subscriptions = source["usrvs"].filter(
        epoch_time("date_k", options.zone) > timestamp_ntz_literal(options.as_of)
    )
    df = lookup_deduplicated(
        df, active_subscriptions, "uid", "mid", "name AS subscription"
    )
    df = lookup_deduplicated(df, source["hlstv_device"], "uid", "mid", "`uuid`", "url")
    df = lookup_deduplicated(
        df, source["vlan2user"], "uid", "id", "high_vlan", "low_vlan"
    )
    df = lookup(
        df,
        source["p_switch_f"],
        "switch",
        nas=F.struct("bras", "serial", "ip", "mac", "name"),
    )
    df = lookup(
        df,
        source["p_street"],
        "street_id",
        F.col("street").try_cast("bigint"),
        region="region",
    )
    df = lookup(df, source["regions"], "region", "id", district="name")
    df = lookup(df, source["user_grp"], "grp", "grp_id", group_name="grp_name")
    fields |= {
        "1.GID_NAME": "group_name",
        "3._DISTRICT": "district",
        "4.NAS_DESCRIBE": "nas.bras",
        "4.NAS_IDENTIFIER": "nas.serial",
        "4.NAS_IP": "nas.ip",
        "4.NAS_MAC": "nas.mac",
        "4.NAS_NAME": "nas.name",
        "4.SERVER_VLAN": "high_vlan",
        "4.VLAN": "low_vlan",
        "5.SUM": "balance",
        "11.PLAYLIST": "url",
        "11.SUBSCRIBE_ID": "uuid",
        "11.TP_ID": "paket3",
        "11.TP_NAME": F.coalesce("television", "subscription"),
    }
    return build_records_by_login(df, options, fields)


def credit_accounts(source: Source, options: Options) -> Records:
    """Map ``users`` joined to ``data0`` addresses, ``users_services``, ``ip_pool`` and credit of any type in ``pays``."""
    df, fields = _read_decrypted_users(source, options)
    df = split_credit(
        df, _read_ledger(source, options).filter(is_credit(any_type=True))
    )
    address_columns = (
        "_adr_city",
        "_adr_street",
        "_adr_house",
        "_adr_room",
        "_adr_telefon",
    )
    df = lookup_deduplicated(df, source["data0"], "uid", "uid", *address_columns)
    df = lookup_deduplicated(df, source["ip_pool"], "uid", "uid", "ip")
    df = lookup_deduplicated(df, source["users_services"], "uid", "uid", "service_id")
    df = lookup(df, source["services"], "service_id", service_name="title")
    address_parts = split_city("_adr_street")
    fields |= {
        **_SPLIT_CREDIT_FIELDS,
        "3.ADDRESS_BUILD": "_adr_house",
        "3.ADDRESS_FLAT": "_adr_room",
        _STREET: address_parts["street"],
        "3.CITY": F.coalesce(address_parts["city"], "_adr_city"),
        "3.PHONE": "_adr_telefon",
        "4.IP": dotted("ip"),
        "4.TP_NAME": "service_name",
    }
    return build_records_by_login(df, options, fields)
