"""Snapshot profiles that derive the balance or credit from ledger entries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.codecs import decrypt_text, build_key_subquery
from billferry.functions.dates import epoch_date
from billferry.functions.numbers import join_with_commas, set_bits
from billferry.functions.people import split_city
from billferry.operators.attributes import with_latest_attributes
from billferry.operators.joins import lookup, with_title
from billferry.operators.ledger import (
    CREDIT_FIELDS,
    deduplicate_entries,
    is_credit,
    split_credit,
    with_ledger_balance,
)
from billferry.operators.logins import deduplicate_by_login
from billferry.operators.tariffs import scheduled_changes
from billferry.options import Options, require_key_phrase
from billferry.profiles.snapshot.common import (
    accounts,
    load_gazetteer,
    select_login_columns,
)
from billferry.records import Records
from billferry.sources import Source

# Default mapping of attribute code to target field. The street attribute holds a street code.
ATTRIBUTE_FIELDS = {
    4: "4.CID",
    6: "3.ADDRESS_BUILD",
    8: "3.ADDRESS_FLAT",
    9: "3.PHONE",
    19: "3.EMAIL",
    5: "3.ADDRESS_STREET",
}
_ATTRIBUTE_COLUMNS = {
    "4.CID": "mac",
    "3.ADDRESS_BUILD": "building",
    "3.ADDRESS_FLAT": "flat",
    "3.PHONE": "phone",
    "3.EMAIL": "email",
    "3.ADDRESS_STREET": "street",
}

# Default mapping of attribute code to target field for the additional fields in the full export.
SITE_ATTRIBUTE_FIELDS = {
    2: "3.SPEED_OUT",
    10: "3._COMMENTS",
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


def ledger_balances(source: Source, options: Options) -> Records:
    """Build records with the customer ID as the login and the sum of all ledger entries as the balance."""
    group_df = (
        source["group_links"].groupBy("uid").agg(F.min("group_code").alias("code"))
    )
    tariff_df = (
        source["tariff_links"]
        .groupBy("uid")
        .agg(F.min_by("tariff_code", "link_id").alias("code"))
    )
    df = accounts(source, options, "created", "fio").filter("uid != 0")
    df = with_ledger_balance(df, deduplicate_entries(source["ledger"], "uid", "amount"))
    df = lookup(
        lookup(df, group_df, "uid", group_code="code"),
        tariff_df,
        "uid",
        tariff_code="code",
    )
    return Records(
        df.withColumn("login", F.col("uid").cast("string")),
        {
            "1.GID": "group_code",
            "1.REGISTRATION": epoch_date("created", options.zone),
            "3.FIO": "fio",
            "4.TP_ID": "tariff_code",
            "5.SUM": "balance",
        },
    )


def _read_accounts_with_credit(
    source: Source, options: Options, *columns: str, any_type: bool
) -> DataFrame:
    decryption_key = build_key_subquery(
        source.spark, require_key_phrase(options.key_phrase)
    )
    df = deduplicate_by_login(
        accounts(source, options, "passwd_aes", "balance", *columns)
    )
    credits_df = deduplicate_entries(
        source["ledger"].filter(is_credit(any_type=any_type)),
        "uid",
        "amount",
        "paid_at",
    )
    return split_credit(df, credits_df).withColumn(
        "password", decrypt_text("passwd_aes", decryption_key)
    )


def _build_attribute_records(
    source: Source, options: Options, defaults: Mapping[int, str], *columns: str
) -> Records:
    code_to_field = (
        defaults if options.attribute_fields is None else options.attribute_fields
    )
    field_to_column = {
        key: _ATTRIBUTE_COLUMNS.get(key, f"attribute_{code}")
        for code, key in code_to_field.items()
    }

    df = _read_accounts_with_credit(
        source, options, "tariff_code", "service_mask", *columns, any_type=False
    )
    column_to_code = {field_to_column[key]: code for code, key in code_to_field.items()}
    df = with_latest_attributes(df, source["attribute_values"], column_to_code)
    if "street" in column_to_code:
        keyed_df = df.withColumn("street_code", F.col("street"))
        df = lookup(
            keyed_df,
            source.codes("street"),
            "street_code",
            F.col("code").cast("string"),
            street="title",
        )
    df = with_title(df, source.codes("tariff"), "tariff_code", "tariff_name")
    df = df.fillna("", list(column_to_code)).withColumn(
        "services", join_with_commas(set_bits("service_mask"))
    )
    return Records(
        df,
        {
            **CREDIT_FIELDS,
            "4.TP_NAME": "tariff_name",
            **field_to_column,
            "9.TP_NAMES": "services",
        },
    )


def versioned_attributes(source: Source, options: Options) -> Records:
    """Build records from encrypted passwords, versioned attributes, ledger credits and an add-on bitmask."""
    records = _build_attribute_records(source, options, ATTRIBUTE_FIELDS)
    return Records(
        select_login_columns(records.rows, *records.fields.values()), records.fields
    )


def versioned_attributes_all_fields(source: Source, options: Options) -> Records:
    """Extend ``versioned_attributes`` with site-specific fields and the scheduled tariff change."""
    columns = (
        "group_code",
        "note",
        "created",
        "contract",
        "fio",
        "next_tariff_code",
        "framed_ip",
    )
    records = _build_attribute_records(
        source, options, {**SITE_ATTRIBUTE_FIELDS, **ATTRIBUTE_FIELDS}, *columns
    )
    changes_df = scheduled_changes(
        source["subscribers"], source["ledger"], source.codes("tariff"), options.as_of
    )
    fields = {
        **records.fields,
        "1.GID": "group_code",
        "1.UID": "uid",
        "13.DATE": "change_on",
        "13.TP_NAME": "change_name",
        "3.COMMENTS": "note",
        "3.CONTRACT_DATE": epoch_date("created", options.zone),
        "3.CONTRACT_ID": "contract",
        "3.FIO": "fio",
        "3._NEXT_PAKET": "next_tariff_code",
        "3._SUM1": "balance",
        "3._SUM2": "credit",
        "4.IP": "framed_ip",
    }
    if "3.ADDRESS_STREET" in fields:
        address = split_city("street")
        fields |= {
            "3.ADDRESS_STREET": address["street"],
            "3.CITY": address["city"],
            "3._FIELD_5": "street_code",
        }
    df = lookup(
        records.rows,
        changes_df,
        "uid",
        change_on="change_on",
        change_name="tariff_name",
    )
    return Records(df, fields).narrowed()


def credit_accounts(source: Source, options: Options) -> Records:
    """Build records from encrypted passwords, credits of any type, linked services and combined city/street values."""
    subscriptions_df = source["tariff_links"].filter("service_code IS NOT NULL")
    first_service_df = subscriptions_df.groupBy("uid").agg(
        F.min_by("service_code", "link_id").alias("code")
    )

    df = _read_accounts_with_credit(
        source, options, "address", "house_id", any_type=True
    )
    df = lookup(df, first_service_df, "uid", service_code="code")
    df = with_title(df, source.codes("service"), "service_code", "service_name")
    df = load_gazetteer(source).describe(df, "city")
    address = split_city("address")
    df = df.withColumns(
        {"city": F.coalesce(address["city"], "city"), "street": address["street"]}
    )
    fields = {
        **CREDIT_FIELDS,
        "4.TP_NAME": "service_name",
        "3.CITY": "city",
        "3.ADDRESS_STREET": "street",
    }
    return Records(select_login_columns(df, *fields.values()), fields)
