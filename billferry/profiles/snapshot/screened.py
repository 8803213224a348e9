"""Snapshot profiles for sources containing pseudo-accounts. Logins are validated and rejected rows are reported."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import functions as F

from billferry.functions.codecs import from_cp1251
from billferry.functions.dates import epoch_date, normalize_date
from billferry.functions.numbers import fixed_point_balance
from billferry.functions.people import password_or_default
from billferry.functions.text import unless_junk
from billferry.operators.accounts import get_first_service_logins
from billferry.operators.attributes import (
    get_identity_attributes,
    repeated_attributes,
    with_latest_attributes,
)
from billferry.operators.joins import lookup, with_title
from billferry.operators.logins import STRICT_LOGIN_CHECKS, validate_logins
from billferry.operators.picking import first_per_key
from billferry.operators.tariffs import with_period_start
from billferry.options import Options
from billferry.profiles.snapshot.common import (
    accounts,
    load_gazetteer,
    select_login_columns,
    standalone_services,
)
from billferry.records import Records
from billferry.sources import Source


def legacy_charset(source: Source, options: Options) -> Records:
    """Build records from a CP1251 database with redacted passwords and placeholder values in unused fields."""
    attribute_codes = get_identity_attributes(
        "phone", "passport_no", "passport_issuer", "passport_date"
    )
    columns = (
        "passwd_cp1251",
        "fio_cp1251",
        "IF(enabled != 0, 0, 1) AS disabled",
        "parent_id AS gid",
        "house_id",
    )
    df, rejected_df = validate_logins(
        accounts(source, options, *columns), ["missing", "range"]
    )
    df = with_latest_attributes(df, source["attribute_values"], attribute_codes)
    df = (
        load_gazetteer(source)
        .describe(df, "street", "building")
        .withColumns(
            {
                "password": password_or_default(
                    from_cp1251("passwd_cp1251"), options.default_password
                ),
                "fio": unless_junk(from_cp1251("fio_cp1251")),
                **{
                    name: unless_junk(name)
                    for name in (*attribute_codes, "street", "building")
                },
            }
        )
    )
    fields = {
        "3.FIO": "fio",
        "1.DISABLE": "disabled",
        "1.GID": "gid",
        "3.PHONE": "phone",
        "3.PASPORT_NUM": "passport_no",
        "3.PASPORT_GRANT": "passport_issuer",
        "3.PASPORT_DATE": "passport_date",
        "3.ADDRESS_STREET": "street",
        "3.ADDRESS_BUILD": "building",
    }
    return Records(
        select_login_columns(df, *fields.values()),
        {**fields, "3.PASPORT_DATE": normalize_date("passport_date", "passport")},
        findings={
            "dropped": rejected_df,
            "repeated_attributes": repeated_attributes(
                source["attribute_values"], attribute_codes.values()
            ),
        },
    )


def _build_child_login_records(
    source: Source, options: Options, columns: Sequence[str], attributes: Sequence[str]
) -> Records:
    contracts_df = accounts(source, options, "bill_id", *columns).drop(
        "login", "password"
    )
    logins_df = get_first_service_logins(source["service_logins"]).withColumn(
        "child", F.struct("login", "password")
    )
    df, rejected_df = validate_logins(
        contracts_df.join(logins_df, "uid", "left"), STRICT_LOGIN_CHECKS
    )
    df = with_period_start(df, source["tariff_links"], options.as_of)
    attribute_codes = get_identity_attributes(
        "passport_series", "passport_no", *attributes
    )
    df = with_latest_attributes(df, source["attribute_values"], attribute_codes)
    df = lookup(
        df,
        source["bills"],
        "bill_id",
        balance=fixed_point_balance("rest_e10", "debit_e10", "credit_e10"),
    )
    df = df.withColumns(
        {
            "password": password_or_default("password", options.default_password),
            "passport": F.concat("passport_series", "passport_no"),
        }
    )
    fields = {
        "4.IP": "ip",
        "11.IPTV_LOGIN": "iptv_login",
        "11.IPTV_PASSWORD": "iptv_password",
        "5.SUM": "balance",
        "1.ACTIVATE": "activate",
        "3.PASPORT_NUM": "passport",
    }
    return Records(df, fields, findings={"dropped": rejected_df})


def child_logins(source: Source, options: Options) -> Records:
    """Build contract records keyed by their Internet child login, with balances from fixed-point amounts."""
    records = _build_child_login_records(source, options, (), ())
    return replace(
        records, rows=select_login_columns(records.rows, *records.fields.values())
    )


def child_logins_all_fields(source: Source, options: Options) -> Records:
    """Extend ``child_logins`` with address, passport and the first standalone service, removing placeholder values."""
    columns = (
        "contract",
        "created",
        "email",
        "fio",
        "mobile",
        "tariff_code",
        "house_id",
    )
    records = _build_child_login_records(
        source, options, columns, ("passport_issuer", "passport_date")
    )
    df = load_gazetteer(source).describe(
        records.rows, "building", "street", "city", "district_code"
    )
    df = with_title(df, source.codes("district"), "district_code", "district")
    df = lookup(df, source.codes("tariff"), "tariff_code", "code", tariff_code="code")
    service_struct = F.struct("service_code", "service_name", "price")
    df = lookup(
        df,
        first_per_key(standalone_services(source), "uid", "link_id"),
        "uid",
        service=service_struct,
    )
    fields = {
        "12.TP_ID": "service.service_code",
        "12.TP_NAME": "service.service_name",
        "12.TP_SUM": "service.price",
        "3.ADDRESS_BUILD": "building",
        "3.ADDRESS_STREET": "street",
        "3.CITY": "city",
        "3.CONTRACT_DATE": epoch_date("created", options.zone),
        "3.CONTRACT_ID": "contract",
        "3.EMAIL": "email",
        "3.FIO": "fio",
        "3.PASPORT_DATE": normalize_date("passport_date", "passport"),
        "3.PASPORT_GRANT": "passport_issuer",
        "3.PHONE": "mobile",
        "3._REGION": "district",
        "4.LOGIN": "child.login",
        "4.PASSWORD": "child.password",
        "4.TP_NUM": "tariff_code",
    }
    enriched_records = replace(records, rows=df).with_fields(fields)
    return enriched_records.map_free_text(
        lambda text: unless_junk(text, wiped=True)
    ).narrowed()
