"""Snapshot profiles for schemas that store subscriber data across linked tables.

Each child table is reduced to one row per subscriber before joining to avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from billferry.functions.dates import period_bound
from billferry.functions.network import dotted, low_32_bits
from billferry.functions.numbers import megabits
from billferry.functions.text import unless_empty
from billferry.operators.accounts import IS_ACTIVE, inherit_from_company
from billferry.operators.joins import lookup, with_title
from billferry.operators.layouts import STATUS_FIELDS, with_status
from billferry.operators.logins import clean_logins, deduplicate_by_login
from billferry.operators.picking import first_per_key, last_per_key
from billferry.operators.tariffs import (
    TIMELINE_FIELDS,
    filter_accounts_with_tariff_history,
    with_tariff_timeline,
)
from billferry.options import Options
from billferry.profiles.snapshot.common import (
    accounts,
    load_gazetteer,
    select_login_columns,
)
from billferry.records import Records
from billferry.sources import Source


def company_billed(source: Source, options: Options) -> Records:
    """Build records for subscribers who may inherit their balance and credit from a paying company."""
    df = deduplicate_by_login(
        accounts(source, options, "company_id", "bill_id", "credit")
    )
    df = inherit_from_company(df, source["subscribers"], source["bills"])
    service_df = first_per_key(source["service_logins"], "uid", "login_id")
    df = lookup(
        df, service_df, "uid", tariff_code="tariff_code", mac="mac", ip=dotted("ip")
    )
    return Records(
        select_login_columns(
            df, "has_company", "deposit", "credit", "tariff_code", "mac", "ip"
        ),
        {
            "1.CREDIT": "credit",
            "4.CID": "mac",
            "4.IP": "ip",
            "4.TP_ID": "tariff_code",
            "5.SUM": "deposit",
        },
    )


def tariff_history(source: Source, options: Options) -> Records:
    """Build records for active subscribers with the tariff effective at ``as_of`` and the next scheduled change."""
    links_df = source["tariff_links"]
    tariffs_df = source.codes("tariff")
    active_df = accounts(
        source, options, "balance", "status_code", "deleted_at"
    ).filter(IS_ACTIVE)
    df = deduplicate_by_login(
        filter_accounts_with_tariff_history(
            active_df, links_df, tariffs_df, options.as_of
        )
    )
    df = lookup(
        df,
        last_per_key(source["service_logins"], "uid", "login_id"),
        "uid",
        ip="ip_text",
    )
    fields = {"5.SUM": "balance", **TIMELINE_FIELDS, "4.IP": "ip"}
    return Records(
        select_login_columns(
            with_tariff_timeline(df, links_df, tariffs_df, options.as_of),
            *fields.values(),
        ),
        fields,
    )


def linked_accounts(source: Source, options: Options) -> Records:
    """Build records for users with a non-deleted billing account, keeping the oldest row per user and per login."""
    bill_df = first_per_key(source["bills"].filter("is_deleted = 0"), "uid", "bill_id")
    link_df = first_per_key(
        source["tariff_links"].filter("is_deleted = 0"), "uid", "link_id"
    )
    service_df = first_per_key(
        source["service_logins"].filter("archived = 0"), "uid", "login_id"
    )
    group_df = (
        source["group_links"]
        .groupBy("uid")
        .agg(F.min("group_code").alias("group_code"))
    )

    balance_df = bill_df.selectExpr(
        "uid", "deposit AS balance", "IF(is_blocked != 0, 1, 0) AS disabled"
    )
    df = first_per_key(
        clean_logins(accounts(source, options, "house_id")).join(balance_df, "uid"),
        "login",
        "uid",
    )
    df = lookup(
        df,
        link_df,
        "uid",
        tariff_code="tariff_code",
        activate="period_start",
        expire="period_end",
    )
    df = lookup(df, service_df, "uid", ip=F.when(low_32_bits("ip") != 0, dotted("ip")))
    df = lookup(df, group_df, "uid", group_code="group_code").fillna(
        {"tariff_code": 0, "group_code": 0}
    )
    df = load_gazetteer(source).describe(df, "street")
    df = with_title(
        df,
        source.codes("tariff").filter("is_deleted != 1"),
        "tariff_code",
        "tariff_name",
    )
    df = with_title(df, source.codes("group"), "group_code", "group_name")
    df = df.withColumns(
        {name: period_bound(name, options.zone) for name in ("activate", "expire")}
    )
    fields = {
        "5.SUM": "balance",
        "1.DISABLE": "disabled",
        "1.ACTIVATE": "activate",
        "1.EXPIRE": "expire",
        "4.TP_ID": "tariff_code",
        "3._tariff_name": "tariff_name",
        "1.GID": "group_code",
        "3._group_name": "group_name",
        "4.IP": "ip",
        "3.ADDRESS_STREET": "street",
    }
    return Records(select_login_columns(df, *fields.values()), fields)


def all_accounts(source: Source, options: Options) -> Records:
    """Build records for users with any billing account, including deleted ones, keeping the latest row per user."""
    bill_df = last_per_key(source["bills"], "uid", "bill_id").selectExpr(
        "uid", "bill_id", "deposit AS balance", "credit"
    )
    link_df = last_per_key(
        source["tariff_links"].filter("is_deleted = 0"), "uid", "link_id"
    )
    group_df = (
        source["group_links"]
        .groupBy("uid")
        .agg(F.max("group_code").alias("group_code"))
    )

    df = deduplicate_by_login(
        accounts(source, options, "blocked AS disabled", "address AS street").join(
            bill_df, "uid"
        )
    )
    df = lookup(
        df,
        link_df,
        "uid",
        tariff_code="tariff_code",
        activate="period_start",
        expire="period_end",
    )
    df = lookup(df, group_df, "uid", group_code="group_code").fillna(
        0, ["tariff_code", "group_code", "disabled"]
    )
    df = df.withColumns(
        {
            name: period_bound(name, options.zone, keep_zero=True)
            for name in ("activate", "expire")
        }
    )
    fields = {
        "5.SUM": "balance",
        "1.CREDIT": "credit",
        "1.ACTIVATE": "activate",
        "1.EXPIRE": "expire",
        "4.TP_ID": "tariff_code",
        "1.GID": "group_code",
        "1.DISABLE": "disabled",
        "3.ADDRESS_STREET": "street",
    }
    return Records(select_login_columns(df, "bill_id", *fields.values()), fields)


def status_tables(source: Source, options: Options) -> Records:
    """Build records from the active, blocked, deleted and frozen subscriber tables, with one import file per table."""
    columns = (
        "origin",
        "balance",
        "blocked",
        "real_ip",
        "framed_ip",
        "local_ip",
        "address",
        "house_id",
    )
    df = accounts(source, options, *columns, "tariff_code", "speed_in")
    if options.origin is not None:
        df = df.filter(F.col("origin") == options.origin)
    df = with_status(last_per_key(clean_logins(df), ["origin", "login"], "uid"))
    df = load_gazetteer(source).describe(df, "street", "district_code")
    df = with_title(df, source.codes("district"), "district_code", "district")
    df = lookup(
        df,
        source.codes("tariff"),
        "tariff_code",
        "code",
        tariff_name="title",
        month_fee="cost_month",
    )
    df = df.withColumns(
        {
            "street": F.coalesce(unless_empty("street"), "address"),
            "speed": megabits("speed_in"),
        }
    )
    fields = {
        "5.SUM": "balance",
        **STATUS_FIELDS,
        "3.ADDRESS_STREET": "street",
        "3._DISTRICT": "district",
        "4.TP_NAME": "tariff_name",
        "4.MONTH_FEE": "month_fee",
        "4.SPEED": "speed",
    }
    records = Records(
        df.select("origin", "login", "uid", "password", *fields.values()),
        fields,
        split_by="origin",
    )
    # Cast speed to string to bypass money formatting and preserve all decimal places.
    return records.with_fields({"4.SPEED": F.col("speed").cast("string")})


def address_chain(source: Source, options: Options) -> Records:
    """Build records by resolving the address and tariff through chained lookups, retaining unmatched rows."""
    service_df = last_per_key(source["service_logins"], "uid", "login_id")
    df = deduplicate_by_login(accounts(source, options, "house_id", "flat", "bill_id"))
    df = load_gazetteer(source).describe(df, "city", "street", "building")
    df = lookup(df, source["bills"], "bill_id", balance="deposit")
    df = lookup(
        df, service_df, "uid", mac="mac", ip="ip_text", tariff_code="tariff_code"
    )
    df = lookup(
        df, source.codes("tariff"), "tariff_code", "code", month_fee="cost_month"
    )
    fields = {
        "3.CITY": "city",
        "3.ADDRESS_STREET": "street",
        "3.ADDRESS_BUILD": "building",
        "3.ADDRESS_FLAT": "flat",
        "4.CID": "mac",
        "4.IP": "ip",
        "4.TP_ID": "tariff_code",
        "4.MONTH_FEE": "month_fee",
        "5.SUM": "balance",
    }
    return Records(select_login_columns(df, *fields.values()), fields)


def allowed_ips(source: Source, options: Options) -> Records:
    """Build records with each user's latest allowed IP. ``ips_lost`` counts the other distinct addresses."""
    latest_ip_df = (
        source["service_logins"]
        .filter("ip_text != ''")
        .groupBy("uid")
        .agg(
            F.max_by("ip_text", "login_id").alias("ip"),
            (F.count_distinct("ip_text") - 1).alias("lost"),
        )
    )
    df = deduplicate_by_login(
        accounts(source, options, "tariff_code", "credit", "balance")
    )
    df = lookup(df, latest_ip_df, "uid", ip="ip", ips_lost="lost").fillna(
        {"ips_lost": 0}
    )
    return Records(
        select_login_columns(df, "ip", "ips_lost", "tariff_code", "credit", "balance"),
        {
            "1.CREDIT": "credit",
            "4.IP": "ip",
            "4.TP_ID": "tariff_code",
            "5.SUM": "balance",
        },
    )
