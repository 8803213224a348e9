"""Profiles for billing systems that normalize subscriber data across related tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.functions.dates import epoch_date, period_bound
from billferry.functions.network import dotted
from billferry.functions.numbers import megabits
from billferry.functions.text import unless_empty
from billferry.operators.accounts import inherit_from_company, select_wave
from billferry.operators.joins import lookup_deduplicated, lookup, union_by_name
from billferry.operators.layouts import STATUS_FIELDS, with_status
from billferry.operators.logins import clean_logins
from billferry.operators.picking import first_per_key, last_per_key
from billferry.operators.skew import salted_join
from billferry.operators.tariffs import (
    TIMELINE_FIELDS,
    filter_accounts_with_tariff_history,
    with_tariff_timeline,
)
from billferry.options import Options
from billferry.profiles.native.common import (
    filter_available_fields,
    build_records_by_login,
    with_standard_columns,
)
from billferry.records import Records
from billferry.sources import Source

# Columns of users_pi. Each maps to the section 3 field of the same name.
_PERSON_COLUMNS = (
    "address_build",
    "address_flat",
    "address_street",
    "city",
    "comments",
    "contract_date",
    "contract_id",
    "contract_sufix",
    "country_id",
    "email",
    "fio",
    "pasport_date",
    "pasport_grant",
    "pasport_num",
    "phone",
    "zip",
)

# Maps each output field to its source column in the billservice tables.
_TARIFF_HISTORY_FIELDS = {
    "1.CREDIT": "credit",
    "1.DISABLE": "status",
    "1.GID": "account_group_id",
    "1.REGISTRATION": "created",
    "3.ADDRESS_BUILD": "house",
    "3.ADDRESS_FLAT": "room",
    "3.ADDRESS_STREET": "street",
    "3.CITY": "city",
    "3.COMMENTS": "comment",
    "3.CONTRACT_ID": "contract",
    "3.DISTRICT": "region",
    "3.EMAIL": "email",
    "3.ENTRANCE": "entrance",
    "3.FIO": "fullname",
    "3.FLOOR": "row",
    "3.PASPORT_DATE": "passport_date",
    "3.PASPORT_GRANT": "passport_given",
    "3.PASPORT_NUM": "passport",
    "3.PHONE": "phone_m",
    "3.TAX_NUMBER": "private_passport_number",
    "3.ZIP": "postcode",
    "3._ADDRESS_HOUSE_BULK": "house_bulk",
    "3._HARDWARE_COMMENT": "loan_comment",
    "3._HARDWARE_DATE": "lent_at",
    "3._HARDWARE_MODEL_ID": "model",
    "3._HARDWARE_NAME": "device",
    "3._HARDWARE_RETURNED": "returned",
    "3._HARDWARE_SN": "sn",
    "3._PASPORT_REG": "passportdislocate",
    **TIMELINE_FIELDS,
    "4.IP": "vpn_ip_address",
    "4.PASSWORD": "service_password",
    "4.VLAN": "vlan",
    "5.SUM": "ballance",
}

# Maps each origin to its subscriber table.
_STATUS_TABLES = {
    "active": "users",
    "blocked": "usersblok",
    "deleted": "usersdel",
    "frozen": "usersfreeze",
}

# ISO 3166 numeric code for Ukraine. Override 3.COUNTRY_ID for other countries.
_DEFAULT_COUNTRY = 804


def company_billed(source: Source, options: Options) -> Records:
    """Build records from another installation of the target billing system.

    Reads ``users``, ``users_pi``, ``companies``, ``bills`` and ``dv_main``.
    Passwords must already be decrypted, for example through a view.
    """
    users = with_standard_columns(source["users"], login="id", group_code="gid")
    companies = with_standard_columns(source["companies"], uid="id")
    bills = with_standard_columns(source["bills"], bill_id="id")
    service_fields = {
        "4.TP_ID": "tp_id",
        "4.CID": "CID",
        **filter_available_fields(source["dv_main"], {"4.FILTER_ID": "filter_id"}),
    }
    df = lookup_deduplicated(users, source["users_pi"], "uid", "uid", *_PERSON_COLUMNS)
    df = lookup_deduplicated(
        df, source["dv_main"], "uid", "uid", *service_fields.values(), "ip"
    )
    fields = {
        "1.ACTIVATE": "activate",
        "1.COMPANY_ID": "company_id",
        "1.CREDIT": "credit",
        "1.DISABLE": "disable",
        "1.EXPIRE": "expire",
        "1.GID": "gid",
        "1.REDUCTION": "reduction",
        "1.REGISTRATION": "registration",
        **{f"3.{name.upper()}": name for name in _PERSON_COLUMNS},
        **service_fields,
        "4.IP": dotted("ip"),
        "5.DESCRIBE": F.lit("Migration"),
        "5.SUM": "deposit",
    }
    return build_records_by_login(
        inherit_from_company(df, companies, bills), options, fields
    )


def tariff_history(source: Source, options: Options) -> Records:
    """Build records from ``billservice_*`` tables with effective-dated tariffs. Passwords must already be decrypted."""
    tariffs = source["billservice_tariff"].selectExpr("id AS code", "name AS title")
    history = source["billservice_accounttarif"]
    link_id_column = "id" if "id" in history.columns else "tarif_id"
    tariff_links = with_standard_columns(
        history,
        uid="account_id",
        tariff_code="tarif_id",
        assigned_at="datetime",
        link_id=link_id_column,
    )
    active_accounts = source["billservice_account"].filter(
        "status IN (1, 4) AND deleted IS NULL"
    )

    df = filter_accounts_with_tariff_history(
        with_standard_columns(active_accounts, uid="id", login="username"),
        tariff_links,
        tariffs,
        options.as_of,
    )
    df = with_tariff_timeline(df, tariff_links, tariffs, options.as_of)
    connection_columns = ("password AS service_password", "vpn_ip_address")
    df = lookup_deduplicated(
        df, source["billservice_subaccount"], "uid", "account_id", *connection_columns
    )
    loan_columns = (
        "hardware_id",
        "datetime AS lent_at",
        "comment AS loan_comment",
        "returned",
    )
    df = lookup_deduplicated(
        df, source["billservice_accounthardware"], "uid", "account_id", *loan_columns
    )
    df = lookup(
        df,
        source["billservice_hardware"],
        "hardware_id",
        "id",
        model="model_id",
        device="name",
        sn="sn",
    )
    return build_records_by_login(
        with_standard_columns(df, group_code="account_group_id"),
        options,
        _TARIFF_HISTORY_FIELDS,
    )


def _users_with_accounts(source: Source, accounts: DataFrame) -> DataFrame:
    """Join each user to their first billing account, that account's tariff and billing period, and one group."""
    user_accounts = (
        source["users_accounts"]
        .select("uid", "account_id", "comments")
        .join(accounts, "account_id")
    )
    users = with_standard_columns(
        source["users"].drop(*user_accounts.columns), uid="id"
    )
    df = users.join(
        first_per_key(user_accounts, "uid", "account_id", "comments"), "uid"
    )
    df = lookup_deduplicated(
        df, source["users_groups_link"], "uid", "user_id", "group_id AS group_code"
    )
    tariff_links = source["account_tariff_link"].filter("is_deleted = 0")
    deduplicated_links = first_per_key(
        tariff_links.selectExpr(
            "account_id", "tariff_id", "discount_period_id AS period"
        ),
        "account_id",
    )
    # Salt the join to handle skew: any number of users may share one account.
    df = salted_join(
        df,
        deduplicated_links,
        "account_id",
        spread_by="uid",
        sized_by=source["users_accounts"],
    )
    return lookup(
        df,
        source["discount_periods"],
        "period",
        "id",
        starts="start_date",
        ends="end_date",
    )


def _account_fields(options: Options, *, keep_zero: bool) -> dict[str, Column | str]:
    return {
        "1.ACTIVATE": period_bound("starts", options.zone, keep_zero=keep_zero),
        "1.CREDIT": "credit",
        "1.EXPIRE": period_bound("ends", options.zone, keep_zero=keep_zero),
        "1.GID": "group_code",
        "1.REGISTRATION": epoch_date("create_date", options.zone),
        "3.ADDRESS_FLAT": "flat_number",
        "3.COMMENTS": "comments",
        "3.EMAIL": "email",
        "3.FIO": "full_name",
        "3.PASPORT_GRANT": "passport",
        "3.PHONE": "home_telephone",
        "4.TP_ID": "tariff_id",
        "5.SUM": "balance",
    }


def _traffic_addresses(source: Source) -> DataFrame:
    """Map user_id to ip and mac by joining the non-deleted service links, traffic links and IP groups."""
    service_links, traffic_links, ip_groups = (
        source[name].filter("is_deleted != 1")
        for name in ("service_links", "iptraffic_service_links", "ip_groups")
    )
    user_ip_groups = service_links.select("id", "user_id").join(
        traffic_links.select("id", "ip_group_id"), "id"
    )
    address_per_group = first_per_key(
        ip_groups.select("ip_group_id", "ip", "mac"), "ip_group_id"
    )
    return salted_join(
        user_ip_groups,
        address_per_group,
        "ip_group_id",
        spread_by="id",
        how="inner",
        sized_by=traffic_links,
    )


def linked_accounts(source: Source, options: Options) -> Records:
    """Join ``users`` to their non-deleted ``accounts`` through ``users_accounts``, adding houses and IP groups."""
    non_deleted_accounts = source["accounts"].filter("is_deleted = 0")
    accounts = non_deleted_accounts.selectExpr(
        "id AS account_id", "balance", "credit", "is_blocked != 0 AS account_blocked"
    )
    df = lookup_deduplicated(
        _users_with_accounts(source, accounts),
        _traffic_addresses(source),
        "uid",
        "user_id",
        "ip",
        "mac",
    )
    df = lookup(
        df,
        source["tariffs"].filter("is_deleted != 1"),
        "tariff_id",
        "id",
        tariff_name="name",
    )
    df = lookup(df, source["groups"], "group_code", "id", group_name="group_name")
    house_columns = {
        name: name for name in ("street", "number", "building", "post_code", "city")
    }
    fields = {
        **_account_fields(options, keep_zero=False),
        "1.DISABLE": "account_blocked",
        "3.ADDRESS_BUILD": "number",
        "3.ADDRESS_STREET": "street",
        "3.CITY": "city",
        "3.COUNTRY_ID": F.lit(_DEFAULT_COUNTRY),
        "3.ZIP": "post_code",
        "3._entrance": "building",
        "3._group_name": "group_name",
        "3._icq_number": "icq_number",
        "3._mobile": "mobile_telephone",
        "3._old_id": "uid",
        "3._tariff_name": "tariff_name",
        "3._web_page": "web_page",
        "3._work_telephone": "work_telephone",
        "4.CID": "mac",
        "4.IP": dotted(F.nullifzero("ip")),
    }
    return build_records_by_login(
        lookup(df, source["houses"], "house_id", "id", **house_columns),
        options,
        fields,
        oldest_wins=True,
    )


def all_accounts(source: Source, options: Options) -> Records:
    """Read the PostgreSQL variant of :func:`linked_accounts`, including deleted accounts and skipping address lookups."""
    df = _users_with_accounts(
        source, source["accounts"].selectExpr("id AS account_id", "balance", "credit")
    )
    fields = {
        "1.DISABLE": "is_blocked",
        "3.ADDRESS_BUILD": "house_id",
        "3.ADDRESS_STREET": "actual_address",
    }
    return build_records_by_login(
        df, options, {**_account_fields(options, keep_zero=True), **fields}
    )


def status_tables(source: Source, options: Options) -> Records:
    """Build records from ``users``, ``usersblok``, ``usersdel`` and ``usersfreeze``, with one import file per table."""
    origins = [options.origin] if options.origin else list(_STATUS_TABLES)
    users = union_by_name(
        source[_STATUS_TABLES[origin]].withColumn("origin", F.lit(origin))
        for origin in origins
    )
    users = clean_logins(
        select_wave(with_standard_columns(users, login="user"), options.wave)
    )
    df = with_status(last_per_key(users, ["origin", "login"], "uid"))

    user_key, username_key = (
        f"lower({name})" if options.ignore_case else name
        for name in ("`user`", "username")
    )
    df = lookup_deduplicated(
        df,
        source["usersadress"],
        F.expr(user_key),
        user_key,
        "lane",
        "house",
        "porches",
        "floors",
    )
    df = lookup_deduplicated(
        df, source["inetspeedlist"], F.expr(user_key), username_key, "user_speed_in"
    )
    df = lookup(
        df,
        source["lanes_houses"],
        "houseid",
        listed_house="house",
        neighborhoodid="neighborhoodid",
    )
    df = lookup(
        df, source["lanes_neighborhoods"], "neighborhoodid", district="neighborhoodname"
    )
    df = lookup(
        df,
        source["packets"],
        "gid",
        packet="packet",
        fee="fixed_cost",
        limit="do_fixed_credit_summa",
    )
    fields = {
        **STATUS_FIELDS,
        "1.CREDIT": "credit",
        "1.EXPIRE": "expired",
        "1.REDUCTION": "fixed_cost",
        "1.REGISTRATION": "add_date",
        "3.ADDRESS_BUILD": F.coalesce(unless_empty("listed_house"), "house"),
        "3.ADDRESS_FLAT": "app",
        "3.ADDRESS_STREET": F.coalesce(unless_empty("lane"), "address"),
        "3.COMMENTS": "prim",
        "3.CONTRACT_ID": "numdogovor",
        "3.EMAIL": "email",
        "3.ENTRANCE": "porches",
        "3.FIO": "fio",
        "3.FLOOR": "floors",
        "3.PASPORT_GRANT": "passportserie",
        "3.PHONE": "phone",
        "3._CEL_PHONE": "sms_tel",
        "3._DISTRICT": "district",
        "3._MOB_TEL": "mob_tel",
        "4.CID": "local_mac",
        "4.MONTH_FEE": "fee",
        "4.NETMASK": "framed_mask",
        "4.SPEED": megabits("user_speed_in").cast("string"),
        "4.TP_NAME": "packet",
        "4.TP_NUM": "gid",
        "4.USER_CREDIT_LIMIT": "limit",
        "5.SUM": "deposit",
    }
    return Records(df, fields, split_by="origin").narrowed()


def address_chain(source: Source, options: Options) -> Records:
    """Join ``clients`` to its ``clients_*`` detail tables, resolving street and city through ``contacts``."""
    df = with_standard_columns(source["clients"], uid="id", group_code="id_groups")
    df = lookup_deduplicated(
        df, source["clients_vpn"], "uid", "id", "`key` AS password"
    )
    df = lookup_deduplicated(
        df, source["clients_addr"], "uid", "id", "addr_eth", "addr_ip"
    )
    df = lookup_deduplicated(
        df,
        source["clients_traff_check_money"],
        "uid",
        "id",
        "traff_tarif",
        "traff_money_add",
    )
    contact_fields = {
        "3.CONTRACT_ID": "num_contract",
        "3.EMAIL": "email",
        "3.FIO": "surname",
        "3.PASPORT_DATE": "passport_date",
        "3.PASPORT_GRANT": "passport_create",
        "3.PASPORT_NUM": "passport_namber",
        "3.PHONE": "phone_mob",
    }
    df = lookup_deduplicated(
        df,
        source["contacts"],
        "uid",
        "id",
        *contact_fields.values(),
        "addr_registration",
    )
    df = lookup(
        df,
        source["bus_tarif_plane"],
        "traff_tarif",
        "id",
        discount="discount",
        speed="speed",
    )
    address_columns = {
        "street_id": "street",
        "house": "house",
        "apartment": "apartment",
        "comment": "comment",
    }
    df = lookup(
        df, source["contacts_addr"], "addr_registration", "id", **address_columns
    )
    df = lookup(
        df, source["street"], "street_id", "id", street="name", city_id="city_id"
    )
    df = lookup(df, source["city"], "city_id", "city", city="name")
    fields = {
        "1.ACTIVATE": "date",
        "1.GID": "id_groups",
        "1.REDUCTION": "discount",
        "3.ADDRESS_BUILD": "house",
        "3.ADDRESS_FLAT": "apartment",
        "3.ADDRESS_STREET": "street",
        "3.CITY": "city",
        "3.COMMENTS": "comment",
        **contact_fields,
        "4.CID": "addr_eth",
        "4.IP": "addr_ip",
        "4.SPEED": "speed",
        "4.TP_ID": "traff_tarif",
        "5.SUM": "traff_money_add",
    }
    return build_records_by_login(df, options, fields)


def allowed_ips(source: Source, options: Options) -> Records:
    """Build records from ``tb_users``, with one IP address per user from ``tb_allowed_ip``."""
    users = with_standard_columns(
        source["tb_users"], uid="pk_user", login="name", password="passwd"
    )
    fields = {
        "1.CREDIT": "credit",
        "3.ADDRESS_STREET": "address",
        "3.COMMENTS": "note",
        "3.FIO": "real_name",
        "3.PHONE": "phone",
        "4.IP": "ip",
        "4.TP_ID": "fk_tariff",
        "5.SUM": "cash",
    }
    return build_records_by_login(
        lookup_deduplicated(users, source["tb_allowed_ip"], "uid", "fk_user", "ip"),
        options,
        fields,
    )
