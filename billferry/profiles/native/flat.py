"""Profiles for billing systems that store all subscriber data in a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.dates import epoch_date, normalize_date
from billferry.functions.text import concat_non_empty
from billferry.operators.layouts import (
    MAILBOX_FIELDS,
    PACKED_FIELDS,
    unpack_account,
    with_mailbox,
)
from billferry.operators.tariffs import with_tariff_code_by_name
from billferry.options import Options
from billferry.profiles.native.common import (
    build_records_by_id,
    build_records_by_login,
    with_standard_columns,
)
from billferry.records import Records
from billferry.sources import Source

_DIAL_UP_FIELDS = {
    "1.CREDIT": "credit",
    "1.DISABLE": "blocked",
    "1.EXPIRE": "expired",
    "1.REGISTRATION": "add_date",
    "3.ADDRESS_STREET": "address",
    "3.FIO": "fio",
    "3.PHONE": "phone",
    "4.CALLBACK": "allow_callback",
    "4.IP": "framed_ip",
    "4.SIMULTANEONSLY": "simultaneous_use",
    "4.TP_ID": "gid",
    "5.SUM": "deposit",
}


def dial_up(source: Source, options: Options) -> Records:
    """Map a ``users`` table with RADIUS settings such as ``framed_ip`` and ``simultaneous_use``."""
    return build_records_by_login(
        with_standard_columns(source["users"], login="user"), options, _DIAL_UP_FIELDS
    )


def mailboxes(source: Source, options: Options) -> Records:
    """Map the :func:`dial_up` schema plus a connection speed and a mailbox for each user."""
    df = with_mailbox(
        with_standard_columns(source["users"], login="user"), options.mail_domain
    )
    return build_records_by_login(
        df, options, {**_DIAL_UP_FIELDS, **MAILBOX_FIELDS, "4.SPEED": "speed"}
    )


def id_keyed(source: Source, options: Options) -> Records:
    """Map a ``users`` table with ``bill`` and ``reg_date`` columns to records keyed by id."""
    fields = {
        "1.CREDIT": "credit",
        "1.DISABLE": "block",
        "1.REGISTRATION": epoch_date("reg_date", options.zone),
        "3.ADDRESS_STREET": "actual_address",
        "3.EMAIL": "email",
        "3.FIO": "full_name",
        "4.IP": "ip",
        "4.TP_ID": "tariff",
        "5.SUM": "bill",
    }
    return build_records_by_id(
        with_standard_columns(source["users"], uid="id"), options, fields
    )


def passwordless(source: Source, options: Options) -> Records:
    """Map a ``users`` table without passwords, using ``allowsince`` as both the activation and expiry date."""
    access_date = normalize_date(F.col("allowsince").cast("string"), "export")
    fields = {
        "1.ACTIVATE": access_date,
        "1.EXPIRE": access_date,
        "1.REGISTRATION": "since",
        "3.ADDRESS_STREET": "address",
        "3.COMMENTS": "rem",
        "3.EMAIL": "email",
        "3.FIO": "fullname",
        "3.PHONE": "phone",
        "5.SUM": "balance",
    }
    df = with_standard_columns(source["users"], login="name").withColumn(
        "password", F.lit("")
    )
    return build_records_by_login(df, options, fields)


def _build_named_tariff_records(users: DataFrame, options: Options) -> Records:
    fields = {
        "1.CREDIT": "Credit",
        "1.GID": "StgGroup",
        "3.ADDRESS_STREET": "Address",
        "3.COMMENTS": "Note",
        "3.EMAIL": "Email",
        "3.FIO": "RealName",
        "3.PHONE": "Phone",
        "4.IP": "IP",
        "4.TP_ID": "Tariff",
        "5.SUM": "Cash",
    }
    return build_records_by_login(users, options, fields)


def named_tariffs(source: Source, options: Options) -> Records:
    """Map ``tb_users``, which stores the balance in ``Cash`` and references tariffs and groups by name."""
    return _build_named_tariff_records(source["tb_users"], options)


def named_tariffs_unprefixed(source: Source, options: Options) -> Records:
    """Map the :func:`named_tariffs` schema from a table named ``users``."""
    return _build_named_tariff_records(source["users"], options)


def cards_as_subscribers(source: Source, options: Options) -> Records:
    """Map prepaid cards in ``data``, using the card number as the login and the PIN as the password."""
    fields = {
        "3._serialnumber": "SerialNumber",
        "3._subscribername": "SubscriberName",
        "3._tariffplanname": "TariffPlanName",
        "4.TP_ID": "TariffPlanNameID",
        "5.SUM": "Saldo",
    }
    return build_records_by_login(
        with_standard_columns(source["data"], login="CardNumber", password="PIN"),
        options,
        fields,
    )


def vouchers(source: Source, options: Options) -> Records:
    """Map hotspot vouchers in ``voucher``, looking up each plan by name in ``billingplan``."""
    df = source["voucher"].selectExpr(
        "username AS login", "password", "billingplan AS tariff_name"
    )
    plans = source["billingplan"].selectExpr("id AS code", "name AS title")
    df = with_tariff_code_by_name(
        df, plans, "tariff_code", ignore_case=options.ignore_case
    )
    return build_records_by_login(df, options, {"4.TP_ID": "tariff_code"})


def by_login(source: Source, options: Options) -> Records:
    """Map a ``users`` table with prefixed column names such as ``user__login``."""
    fields = {
        "1.CREDIT_DATE": "user__createdt",
        "1.DELETED": "user__deletedt",
        "1.GID": "group__id",
        "4.DISABLE": "user_state__id",
        "4.IP": "user__framed_ip_address",
        "4.TP_ID": "tariff__id",
    }
    df = with_standard_columns(
        source["users"],
        login="user__login",
        password="user__pass",
        group_code="group__id",
    )
    return build_records_by_login(df, options, fields)


def by_id(source: Source, options: Options) -> Records:
    """Map ``klientai``, which has Lithuanian column names, to records keyed by id."""
    fields = {
        "1.CREDIT": "asmeninis_kreditas",
        "1.REGISTRATION": "timestamp",
        "1.UID": "kodas",
        "3.ADDRESS_BUILD": "namas",
        "3.ADDRESS_FLAT": "butas",
        "3.ADDRESS_STREET": "gatve",
        "3.BRANCH_OFFICE": "filialas",
        "3.CITY": "miestas",
        "3.CONTRACT_ID": "sutartis",
        "3.EMAIL": "email",
        "3.FIO": concat_non_empty(" ", "vardas", "pavarde"),
        "3._TAX_CODE": "pvm_kodas",
        "4.STATUS": "kreipinys",
        "4.TP_ID": "planas",
        "4.TP_NUM": "planas_id",
        "id": "id",
    }
    df = with_standard_columns(
        source["klientai"], uid="id", login="s_login", password="s_password"
    )
    return build_records_by_id(df, options, fields)


def packed_columns(source: Source, options: Options) -> Records:
    """Map ``stat``, parsing the multi-value columns ``otherinfo`` and ``pinfo``."""
    df = with_standard_columns(
        source["stat"],
        login="user_name",
        password="user_pswd",
        ip_list="usrip",
        balance_text="ballance",
        speed_text="spdlim",
        stop_date="stopdate",
    )
    fields = {
        **PACKED_FIELDS,
        "1.GID_NAME": "group_guid",
        "3.CONTRACT_ID": "contract",
        "3.FIO": "FIO",
        "3.PASPORT_DATE": "passport_date",
        "4.CPE_MAC": "mac",
        "4.INTERNET_SKIP_FEE": F.lit(1),
        "4.TP_NAME": "tarif",
        "5.DESCRIBE": F.lit("Migration"),
    }
    return build_records_by_login(unpack_account(df), options, fields)
