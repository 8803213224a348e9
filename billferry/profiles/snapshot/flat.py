"""Profiles for schemas that store all subscriber data in a single table."""

from __future__ import annotations

from pyspark.sql import functions as F

from billferry.functions.dates import epoch_date
from billferry.functions.text import concat_non_empty
from billferry.operators.layouts import (
    MAILBOX_FIELDS,
    PACKED_FIELDS,
    unpack_account,
    with_mailbox,
)
from billferry.operators.logins import key_by_uid, deduplicate_by_login
from billferry.operators.ordered import number_rows
from billferry.operators.tariffs import with_tariff_code_by_name
from billferry.options import Options
from billferry.profiles.snapshot.common import accounts, select_login_columns
from billferry.records import Records
from billferry.sources import Source


def plain(source: Source, options: Options) -> Records:
    """Extract each subscriber's name, note, contract date, tariff, credit, balance and blocked flag unchanged."""
    fields = {
        "1.CREDIT": "credit",
        "1.DISABLE": "blocked",
        "11.TP_NAME": "tariff_name",
        "3.COMMENTS": "note",
        "3.CONTRACT_DATE": "add_date",
        "3.FIO": "fio",
        "5.SUM": "balance",
    }
    return Records(
        deduplicate_by_login(accounts(source, options, *fields.values())), fields
    )


def overview(source: Source, options: Options) -> Records:
    """Extract the summary fields that staff use to identify a subscriber."""
    fields = {
        "1.REGISTRATION": "add_date",
        "3.COMMENTS": "note",
        "3.FIO": "fio",
        "4.TP_ID": "tariff_code",
    }
    return Records(
        deduplicate_by_login(accounts(source, options, *fields.values())), fields
    )


def dial_up(source: Source, options: Options) -> Records:
    """Extract each subscriber's name, IP address, tariff code, credit and balance."""
    df = deduplicate_by_login(
        accounts(
            source,
            options,
            "tariff_code",
            "fio",
            "framed_ip AS ip",
            "credit",
            "balance",
        )
    )
    return Records(
        df,
        {
            "1.CREDIT": "credit",
            "3.FIO": "fio",
            "4.IP": "ip",
            "4.TP_ID": "tariff_code",
            "5.SUM": "balance",
        },
    )


def mailboxes(source: Source, options: Options) -> Records:
    """Build records with one mailbox per subscriber. Some subscribers log in with their mailbox password."""
    passthrough_columns = ("speed_in AS speed", "tariff_code", "balance")
    df = deduplicate_by_login(
        accounts(
            source, options, "email", "email_pass", "crypt_method", *passthrough_columns
        )
    )
    df = with_mailbox(df, options.mail_domain)
    return Records(
        select_login_columns(
            df, *MAILBOX_FIELDS.values(), "speed", "tariff_code", "balance"
        ),
        {
            **MAILBOX_FIELDS,
            "4.SPEED": "speed",
            "4.TP_ID": "tariff_code",
            "5.SUM": "balance",
        },
    )


def passwordless(source: Source, options: Options) -> Records:
    """Build records with empty passwords, using ``expired`` as both the activation and expiry date."""
    df = deduplicate_by_login(
        accounts(source, options, "expired", "add_date", "email", "phone", "balance")
    )
    return Records(
        df.withColumn("password", F.lit("")),
        {
            "1.ACTIVATE": "expired",
            "1.EXPIRE": "expired",
            "1.REGISTRATION": "add_date",
            "3.EMAIL": "email",
            "3.PHONE": "phone",
            "5.SUM": "balance",
        },
    )


def named_tariffs(source: Source, options: Options) -> Records:
    """Extract contact details, using the tariff name as the tariff ID."""
    fields = {
        "1.GID": "group_code",
        "3.ADDRESS_STREET": "address",
        "3.COMMENTS": "note",
        "3.EMAIL": "email",
        "3.FIO": "fio",
        "3.PHONE": "phone",
        "4.IP": "framed_ip",
        "4.TP_ID": "tariff_name",
    }
    return Records(
        deduplicate_by_login(accounts(source, options, *fields.values())), fields
    )


def id_keyed(source: Source, options: Options) -> Records:
    """Build records keyed by uid, preserving duplicate and empty logins."""
    columns = (
        "created AS registered",
        "blocked AS disabled",
        "framed_ip AS ip",
        "tariff_code",
        "balance",
    )
    df = number_rows(
        key_by_uid(accounts(source, options, *columns)).drop("uid"),
        ["record_key"],
        "position",
    )
    return Records(
        df.withColumn("registered", epoch_date("registered", options.zone)),
        {
            "1.DISABLE": "disabled",
            "1.REGISTRATION": "registered",
            "4.IP": "ip",
            "4.TP_ID": "tariff_code",
            "5.SUM": "balance",
        },
        key="record_key",
        traced_by=["position"],
    )


def by_login(source: Source, options: Options) -> Records:
    """Extract group, status, IP address and tariff, keyed by login."""
    deleted_expr = "substring_index(CAST(deleted_at AS string), '.', 1) AS deleted"
    df = accounts(
        source,
        options,
        "group_code",
        deleted_expr,
        "status_code",
        "framed_ip",
        "tariff_code",
    )
    return Records(
        deduplicate_by_login(df),
        {
            "1.DELETED": "deleted",
            "1.GID": "group_code",
            "4.DISABLE": "status_code",
            "4.IP": "framed_ip",
            "4.TP_ID": "tariff_code",
        },
    )


def by_id(source: Source, options: Options) -> Records:
    """Extract contract, tariff and the concatenated first name and surname, keyed by uid."""
    df = accounts(
        source,
        options,
        "contract",
        "first_name",
        "surname",
        "tariff_name",
        "tariff_code",
    )
    return Records(
        key_by_uid(df),
        {
            "3.CONTRACT_ID": "contract",
            "3.FIO": concat_non_empty(" ", "first_name", "surname"),
            "4.TP_ID": "tariff_name",
            "4.TP_NUM": "tariff_code",
        },
        key="record_key",
    )


def one_line_addresses(source: Source, options: Options) -> Records:
    """Extract only the single-line address, keyed by uid. Use ``address_delimiters`` to split it."""
    return Records(
        key_by_uid(accounts(source, options, "address")),
        {"3.ADDRESS_FULL": "address"},
        key="record_key",
    )


def vouchers(source: Source, options: Options) -> Records:
    """Look up hotspot voucher tariffs by name, exporting the case-insensitive match if ``ignore_case`` is set."""
    df = deduplicate_by_login(accounts(source, options, "tariff_name"))
    df = with_tariff_code_by_name(
        df, source.codes("tariff"), "tariff_code", ignore_case=False
    )
    df = with_tariff_code_by_name(
        df, source.codes("tariff"), "tariff_code_nocase", ignore_case=True
    )
    return Records(
        select_login_columns(df, "tariff_name", "tariff_code", "tariff_code_nocase"),
        {"4.TP_ID": "tariff_code_nocase" if options.ignore_case else "tariff_code"},
    )


def packed_columns(source: Source, options: Options) -> Records:
    """Parse a table with delimited multi-field columns and locale-formatted numbers and dates."""
    raw_columns = (
        "otherinfo",
        "pinfo",
        "ip_list",
        "balance_text",
        "speed_text",
        "stop_date",
    )
    df = unpack_account(deduplicate_by_login(accounts(source, options, *raw_columns)))
    return Records(select_login_columns(df, *PACKED_FIELDS.values()), PACKED_FIELDS)
