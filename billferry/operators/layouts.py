"""Parse the composite columns and cells used by specific source layouts."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.functions.dates import expiry_date, normalize_date
from billferry.functions.network import extract_cidr_netmask, dotted, extract_first_ipv4
from billferry.functions.numbers import (
    normalize_decimal_separator,
    exchange,
    localized_amount,
    typed_speed,
)
from billferry.functions.people import mailbox_name, split_phone
from billferry.functions.text import (
    is_present,
    concat_keep_empty,
    remove_substring,
    split_to_columns,
)

# Target field mappings for the columns added by with_status, with_mailbox and unpack_account.
STATUS_FIELDS = {
    "4.DISABLE": "service_state",
    "1.DELETED": "deleted",
    "1.DISABLE": "disabled",
    "4.IP": "ip",
}
MAILBOX_FIELDS = {
    "6.USERNAME": "mailbox",
    "6.DOMAINS_SEL": "mail_domain",
    "6.PASSWORD": "mail_password",
}
PACKED_FIELDS = {
    "3.ADDRESS_FULL": "address",
    "3.PHONE": "phone",
    "3.EMAIL": "email",
    "4.CID": "mac",
    "1.CREDIT": "credit",
    "1.COMPANY_ID": "company",
    "3.COMMENTS": "comments",
    "3.PASPORT_NUM": "passport",
    "4.IP": "ip",
    "5.SUM": "balance",
    "4.SPEED": "speed",
    "1.EXPIRE": "expire",
}

# Internet service status codes in the target system.
_ACTIVE, _FROZEN, _BLOCKED = 0, 3, 4

_MAIL_PASSWORD_APPLIES = 1
PACKED_FIELD_SEPARATOR = r"\|\|"


def with_status(accounts: DataFrame) -> DataFrame:
    """Derive the target status columns from ``blocked`` and the ``origin`` table, and select the active IP address."""
    origin = F.col("origin")
    state = (
        F.when(F.col("blocked") > 0, _BLOCKED)
        .when(origin == "frozen", _FROZEN)
        .otherwise(_ACTIVE)
    )
    return accounts.withColumns(
        {
            "service_state": state,
            "deleted": (origin == "deleted").cast("int"),
            "disabled": (origin == "blocked").cast("int"),
            "ip": F.expr("IF(real_ip = 1, framed_ip, local_ip)"),
        }
    )


def with_mailbox(accounts: DataFrame, domain: int) -> DataFrame:
    """Add mailbox columns from ``email`` and ``email_pass``.

    Depending on ``crypt_method``, the mail password also replaces the account password.
    """
    uses_mail_password = F.col("crypt_method") == _MAIL_PASSWORD_APPLIES
    return accounts.withColumns(
        {
            "password": F.when(uses_mail_password, F.col("email_pass")).otherwise(
                F.col("password")
            ),
            "mailbox": mailbox_name("email"),
            "mail_domain": F.lit(domain),
            "mail_password": F.col("email_pass"),
        }
    )


def unpack_account(accounts: DataFrame) -> DataFrame:
    """Split ``otherinfo`` and ``pinfo`` into columns, and parse localized number and date strings."""
    other = split_to_columns(
        "otherinfo",
        PACKED_FIELD_SEPARATOR,
        address=2,
        phone=3,
        email=4,
        mac=6,
        note=9,
        remark=25,
        credit=34,
    )
    personal = split_to_columns(
        "pinfo",
        PACKED_FIELD_SEPARATOR,
        passport_date=20,
        code=21,
        series=22,
        number=23,
        note=26,
        company=28,
    )
    return accounts.withColumns(
        {
            **{
                name: other[name]
                for name in ("address", "phone", "email", "mac", "credit")
            },
            **{name: personal[name] for name in ("company", "passport_date")},
            "comments": concat_keep_empty(
                "\n", other["note"], other["remark"], personal["note"]
            ),
            "passport": concat_keep_empty(
                " ", personal["code"], personal["series"], personal["number"]
            ),
            "ip": remove_substring("ip_list", ";"),
            "balance": localized_amount("balance_text"),
            "speed": typed_speed("speed_text"),
            "expire": expiry_date("stop_date"),
        }
    )


def derive_from_cells(
    cells: Mapping[str, Column], exchange_rate: Decimal = Decimal(0)
) -> dict[str, Column]:
    """Clean the declared cells of a subscriber file, and derive additional fields from composite cells.

    Date-like values in any field are first normalized to yyyy-mm-dd.
    """
    fields = {key: normalize_date(cell, "file") for key, cell in cells.items()}
    if (amount := fields.get("5.SUM")) is not None:
        is_foreign_currency = exchange_rate > 0
        fields["5.SUM"] = (
            exchange(localized_amount(amount), exchange_rate)
            if is_foreign_currency
            else normalize_decimal_separator(amount)
        )
    if (contract := fields.get("3.CONTRACT_ID")) is not None:
        fields["3.CONTRACT_ID"] = remove_substring(contract, "-")

    derived = {}
    if (network := fields.get("4.IP")) is not None:
        derived.update(
            {
                "4.IP": extract_first_ipv4(network),
                "4.NETMASK": dotted(extract_cidr_netmask(network)),
            }
        )
    if (nas_port := fields.get("4.NAS_PORT")) is not None:
        derived.update(split_to_columns(nas_port, "#", **{"4.NAS_IP": 0, "4.PORT": 1}))
    if (phones := fields.get("3.PHONE")) is not None:
        phone_numbers = split_phone(phones)
        derived.update(
            {"3.PHONE": phone_numbers["phone"], "3._cel_phone": phone_numbers["mobile"]}
        )
    if "F1" in fields:
        full_name = concat_keep_empty(
            " ", *(fields.get(key, F.lit("")) for key in ("F1", "F2", "F3"))
        )
        derived["3.FIO"] = F.when(
            is_present(fields["F1"]),
            F.concat_ws("", fields.get("3.FIO", F.lit("")), full_name),
        )
    # Fields declared in the file fall back to their cell value when the derived value is null.
    return fields | {
        key: F.coalesce(value, fields[key]) if key in fields else value
        for key, value in derived.items()
    }
