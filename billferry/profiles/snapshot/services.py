"""Snapshot profiles that produce one record per active service rather than per subscriber."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from billferry.operators.accounts import with_primary_group
from billferry.operators.addresses import with_resolved_address
from billferry.operators.joins import lookup
from billferry.operators.network import extract_nested_settings, with_device_settings
from billferry.operators.picking import first_per_key
from billferry.options import Options
from billferry.profiles.per_service import (
    CORE_FIELDS,
    all_fields,
    build_service_rows,
    with_core_fields,
)
from billferry.profiles.snapshot.common import accounts, load_gazetteer
from billferry.records import Records
from billferry.sources import Source

ACCOUNT_ADDRESS = ("house_id AS account_house_id", "flat AS account_flat")
SERVICE_ADDRESS = ("house_id AS service_house_id", "flat AS service_flat")

_SERVICE_COLUMNS = (
    "login_id",
    "uid",
    "archived",
    "login AS service_login",
    "passwd AS service_password",
    "tariff_code",
    "ip_bytes",
    "mask_bytes",
)


def _build_core_records(
    source: Source,
    options: Options,
    owners_df: DataFrame,
    details: DataFrame,
    service_columns: Sequence[str] = (),
) -> Records:
    """Build records with the core fields. The rows also include the owner's ``details`` and ``service_columns``."""
    bill_df = first_per_key(source["bills"], "uid", "bill_id")
    bill_columns = {
        "balance": "deposit",
        "credit": "credit",
        "agreement": "agreement",
        "registered": "signed_on",
    }
    services_df = source["service_logins"].selectExpr(
        *_SERVICE_COLUMNS, *service_columns
    )
    df, collisions_df = build_service_rows(
        owners_df, services_df, lookup(details, bill_df, "uid", **bill_columns), options
    )
    df = with_core_fields(df, source.codes("tariff"))
    return Records(
        df, CORE_FIELDS, key="record_key", findings={"colliding_logins": collisions_df}
    )


def service_records(source: Source, options: Options) -> Records:
    """Build one record per active service with its credentials, agreement, network address and tariff."""
    owners_df = accounts(source, options, "acct_type")
    records = _build_core_records(
        source, options, owners_df, details=owners_df.select("uid")
    )
    columns = (
        "login_id",
        "uid",
        "record_key",
        "login",
        "password",
        *CORE_FIELDS.values(),
    )
    return replace(records, rows=records.rows.select(*columns))


def service_records_all_fields(source: Source, options: Options) -> Records:
    """Extend :func:`service_records` with owner details, groups, account and service addresses, port and device."""
    personal_columns = (
        "fio",
        "note",
        "email",
        "phone",
        "mobile",
        "passport_series",
        "passport_no",
    )
    owners_df = accounts(
        source, options, "acct_type", *personal_columns, *ACCOUNT_ADDRESS
    )
    details_df = owners_df.drop("login", "password", "acct_type")
    details_df = with_primary_group(
        details_df, source["group_links"], source.codes("group"), options.group_priority
    )
    service_columns = (
        "note AS service_note",
        "device_id",
        "port_name",
        "outer_vlan",
        "inner_vlan",
        *SERVICE_ADDRESS,
    )
    records = _build_core_records(
        source, options, owners_df, details_df, service_columns
    )
    df = with_resolved_address(records.rows, load_gazetteer(source))
    df = with_device_settings(df, extract_nested_settings(source["devices"]))
    return replace(records, rows=df, fields=all_fields()).narrowed("login_id", "uid")
