"""Profile for the billing system with one record per service (``accounts``, ``agreements`` and ``vgroups``)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billferry.functions.people import concat_if_both_present
from billferry.operators.accounts import select_wave, with_primary_group
from billferry.operators.addresses import resolve_address_columns
from billferry.operators.joins import lookup_deduplicated, lookup
from billferry.operators.network import pivot_settings, with_device_settings
from billferry.options import Options
from billferry.profiles.native.common import with_standard_columns
from billferry.profiles.per_service import (
    all_fields,
    build_service_rows,
    with_core_fields,
)
from billferry.records import Records
from billferry.sources import Source
from billferry.workspace import materialize

_CODED_PIECES = ("city", "street", "building", "flat")


def _with_address(
    df: DataFrame, source: Source, table_name: str, join_key: str, prefix: str
) -> DataFrame:
    """Add ``<prefix>_<component>`` columns from an address table, resolving its codes through four lookup tables."""
    columns = (
        f"{component} AS {prefix}_{component}"
        for component in ("address", *_CODED_PIECES)
    )
    df = lookup_deduplicated(df, source[table_name], join_key, join_key, *columns)
    for component in _CODED_PIECES:
        lookup_columns = {
            f"{prefix}_{component}": "name",
            **({f"{prefix}_zip": "idx"} if component == "building" else {}),
        }
        df = lookup(
            df,
            source[f"address_{component}"],
            f"{prefix}_{component}",
            "record_id",
            **lookup_columns,
        )
    return df


def _owner_details(source: Source, accounts: DataFrame, options: Options) -> DataFrame:
    details = accounts.selectExpr(
        "uid",
        "name AS fio",
        "descr AS note",
        "pass_sernum AS passport_series",
        "pass_no AS passport_no",
        *(
            "pass_issuedate",
            "pass_issuedep",
            "pass_issueplace",
            "email",
            "phone",
            "mobile",
            "birthdate",
            "inn",
        ),
    )
    agreement_columns = (
        "number AS agreement",
        "code AS agreement_code",
        "string(date) AS registered",
        "credit",
        "balance",
    )
    details = lookup_deduplicated(
        details, source["agreements"], "uid", "uid", *agreement_columns
    )
    memberships = with_standard_columns(
        source["usergroups_staff"], group_code="group_id"
    )
    groups = source["usergroups"].selectExpr("group_id AS code", "name AS title")
    details = with_primary_group(details, memberships, groups, options.group_priority)
    return _with_address(details, source, "accounts_addr", "uid", "account")


def _with_connection(df: DataFrame, source: Source) -> DataFrame:
    networks = source["staff"].filter("archive = 0")
    df = lookup_deduplicated(
        df, networks, "vg_id", "vg_id", "segment AS ip_bytes", "mask AS mask_bytes"
    )
    port_columns = (
        "device_id",
        "vlan_id",
        "name AS port_name",
        "comment AS port_comment",
    )
    df = lookup_deduplicated(df, source["ports"], "vg_id", "vg_id", *port_columns)
    df = _with_address(df, source, "vgroups_addr", "vg_id", "service")
    df = lookup(
        df,
        source["vlans"],
        "vlan_id",
        "record_id",
        outer_vlan="outer_vlan",
        inner_vlan="inner_vlan",
    )
    settings = pivot_settings(
        with_standard_columns(source["devices_options"], setting="name", val="value")
    )
    # Materialize first so adaptive query execution can split the skewed join when a device has very many ports.
    return with_device_settings(
        df, materialize(settings.join(source["devices"], "device_id", "left_semi"))
    )


def service_records(source: Source, options: Options) -> Records:
    """Build one record per unarchived service, with its account, agreement, groups, addresses, port and device."""
    accounts = select_wave(
        with_standard_columns(source["accounts"], acct_type="type", password="pass"),
        options.wave,
    )
    services = source["vgroups"].selectExpr(
        "vg_id",
        "vg_id AS login_id",
        "uid",
        "archive AS archived",
        "login AS service_login",
        "pass AS service_password",
        "descr AS service_note",
        "tar_id AS tariff_code",
    )
    df, collisions = build_service_rows(
        accounts, services, _owner_details(source, accounts, options), options
    )
    tariffs = source["tarifs"].selectExpr("tar_id AS code", "descr AS title")
    df = with_core_fields(_with_connection(df, source), tariffs)
    df = resolve_address_columns(df, ["address", "zip", *_CODED_PIECES])
    fields = {
        **all_fields(),
        "1.COMPANY_ADDRESS_FULL": "company_address",
        "3.ADDRESS_FULL": "address",
        "3.BIRTH_DATE": "birthdate",
        "3.PASPORT_DATE": concat_if_both_present(
            "pass_issuedate", " ", "pass_issueplace"
        ),
        "3.PASPORT_GRANT": concat_if_both_present(
            "pass_issuedep", " ", "pass_issueplace"
        ),
        "3.TAX_NUMBER": "inn",
        "3._CODE": "agreement_code",
        "4.COMMENTS": "port_comment",
    }
    return Records(
        df, fields, key="record_key", findings={"colliding_logins": collisions}
    ).narrowed()
