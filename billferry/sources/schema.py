"""The snapshot schema: twelve tables holding a legacy billing system's raw data as of the migration date.

The first column of each table is its id. Any other column may be null or reference a deleted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SNAPSHOT_TABLES = {
    # One row per customer, with the union of the columns from all source layouts.
    "subscribers": """
        uid bigint, login string, passwd string, passwd_aes binary, passwd_cp1251 binary, email_pass string,
        crypt_method int, acct_type int, origin string, status_code int, blocked int, enabled int, killed string,
        created bigint, deleted_at timestamp_ntz, add_date string, expired string, parent_id bigint,
        company_id bigint, bill_id bigint, group_code bigint, tariff_code bigint, next_tariff_code bigint,
        tariff_name string, service_mask bigint, balance decimal(20,6), credit decimal(20,6), contract string,
        fio string, fio_cp1251 binary, first_name string, surname string, email string, phone string,
        mobile string, passport_series string, passport_no string, address string, house_id bigint, flat string,
        note string, real_ip int, framed_ip string, local_ip string, speed_in bigint, ip_list string,
        balance_text string, speed_text string, stop_date string, otherinfo string, pinfo string""",
    # Billing accounts. The *_e10 columns hold amounts scaled by 10^10.
    "bills": """
        bill_id bigint, uid bigint, agreement string, signed_on string, deposit decimal(20,6),
        credit decimal(20,6), is_blocked int, is_deleted int, rest_e10 bigint, debit_e10 bigint, credit_e10 bigint""",
    # Transactions and notes. Rows with the same pay_id are duplicates.
    "ledger": """
        pay_id bigint, uid bigint, type_code bigint, category int, amount decimal(20,6), paid_at timestamp_ntz,
        reason string""",
    # Versioned custom attributes; a higher line_id is newer.
    "attribute_values": "line_id bigint, uid bigint, attr_code bigint, field_value string",
    # Past and future tariff assignments, each with an optional add-on. Periods are epoch seconds.
    "tariff_links": """
        link_id bigint, uid bigint, tariff_code bigint, assigned_at timestamp_ntz, period_start bigint,
        period_end bigint, service_code bigint, next_charge timestamp_ntz, enabled int, is_deleted int""",
    # A subscriber's connections.
    "service_logins": """
        login_id bigint, uid bigint, login string, passwd string, note string, tariff_code bigint, archived int,
        ip bigint, ip_text string, ip_bytes binary, mask_bytes binary, mac string, device_id bigint,
        port_name string, outer_vlan int, inner_vlan int, house_id bigint, flat string""",
    # Group membership. Has no primary key and may contain duplicates.
    "group_links": "uid bigint, group_code bigint",
    "houses": "house_id bigint, street_code bigint, building string, zip string, district_code bigint",
    # Switches, modems and access servers. Devices with a sector serve an IP pool.
    "devices": """
        device_id bigint, device_name string, ip string, mac string, model string,
        settings array<struct<setting: string, val: string>>, sector string, subnet string, netmask string,
        gateway string, dns string, vlan int, iface string""",
    # All small lookup tables, with one row per kind and code.
    "dictionaries": """
        kind string, code bigint, title string, ref_code bigint, billed_by string, cost_month decimal(20,6),
        cost_day decimal(20,6), is_deleted int, price_e10 bigint, bundled_in array<bigint>""",
    # Input text files, one row per line. The feed column identifies the file type.
    "file_lines": "file_name string, line_no bigint, feed string, raw_line string",
    # Existing users in the target system.
    "target_users": "target_uid bigint, login string, target_bill_id bigint",
}


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types don't match its declared schema."""


def _column_definitions(schema: StructType) -> set[str]:
    return {f"{column.name} {column.dataType.simpleString()}" for column in schema}


def check_schema(table_name: str, df: DataFrame, expected_ddl: str) -> None:
    """Raise unless the DataFrame's columns and types exactly match the DDL schema, ignoring column order."""
    expected = _column_definitions(StructType.fromDDL(expected_ddl))
    actual = _column_definitions(df.schema)
    if expected != actual:
        raise SchemaMismatchError(
            f"{table_name}: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
