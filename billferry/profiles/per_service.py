"""Source-independent helpers shared by profiles that produce one record per service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.dates import ZERO_DATE
from billferry.functions.network import dotted, ip_from_bytes
from billferry.functions.people import (
    TARIFF_NAME_WIDTH,
    concat_if_both_present,
    truncate_name,
)
from billferry.functions.text import ColumnOrName, remove_substring
from billferry.operators.accounts import (
    COMPANY_ACCOUNT_TYPE,
    join_matching_services,
    resolve_service_credentials,
)
from billferry.operators.joins import lookup
from billferry.operators.logins import clean_logins, colliding_logins
from billferry.operators.ordered import number_duplicates
from billferry.operators.skew import salted_join
from billferry.options import Options
from billferry.workspace import materialize

SERVICE_ORDER = ("uid", "login_id")

CORE_FIELDS = {
    "5.SUM": "balance",
    "3.CONTRACT_ID": "agreement",
    "1.REGISTRATION": "registered",
    "4.IP": "ip",
    "4.NETMASK": "netmask",
    "4.TP_NAME": "tariff_name",
}


def all_fields() -> dict[str, ColumnOrName]:
    """Return the full service field mapping. Companies get a company name; individuals keep their source uid."""
    is_company = F.col("acct_type").eqNullSafe(COMPANY_ACCOUNT_TYPE)
    return {
        **CORE_FIELDS,
        "1.ACTIVATE": "registered",
        "1.COMPANY_ADDRESS_BUILD": "company_building",
        "1.COMPANY_ADDRESS_FLAT": "company_flat",
        "1.COMPANY_ADDRESS_STREET": "company_street",
        "1.COMPANY_CITY": "company_city",
        "1.COMPANY_COMMENTS": "note",
        "1.COMPANY_NAME": F.when(is_company, F.col("fio")),
        "1.COMPANY_ZIP": "company_zip",
        "1.CREDIT": "credit",
        "1.GID": "gid",
        "1.GID_NAME": "gid_name",
        "1.UID": F.when(~is_company, F.col("uid")),
        "3.ADDRESS_BUILD": "building",
        "3.ADDRESS_FLAT": "flat",
        "3.ADDRESS_STREET": "street",
        "3.CITY": "city",
        "3.COMMENTS": remove_substring(
            F.when(is_company, F.col("service_note")).otherwise(F.col("note")), "\n"
        ),
        "3.CONTRACT_DATE": "registered",
        "3.EMAIL": "email",
        "3.FIO": F.make_valid_utf8(truncate_name("fio")),
        "3.PASPORT_NUM": concat_if_both_present("passport_series", "-", "passport_no"),
        "3.PHONE": "phone",
        "3.ZIP": "zip",
        "3._COMPANY": "acct_type",
        "3._GIDS": "gids",
        "3._MOBILE_PHONE": "mobile",
        "4.LOGIN": "service_login",
        "4.NAS_IP": "nas_ip",
        "4.NAS_MAC": "nas_mac",
        "4.NAS_MNG_PASSWORD": "nas_password",
        "4.NAS_NAME": "nas_id",
        "4.PASSWORD": "service_password",
        "4.PORT": "port_name",
        "4.SERVER_VLAN": "server_vlan",
        "4.VLAN": "vlan",
    }


def build_service_rows(
    accounts: DataFrame, services: DataFrame, details: DataFrame, options: Options
) -> tuple[DataFrame, DataFrame]:
    """Return one row per selected active service, each with a unique ``record_key``, and the colliding logins.

    ``accounts`` provides (uid, login, password, acct_type). ``details`` has one row per uid and is joined
    last to keep rows narrow during materialization, skew measurement and duplicate numbering.
    """
    credentials = accounts.select("uid", "login", "password", "acct_type")
    account_services = join_matching_services(
        credentials, services, options.login_like, options.tariffs
    )
    if options.limit is not None:
        account_services = account_services.orderBy(*SERVICE_ORDER).limit(options.limit)
    service_logins = materialize(
        clean_logins(
            resolve_service_credentials(account_services, options.default_password)
        )
    )
    numbered_logins = number_duplicates(service_logins, SERVICE_ORDER)
    return salted_join(
        numbered_logins, details, "uid", spread_by="login_id", sized_by=service_logins
    ), colliding_logins(service_logins)


def with_core_fields(df: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Derive the remaining :data:`CORE_FIELDS` columns from the tariff code, 16-byte addresses and agreement date."""
    return (
        lookup(
            df,
            tariffs,
            "tariff_code",
            "code",
            tariff_name=F.substring("title", 1, TARIFF_NAME_WIDTH),
        )
        .withColumns(
            {
                "ip": dotted(ip_from_bytes("ip_bytes")),
                "netmask": dotted(ip_from_bytes("mask_bytes")),
            }
        )
        .fillna({"registered": ZERO_DATE})
    )
