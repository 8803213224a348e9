"""Account operators: selection, company billing, groups, contacts and child logins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.network import dotted
from billferry.functions.numbers import join_with_commas
from billferry.functions.people import short_login
from billferry.operators.joins import lookup, with_title
from billferry.options import Wave

COMPANY_ACCOUNT_TYPE = 1

# Maps each source column to its contact type in the target system.
CONTACT_TYPES = {"mobile": 1, "phone": 2}

# SQL predicate that selects active subscribers in the snapshot.
IS_ACTIVE = "status_code IN (1, 4) AND deleted_at IS NULL"


def select_wave(accounts: DataFrame, wave: Wave) -> DataFrame:
    """Filter accounts to a migration wave by ``uid``, raw ``login`` or ``group_code``."""
    if wave.uids:
        return accounts.filter(F.col("uid").between(*wave.uids))
    if wave.logins:
        return accounts.filter(F.col("login").isin(*wave.logins))
    if wave.except_groups:
        return accounts.filter(~F.col("group_code").isin(*wave.except_groups))
    if wave.groups:
        return accounts.filter(F.col("group_code").isin(*wave.groups))
    return accounts


def join_matching_services(
    accounts: DataFrame,
    services: DataFrame,
    login_like: str | None = None,
    tariffs: Sequence[int] = (),
) -> DataFrame:
    """Join non-archived services to their accounts, optionally filtering by account login pattern and tariff."""
    services = services.filter("archived = 0").drop("archived")
    if tariffs:
        services = services.filter(F.col("tariff_code").isin(*tariffs))
    if login_like is not None:
        accounts = accounts.filter(F.col("login").like(login_like))
    return services.join(accounts, "uid")


def resolve_service_credentials(
    account_services: DataFrame, default_password: str
) -> DataFrame:
    """Resolve ``login`` and ``password`` for joined account and service rows.

    Company accounts use the per-service ``service_login`` and ``service_password``. Personal accounts use
    the account credentials, with the login adapted to the target system.
    """
    is_company = F.col("acct_type") == COMPANY_ACCOUNT_TYPE
    personal_password = F.coalesce("password", F.lit(default_password))
    return account_services.withColumns(
        {
            "login": F.when(is_company, F.col("service_login")).otherwise(
                short_login("login")
            ),
            "password": F.when(is_company, F.col("service_password")).otherwise(
                personal_password
            ),
        }
    )


def inherit_from_company(
    accounts: DataFrame, companies: DataFrame, bills: DataFrame
) -> DataFrame:
    """Add ``has_company`` and ``deposit``, and resolve ``credit`` for company-billed accounts.

    ``companies`` has columns (uid, bill_id, credit). If ``company_id`` matches a company, the deposit comes from
    the company's bill, with no fallback if that bill is missing. The company's credit applies only when the
    account's own credit is 0.
    """
    joined = lookup(
        accounts, companies, "company_id", "uid", _company=F.struct("bill_id", "credit")
    )
    has_company = F.col("_company").isNotNull()
    effective_bill_id = F.when(has_company, F.col("_company.bill_id")).otherwise(
        F.col("bill_id")
    )
    credit = F.expr(
        "IF(credit = 0 AND company_id IS DISTINCT FROM 0, _company.credit, credit)"
    )
    return (
        lookup(joined, bills, effective_bill_id, "bill_id", deposit="deposit")
        .withColumns({"has_company": has_company, "credit": credit})
        .drop("_company")
    )


def with_primary_group(
    accounts: DataFrame,
    memberships: DataFrame,
    groups: DataFrame,
    priority: Sequence[int],
) -> DataFrame:
    """Add each account's sorted group list (``gids``) and its primary group's ``gid`` and ``gid_name``.

    The primary group is the first group in ``priority`` that the account belongs to, with its id as the name.
    Otherwise it is the account's lowest group id, with its title as the name. Missing or null groups default
    to 0. Memberships are deduplicated, so each list is bounded by the number of groups.
    """
    account_groups = memberships.groupBy("uid").agg(
        F.expr("sort_array(collect_set(nvl(group_code, 0))) AS codes")
    )
    codes = F.coalesce("_codes", F.lit([0])).cast("array<bigint>")
    preferred = F.get(
        F.array_intersect(F.lit(list(priority)).cast("array<bigint>"), codes), 0
    )
    accounts_with_gid = lookup(
        accounts, account_groups, "uid", _codes="codes"
    ).withColumns(
        {
            "gids": join_with_commas(codes),
            "gid": F.coalesce(preferred, codes[0]),
            "_preferred": preferred,
        }
    )
    return (
        with_title(accounts_with_gid, groups, "gid", "gid_name")
        .withColumn(
            "gid_name", F.coalesce(F.col("_preferred").cast("string"), "gid_name")
        )
        .drop("_codes", "_preferred")
    )


def get_first_service_logins(services: DataFrame) -> DataFrame:
    """Return the first Internet login (non-null ``ip``) and the first IPTV login for each ``uid``.

    The Internet login provides ``login``, ``password`` and a dotted-decimal ``ip``. The IPTV login provides
    ``iptv_login`` and ``iptv_password``. Each set of columns comes from a single source row.
    """
    first_logins = services.groupBy("uid").agg(
        F.expr(
            "min_by(struct(login, passwd, ip), IF(ip IS NOT NULL, login_id, NULL)) AS internet"
        ),
        F.expr(
            "min_by(struct(login, passwd), IF(ip IS NULL, login_id, NULL)) AS television"
        ),
    )
    return first_logins.selectExpr(
        "uid",
        "internet.login AS login",
        "internet.passwd AS password",
        "internet.ip AS ip",
        "television.login AS iptv_login",
        "television.passwd AS iptv_password",
    ).withColumn("ip", dotted("ip"))


def contact_rows(
    accounts: DataFrame, types: Mapping[str, int] = CONTACT_TYPES
) -> DataFrame:
    """Unpivot contact columns into (uid, type_id, contact) rows, dropping null or blank contacts."""
    contacts = [
        F.struct(F.lit(code).alias("type_id"), F.col(name).alias("contact"))
        for name, code in types.items()
    ]
    return accounts.select("uid", F.inline(F.array(*contacts))).filter(
        "trim(contact) != ''"
    )
