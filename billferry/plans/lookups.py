"""Read-only queries that select accounts and resolve individual account attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billferry.operators.accounts import (
    join_matching_services,
    select_wave,
    with_primary_group,
)
from billferry.operators.addresses import with_resolved_address
from billferry.operators.attributes import IDENTITY_ATTRIBUTES, with_single_attributes
from billferry.operators.joins import lookup, union_by_name
from billferry.operators.network import (
    extract_nested_settings,
    match_services_to_pools,
    with_device_settings,
)
from billferry.operators.renumbering import resolve_ip_conflicts
from billferry.operators.tariffs import scheduled_changes
from billferry.options import CUTOVER_TIME, DEFAULT_OPTIONS, Wave
from billferry.profiles.per_service import SERVICE_ORDER
from billferry.profiles.snapshot.common import load_gazetteer, standalone_services
from billferry.profiles.snapshot.services import ACCOUNT_ADDRESS, SERVICE_ADDRESS
from billferry.sources import Data, Source

PLANNED_WAVES: Mapping[str, Wave] = {
    "wave_a": Wave(uids=(20, 5000), groups=(2,)),
    "wave_b": Wave(logins=("test", "admin", "head_office"), except_groups=(1,)),
    "wave_c": Wave(except_groups=(1, 2), groups=(2,)),
    "wave_d": Wave(groups=(2, 7)),
}


def select_accounts(
    spark: SparkSession, data: Data, waves: Mapping[str, Wave] = PLANNED_WAVES
) -> DataFrame:
    """Return the subscribers in each migration wave. A subscriber may belong to multiple waves."""
    subscribers = Source.of(spark, data)["subscribers"]
    return union_by_name(
        select_wave(subscribers, wave).select(
            F.lit(name).alias("wave"), "uid", "login", "group_code"
        )
        for name, wave in waves.items()
    )


def first_matching_services(
    spark: SparkSession,
    data: Data,
    login_like: str = "%a_%",
    tariffs: Sequence[int] = (5, 7, 12),
    limit: int = 100,
) -> DataFrame:
    """Return the first active services matching the account login and tariff filters, as a trial import sample."""
    source = Source.of(spark, data)
    services = source["service_logins"].selectExpr(
        *SERVICE_ORDER, "login AS service_login", "tariff_code", "archived"
    )
    matched = join_matching_services(
        source["subscribers"].select("uid", "login"), services, login_like, tariffs
    )
    # Apply the limit first so the unpartitioned window only processes the sample.
    sample = matched.orderBy(*SERVICE_ORDER).limit(limit)
    numbered = sample.withColumn(
        "position", F.row_number().over(Window.orderBy(*SERVICE_ORDER))
    )
    return numbered.selectExpr(
        "position",
        *SERVICE_ORDER,
        "login AS account_login",
        "service_login",
        "tariff_code",
    )


def unbundled_services(spark: SparkSession, data: Data) -> DataFrame:
    """Return the add-ons that the target must bill separately. The import file includes each subscriber's first."""
    services = standalone_services(Source.of(spark, data))
    first_links = services.groupBy("uid").agg(F.min("link_id").alias("link_id"))
    return lookup(services, first_links, "link_id", is_first=F.lit(True)).fillna(
        {"is_first": False}
    )


def scheduled_tariff_changes(
    spark: SparkSession, data: Data, as_of: datetime = CUTOVER_TIME
) -> DataFrame:
    """Return each subscriber's scheduled tariff change, taken from the subscriber record or a ledger note."""
    source = Source.of(spark, data)
    return scheduled_changes(
        source["subscribers"], source["ledger"], source.codes("tariff"), as_of
    )


def resolve_address_roles(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve the installation address and the account address of each active service."""
    source = Source.of(spark, data)
    accounts = source["subscribers"].selectExpr("uid", "acct_type", *ACCOUNT_ADDRESS)
    services = source["service_logins"].selectExpr(
        "login_id", "uid", "archived", *SERVICE_ADDRESS
    )
    resolved = with_resolved_address(
        join_matching_services(accounts, services), load_gazetteer(source)
    )
    address_columns = ("city", "street", "building", "flat", "zip")
    return resolved.select(
        "login_id",
        "uid",
        *address_columns,
        *(f"company_{column}" for column in address_columns),
    )


def attach_device_settings(spark: SparkSession, data: Data) -> DataFrame:
    """Enrich each active service with its port, its VLANs and the settings of its connected device."""
    source = Source.of(spark, data)
    enriched = with_device_settings(
        source["service_logins"].filter("archived = 0"),
        extract_nested_settings(source["devices"]),
    )
    return enriched.select(
        "login_id",
        "nas_id",
        "nas_ip",
        "nas_mac",
        "nas_password",
        "port_name",
        "server_vlan",
        "vlan",
    )


def assign_ip_pools(spark: SparkSession, data: Data) -> DataFrame:
    """Match each service's IP address to the most specific pool that contains it."""
    source = Source.of(spark, data)
    return match_services_to_pools(source["service_logins"], source["devices"])


def reassign_duplicate_ips(spark: SparkSession, data: Data) -> DataFrame:
    """Reassign duplicate IPs of active services to free ones in the same pool to avoid conflicts in the target."""
    source = Source.of(spark, data)
    return resolve_ip_conflicts(
        source["service_logins"].filter("archived = 0"), source["devices"]
    )


def lookup_attributes_strict(
    spark: SparkSession, data: Data, fail_on_conflict: bool = False
) -> DataFrame:
    """Pivot phone and passport attributes to columns, flagging subscribers with multiple rows for an attribute."""
    source = Source.of(spark, data)
    uids = source["subscribers"].select("uid")
    return with_single_attributes(
        uids,
        source["attribute_values"],
        IDENTITY_ATTRIBUTES,
        fail_on_conflict=fail_on_conflict,
    )


def primary_groups(
    spark: SparkSession,
    data: Data,
    priority: Sequence[int] = DEFAULT_OPTIONS.group_priority,
) -> DataFrame:
    """Return each subscriber's groups and select a primary group, since the target allows only one."""
    source = Source.of(spark, data)
    uids = source["subscribers"].select("uid")
    return with_primary_group(
        uids, source["group_links"], source.codes("group"), priority
    )
