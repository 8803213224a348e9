"""Operators on the network inventory: devices, address pools and shared resources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.functions.network import (
    ZERO_IP,
    format_mac,
    dotted,
    ip_from_text,
    low_32_bits,
    normalize_mac_digits,
    prefix_length_to_netmask,
    netmask_to_prefix_length,
)
from billferry.functions.text import default_if_blank, or_empty, unless_empty
from billferry.operators.joins import filter_new_rows, lookup, union_by_name
from billferry.operators.ordered import Sum, with_running_aggregate
from billferry.operators.picking import first_per_key
from billferry.workspace import materialize

# Device settings required by the target system: output column -> source setting name.
DEVICE_SETTINGS = {
    "nas_ip": "IP",
    "nas_mac": "Agent-Remote-Id",
    "nas_password": "Community",
}
DEFAULT_VLAN = 1

# Source device column -> target field name. Inventory files may also use "IP" for the address.
TARGET_DEVICE_FIELDS = {
    "device_name": "NAS_NAME",
    "ip": "NAS_IP",
    "mac": "MAC",
    "identifier": "NAS_IDENTIFIER",
}
_TARGET_TO_SOURCE_DEVICE_FIELDS = {
    "IP": "ip",
    **{field: column for column, field in TARGET_DEVICE_FIELDS.items()},
}


def _max_setting_value(name: str) -> Column:
    return F.array_max(
        F.filter("settings", lambda entry: entry["setting"] == name)["val"]
    )


def extract_nested_settings(devices: DataFrame) -> DataFrame:
    """Extract :data:`DEVICE_SETTINGS` from each non-empty ``settings`` array, taking the maximum of duplicates."""
    setting_columns = [
        _max_setting_value(name).alias(column)
        for column, name in DEVICE_SETTINGS.items()
    ]
    return devices.filter("size(settings) > 0").select("device_id", *setting_columns)


def pivot_settings(settings: DataFrame) -> DataFrame:
    """Pivot (device_id, setting, val) rows into the same output as :func:`extract_nested_settings`."""
    setting_columns = [
        F.max(F.when(F.col("setting") == name, F.col("val"))).alias(column)
        for column, name in DEVICE_SETTINGS.items()
    ]
    return settings.groupBy("device_id").agg(*setting_columns)


def with_device_settings(services: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``nas_id``, the settings of the service's device ('' if unset), ``server_vlan`` and ``vlan``."""
    return (
        lookup(
            services,
            settings,
            "device_id",
            nas_id="device_id",
            **{column: column for column in DEVICE_SETTINGS},
        )
        .withColumnsRenamed({"outer_vlan": "server_vlan", "inner_vlan": "vlan"})
        .fillna(
            {
                **dict.fromkeys(DEVICE_SETTINGS, ""),
                "server_vlan": DEFAULT_VLAN,
                "vlan": DEFAULT_VLAN,
            }
        )
    )


def to_source_device_fields(fields: Sequence[str]) -> list[str]:
    """Map target field names (:data:`TARGET_DEVICE_FIELDS`) to source columns, leaving other names unchanged."""
    return [_TARGET_TO_SOURCE_DEVICE_FIELDS.get(field, field) for field in fields]


def _normalize_device_fields(devices: DataFrame, fields: Sequence[str]) -> DataFrame:
    normalized = devices.withColumns(
        {name: or_empty(F.col(name).cast("string")) for name in fields}
    )
    return normalized.withColumn(
        "ip",
        default_if_blank("ip", ZERO_IP) if "ip" in devices.columns else F.lit(ZERO_IP),
    )


def find_new_devices(
    incoming: DataFrame,
    existing: DataFrame,
    fields: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Deduplicate incoming devices on ``fields``, keeping the first, and return those not in ``existing``.

    Incoming MACs are normalized to colon-separated format first. A device whose IP is already used by n others
    gets the ``identifier`` NAS_<n+1> so the target can distinguish them; the rest keep their input identifier, if any.
    The identifier and fields named '' are excluded from the comparison.
    """
    fallback_sql = "identifier" if "identifier" in fields else "NULL"
    fields = [name for name in fields if name not in ("", "identifier")]
    incoming = _normalize_device_fields(incoming, fields)
    existing = _normalize_device_fields(existing, fields)
    if "mac" in fields:
        incoming = incoming.withColumn("mac", format_mac("mac"))
    new_devices = filter_new_rows(
        first_per_key(incoming, fields, *order),
        existing.select(*fields).distinct(),
        fields,
    )
    # Existing devices are aggregated to one row per IP, which sorts first because its order columns are null.
    ip_usage = union_by_name(
        [
            new_devices.withColumn("_holders", F.lit(1)),
            existing.groupBy("ip").agg(F.count("*").alias("_holders")),
        ]
    )
    running_counts = with_running_aggregate(
        ip_usage, ["ip"], order, "_earlier", Sum("_holders"), sized_by=incoming
    )
    identifier = F.expr(
        f"IF(_earlier > 0, concat('NAS_', _earlier + 1), {fallback_sql}) AS identifier"
    )
    return running_counts.dropna(subset=list(order)).select(
        *incoming.drop("identifier").columns, identifier
    )


def build_address_pools(devices: DataFrame) -> DataFrame:
    """Materialize one row per valid (prefix_length, network) with its ``pools`` count and lowest-id ``pool``.

    A pool's ``reserved`` array holds its network, broadcast and gateway addresses.
    """
    sectors = devices.filter("sector IS NOT NULL")
    networks = sectors.withColumns(
        {name: ip_from_text(name) for name in ("subnet", "netmask")}
    ).withColumns(
        {
            "prefix_length": netmask_to_prefix_length("netmask"),
            "network": F.col("subnet").bitwiseAND(F.col("netmask")),
        }
    )
    # Filter on the count so that predicate pushdown does not duplicate the parsing expressions.
    pools = networks.groupBy("prefix_length", "network").agg(
        F.expr(
            "min(struct(device_id AS pool_id, sector AS pool_name, prefix_length, gateway)) AS pool"
        ),
        F.expr("count(prefix_length, network) AS pools"),
    )
    gateway = F.filter(
        F.array(ip_from_text("pool.gateway")),
        lambda address: dotted(address) == F.col("pool.gateway"),
    )
    broadcast_address = F.col("network") + low_32_bits(
        F.bitwise_not(prefix_length_to_netmask("prefix_length"))
    )
    reserved = F.concat(F.array("network", broadcast_address), gateway)
    return materialize(
        pools.filter("pools > 0").withColumn(
            "pool", F.col("pool").withField("reserved", reserved)
        )
    )


def match_addresses_to_pools(df: DataFrame, pools: DataFrame) -> DataFrame:
    """Add the longest-prefix match for each ``address`` as ``pool``, and the number of matching ``pools``.

    Input rows must be distinct. An address belongs to one network per prefix length, so the containment check
    becomes an equi-join with one probe per prefix length in use (at most 33).
    """
    probes = (
        df.withColumn("lengths", pools.agg(F.collect_set("prefix_length")).scalar())
        .select(
            *df.columns, F.posexplode_outer("lengths").alias("probe", "prefix_length")
        )
        .withColumn(
            "network",
            F.col("address").bitwiseAND(prefix_length_to_netmask("prefix_length")),
        )
    )
    # Keep the first probe even if unmatched, so that addresses outside all pools are not dropped.
    matches = probes.join(pools, ["prefix_length", "network"], "left").filter(
        "pool IS NOT NULL OR nvl(probe, 0) = 0"
    )
    return matches.groupBy(*df.columns).agg(
        F.max_by("pool", "pool.prefix_length").alias("pool"),
        F.expr("nvl(sum(pools), 0) AS pools"),
    )


def match_services_to_pools(services: DataFrame, devices: DataFrame) -> DataFrame:
    """Find the most specific pool for each service's address, and count the pools that contain it."""
    addresses = services.filter("ip IS NOT NULL").select(
        "login_id", low_32_bits("ip").alias("address")
    )
    return match_addresses_to_pools(addresses, build_address_pools(devices)).select(
        "login_id",
        dotted("address").alias("ip"),
        "pool.pool_id",
        "pool.pool_name",
        "pool.prefix_length",
        "pools",
    )


def find_shared_resources(services: DataFrame) -> DataFrame:
    """Return the IP addresses, MACs and switch ports used by services of more than one account."""
    resources = {
        "ip": F.when(low_32_bits("ip") != 0, dotted("ip")),
        "mac": normalize_mac_digits("mac"),
        "port": F.concat("device_id", F.lit("#"), unless_empty("port_name")),
    }
    assignments = services.withColumns(resources).unpivot(
        ["uid", "login_id"], list(resources), "kind", "resource"
    )
    return (
        assignments.dropna(subset=["resource"])
        .groupBy("kind", "resource")
        .agg(
            F.count_distinct("uid").alias("owners"),
            F.count("*").alias("services"),
            F.min("login_id").alias("first_login_id"),
            F.max("login_id").alias("last_login_id"),
        )
        .filter("owners > 1")
    )
