"""Resolve IP conflicts by reassigning services to free addresses in the same pool.

A pool may contain billions of addresses, so free addresses are represented as ranges and never enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.network import dotted, low_32_bits
from billferry.operators.network import build_address_pools, match_addresses_to_pools
from billferry.operators.ordered import (
    Sum,
    as_of_join,
    with_running_aggregate,
    number_rows,
)
from billferry.operators.skew import salted_join
from billferry.workspace import materialize


def _split_address_ranges(used_addresses: DataFrame, pools: DataFrame) -> DataFrame:
    """Split the address space around every used or reserved address into (address, size, pool) ranges.

    A pool's first and last addresses are reserved, so a range never crosses a pool boundary.
    """
    unavailable = used_addresses.select("address").union(
        pools.select(F.explode("pool.reserved"))
    )
    boundaries = unavailable.selectExpr(
        "explode(array(address, address + 1)) AS address"
    ).distinct()
    numbered = number_rows(boundaries, ["address"], "place")
    ranges = numbered.join(
        numbered.selectExpr("place - 1 AS place", "address AS next_address"), "place"
    )
    return match_addresses_to_pools(
        ranges.selectExpr("address", "next_address - address AS size"), pools
    ).drop("pools")


def _allocate_free_addresses(services: DataFrame, free_ranges: DataFrame) -> DataFrame:
    """Assign each pool's n-th free address to its n-th service as ``new_address``; null if the pool is exhausted."""
    ranked = with_running_aggregate(
        services.withColumn("one", F.lit(1)),
        ["pool_id"],
        ["login_id"],
        "ahead",
        Sum("one"),
    )
    range_offsets = with_running_aggregate(
        free_ranges, ["pool_id"], ["address"], "turn", Sum("size")
    ).selectExpr(
        "pool_id",
        "turn",
        "0L AS login_id",
        "struct(address - turn AS shift, turn + size AS upto) AS offer",
    )
    matched = as_of_join(
        ranked.withColumn("turn", F.col("ahead") + 1),
        range_offsets,
        "pool_id",
        "turn",
        "login_id",
        "offer",
    )
    return matched.withColumn(
        "new_address", F.expr("IF(ahead < offer.upto, ahead + offer.shift, NULL)")
    )


def resolve_ip_conflicts(services: DataFrame, devices: DataFrame) -> DataFrame:
    """Return (login_id, old_ip, pool_id, new_ip, state) for each service with an address other than 0.0.0.0.

    The lowest ``login_id`` on an address retains it ('kept'). The others are 'moved', in id order, to the lowest
    free addresses in their pool, or left unassigned as 'pool_full' or 'no_pool'. An address is free if no service
    uses it, no more specific pool contains it, and it is not the pool's network, broadcast or gateway address.
    """
    assignments = services.select(
        "login_id", low_32_bits("ip").alias("address")
    ).filter("address != 0")
    owners = assignments.groupBy("address").agg(F.min("login_id").alias("keeper"))
    ranges = materialize(
        _split_address_ranges(owners, build_address_pools(devices)).join(
            owners, "address", "left"
        )
    )

    address_lookup = ranges.selectExpr("address", "keeper", "pool.pool_id")
    enriched = materialize(
        salted_join(assignments, address_lookup, "address", spread_by="login_id")
    )
    is_reassignable = F.expr("login_id != keeper AND pool_id IS NOT NULL")
    free_ranges = ranges.filter(
        "keeper IS NULL AND NOT array_contains(pool.reserved, address)"
    )
    reassigned = _allocate_free_addresses(
        enriched.filter(is_reassignable),
        free_ranges.select("pool.pool_id", "address", "size"),
    )
    remaining = enriched.filter(~is_reassignable).withColumn(
        "new_address", F.expr("IF(login_id = keeper, address, NULL)")
    )
    state = (
        F.when(F.col("login_id") == F.col("keeper"), "kept")
        .when(F.isnull("pool_id"), "no_pool")
        .when(F.isnull("new_address"), "pool_full")
        .otherwise("moved")
    )
    output_columns = {
        "old_ip": dotted("address"),
        "new_ip": dotted("new_address"),
        "state": state,
    }
    result = remaining.unionByName(reassigned.select(*remaining.columns)).withColumns(
        output_columns
    )
    return result.select("login_id", "old_ip", "pool_id", "new_ip", "state")
