"""Record linkage: account hierarchies, duplicate subscribers, and fuzzy login and address matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.functions.text import unless_junk
from billferry.operators.geocoding import link_addresses, repair_street_names
from billferry.operators.graph import resolve_hierarchy_roots, with_group_size
from billferry.operators.joins import lookup, with_title
from billferry.operators.logins import clean_logins
from billferry.operators.matching import fuzzy_match_logins
from billferry.operators.persons import with_person_cluster_id
from billferry.sources import Data, Source
from billferry.workspace import materialize


def resolve_parent_chains(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve each account's hierarchy root, depth and tree size, flagging missing parents and cycles."""
    return with_group_size(
        resolve_hierarchy_roots(Source.of(spark, data)["subscribers"]),
        "root_uid",
        "tree_size",
    ).select("uid", "state", "root_uid", "depth", "tree_size")


def cluster_duplicate_subscribers(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster accounts by person, linking them transitively on a shared e-mail, mobile number or passport."""
    clustered = with_person_cluster_id(Source.of(spark, data)["subscribers"])
    return with_group_size(clustered, "cluster_id", "cluster_size").select(
        "uid", "cluster_id", "cluster_size"
    )


def suggest_login_matches(spark: SparkSession, data: Data) -> DataFrame:
    """For each source login missing from the target, suggest an unmatched target user within edit distance 1."""
    source = Source.of(spark, data)
    logins = clean_logins(source["subscribers"]).select("login").distinct()
    users = source["target_users"]
    return fuzzy_match_logins(
        logins.join(users, "login", "left_anti"),
        users.join(logins, "login", "left_anti"),
    )


def _address_links(source: Source, addresses: DataFrame) -> DataFrame:
    streets = source.codes("street")
    cities = source.codes("city")
    linked = addresses.join(
        link_addresses(addresses, source["houses"], streets, cities), "uid", "left"
    )
    linked = lookup(
        linked, streets, "street_code", "code", street="title", city_code="ref_code"
    )
    linked = with_title(linked, cities, "city_code", "city").fillna({"candidates": 0})
    status = (
        F.when(F.col("candidates") > 1, "ambiguous")
        .when(F.isnotnull("house_id"), "house")
        .when(F.isnotnull("street_code"), "street")
        .when(F.isnotnull(unless_junk("address")), "unmatched")
        .otherwise("missing")
    )
    match_columns = (
        "city",
        "street",
        "street_code",
        "building",
        "flat",
        "house_id",
        "candidates",
    )
    return linked.select(*addresses.columns, status.alias("status"), *match_columns)


def link_free_text_addresses(spark: SparkSession, data: Data) -> DataFrame:
    """Link each subscriber's free-text address to a street and, if the building is known, to a house.

    ``status`` is the match result: 'house', 'street', 'ambiguous' (several streets match equally well;
    the first is returned), 'unmatched' or 'missing'. The stored ``house_id`` is ignored.
    """
    source = Source.of(spark, data)
    return _address_links(source, source["subscribers"].select("uid", "address"))


def link_request_addresses(spark: SparkSession, data: Data) -> DataFrame:
    """Link the addresses on connection requests and repair tickets to houses, tolerating street name typos.

    Reads ``typed_addresses`` (address_id, address). Returns the same fields as :func:`link_free_text_addresses`,
    plus ``slips``, the number of typos corrected before matching, so that fuzzy matches can be reviewed.
    """
    source = Source.of(spark, data)
    raw_addresses = source["typed_addresses"].selectExpr(
        "address_id AS uid", "address AS typed", "address"
    )
    corrected = materialize(
        repair_street_names(raw_addresses, source.codes("street"), source.codes("city"))
    )
    links = _address_links(source, corrected).drop("address")
    return links.withColumnsRenamed({"uid": "address_id", "typed": "address"})
