"""Postal address operators: lookups, account and service address resolution, and street and building dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.text import or_empty
from billferry.operators.accounts import COMPANY_ACCOUNT_TYPE
from billferry.operators.joins import lookup, with_title
from billferry.operators.ordered import number_rows

MAIN_DISTRICT = 1


@dataclass(frozen=True)
class Gazetteer:
    """Lookup tables for the address hierarchy: house -> street -> city."""

    houses: DataFrame
    streets: DataFrame
    cities: DataFrame

    def describe(self, df: DataFrame, *fields: str, prefix: str = "") -> DataFrame:
        """Add the requested address fields for ``house_id``: 'street', 'city' or any column of ``houses``.

        An unmatched lookup leaves the remaining levels null. ``prefix`` applies to ``house_id`` and all added
        columns. The tables are joined one at a time so that Spark has a size estimate for each.
        """
        house_cols = {
            prefix + field: field for field in fields if field not in ("street", "city")
        }
        df = lookup(
            df,
            self.houses,
            f"{prefix}house_id",
            "house_id",
            _street="street_code",
            **house_cols,
        )
        street_cols = {f"{prefix}street": "title"} if "street" in fields else {}
        df = lookup(
            df, self.streets, "_street", "code", _city="ref_code", **street_cols
        )
        if "city" in fields:
            df = with_title(df, self.cities, "_city", f"{prefix}city")
        return df.drop("_street", "_city")


def resolve_address_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Resolve each address field from its ``account_<field>`` and ``service_<field>`` columns.

    ``<field>`` takes the service value for company accounts, with no fallback, and the account value for
    personal accounts. ``company_<field>`` always takes the account value. Null account values become ''.
    """
    is_company = F.col("acct_type") == COMPANY_ACCOUNT_TYPE
    account = {field: or_empty(f"account_{field}") for field in fields}
    resolved = {
        field: F.when(is_company, F.col(f"service_{field}")).otherwise(account[field])
        for field in fields
    }
    return df.withColumns(
        {**resolved, **{f"company_{field}": value for field, value in account.items()}}
    )


def with_resolved_address(services: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Look up the account and service addresses, then apply :func:`resolve_address_columns`.

    Expects ``house_id`` and ``flat`` columns with both the ``account_`` and ``service_`` prefixes.
    """
    lookup_fields = ("city", "street", "building", "zip")
    for prefix in ("account_", "service_"):
        services = gazetteer.describe(services, *lookup_fields, prefix=prefix)
    return resolve_address_columns(services, [*lookup_fields, "flat"])


@dataclass(frozen=True)
class AddressDimensions:
    """The target's address dimension tables and the mapping from source houses to their keys.

    Attributes:
        streets: (id, name, district_id), one row per distinct street name.
        builds: (id, street_id, number), one row per distinct street name and building.
        houses: The source houses with their ``street_id`` and ``location_id``.
    """

    streets: DataFrame
    builds: DataFrame
    houses: DataFrame

    def locate(self, accounts: DataFrame) -> DataFrame:
        """Add street, building, street_id and location_id. Incomplete addresses get a location_id of 0."""
        columns = {
            name: name for name in ("street", "building", "street_id", "location_id")
        }
        return lookup(accounts, self.houses, "house_id", **columns).fillna(
            {"location_id": 0}
        )


def address_dimensions(accounts: DataFrame, houses: DataFrame) -> AddressDimensions:
    """Build street and building dimensions from the houses that ``accounts`` references.

    Surrogate keys start at 1 and follow lexicographic order. ``houses`` has columns (house_id, street, building).
    Streets are deduplicated by name.
    """
    used_houses = houses.join(
        accounts.select("house_id").distinct(), "house_id", "left_semi"
    )
    # A row with a null building represents the street, so one pass numbers both: streets first, then buildings.
    locations = used_houses.dropna(subset=["street"]).selectExpr(
        "street", "explode(array(NULL, building)) AS building"
    )
    sort_cols = ["is_building", "street", "building"]
    numbered = number_rows(
        locations.distinct().withColumn("is_building", F.isnotnull("building")),
        sort_cols,
        "id",
    )
    streets = numbered.filter("NOT is_building").selectExpr("street", "id AS street_id")
    buildings = numbered.filter("is_building").selectExpr(
        "street", "building", f"id - {streets.count()} AS location_id"
    )
    return AddressDimensions(
        streets=streets.selectExpr(
            "street_id AS id", "street AS name", f"{MAIN_DISTRICT} AS district_id"
        ),
        builds=buildings.join(streets, "street").selectExpr(
            "location_id AS id", "street_id", "building AS number"
        ),
        houses=houses.join(streets, "street", "left").join(
            buildings, ["street", "building"], "left"
        ),
    )
