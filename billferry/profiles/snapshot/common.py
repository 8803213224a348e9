"""Base queries and helpers shared by the snapshot profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.operators.accounts import select_wave
from billferry.operators.addresses import Gazetteer
from billferry.operators.tariffs import unbundled_subscriptions
from billferry.options import Options
from billferry.sources import Source


def accounts(source: Source, options: Options, *columns: str) -> DataFrame:
    """Select uid, login, password and the given SQL expressions for subscribers in the selected migration wave."""
    return select_wave(source["subscribers"], options.wave).selectExpr(
        "uid", "login", "passwd AS password", *columns
    )


def load_gazetteer(source: Source) -> Gazetteer:
    """Load the snapshot's house, street and city lookup tables."""
    return Gazetteer(source["houses"], source.codes("street"), source.codes("city"))


def standalone_services(source: Source) -> DataFrame:
    """Return the snapshot's active add-on subscriptions that are not bundled in any tariff."""
    services = source.codes("service").withColumn(
        "tariff_code", F.explode_outer("bundled_in")
    )
    return unbundled_subscriptions(
        source["tariff_links"], services, source.codes("tariff")
    )


def select_login_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select login, uid and password, followed by the profile-specific columns."""
    return df.selectExpr("login", "uid", "password", *columns)
