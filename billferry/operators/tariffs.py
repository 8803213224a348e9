"""Operators on tariffs: effective-dated links, planned changes, add-ons and code translation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.dates import timestamp_ntz_literal
from billferry.functions.numbers import fixed_point_amount
from billferry.functions.text import extract_or_null
from billferry.operators.joins import lookup, filter_known_codes, with_title
from billferry.operators.ledger import TARIFF_CHANGE_CATEGORY
from billferry.operators.ordered import Latest, Sum, with_running_aggregate
from billferry.operators.picking import first_per_key, last_per_key
from billferry.operators.skew import KeySizes

# The tariff assigned to accounts until they get their first real one.
PLACEHOLDER_TARIFF = 28
BILLING_PERIOD_DAYS = 30

# Maps export field keys to the columns added by with_tariff_timeline.
TIMELINE_FIELDS = {
    "4.TP_NUM": "tariff_code",
    "4.TP_NAME": "tariff_name",
    "4.CHANGE_TP_DATE": "change_at",
    "4.CHANGE_TP_NAME": "change_name",
}


def filter_past_links(
    links: DataFrame, tariffs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the links assigned strictly before ``as_of`` whose code exists in ``tariffs``."""
    return filter_known_codes(
        links.filter(F.col("assigned_at") < timestamp_ntz_literal(as_of)),
        tariffs,
        "tariff_code",
    )


def get_current_links(
    links: DataFrame, tariffs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each account's latest past link, breaking ties by highest ``link_id``."""
    return last_per_key(
        filter_past_links(links, tariffs, as_of), "uid", "assigned_at", "link_id"
    )


def get_next_links(links: DataFrame, as_of: datetime) -> DataFrame:
    """Return each account's earliest link strictly after ``as_of``, breaking ties by lowest ``link_id``."""
    return first_per_key(
        links.filter(F.col("assigned_at") > timestamp_ntz_literal(as_of)),
        "uid",
        "assigned_at",
        "link_id",
    )


def filter_accounts_with_tariff_history(
    accounts: DataFrame, links: DataFrame, tariffs: DataFrame, as_of: datetime
) -> DataFrame:
    """Keep the accounts that were assigned a known, non-placeholder tariff before ``as_of``."""
    non_placeholder_links = filter_past_links(links, tariffs, as_of).filter(
        F.col("tariff_code") != PLACEHOLDER_TARIFF
    )
    return accounts.join(
        non_placeholder_links.select("uid").distinct(), "uid", "left_semi"
    )


def with_tariff_timeline(
    accounts: DataFrame, links: DataFrame, tariffs: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the current ``tariff_code`` and ``tariff_name``, and the next ``change_at`` and ``change_name``."""
    df = lookup(
        accounts,
        get_current_links(links, tariffs, as_of),
        "uid",
        tariff_code="tariff_code",
    )
    df = lookup(
        df,
        get_next_links(links, as_of),
        "uid",
        change_at="assigned_at",
        _next="tariff_code",
    )
    df = with_title(df, tariffs, "tariff_code", "tariff_name")
    return with_title(df, tariffs, "_next", "change_name").drop("_next")


def tariff_periods(links: DataFrame, tariffs: DataFrame, as_of: datetime) -> DataFrame:
    """Collapse each account's consecutive links to the same known tariff into validity periods (SCD Type 2).

    Periods are numbered chronologically, and each ends when the next begins. Links with the same timestamp
    are deduplicated by highest ``link_id``. A period's ``state`` is 'planned' if it begins at or after
    ``as_of``, 'past' if it ended before ``as_of``, and otherwise 'current'.
    """
    valid_links = (
        filter_known_codes(links, tariffs, "tariff_code")
        .select("uid", "assigned_at", "link_id", "tariff_code")
        .dropna()
    )
    deduped = last_per_key(valid_links, ["uid", "assigned_at"], "link_id")
    sizes = KeySizes(links, ["uid"])
    df = with_running_aggregate(
        deduped,
        ["uid"],
        ["assigned_at"],
        "previous",
        Latest("tariff_code"),
        sized_by=sizes,
    )
    df = df.withColumn("opens", F.expr("int(previous IS DISTINCT FROM tariff_code)"))
    df = with_running_aggregate(
        df, ["uid"], ["assigned_at"], "opened", Sum("opens"), sized_by=sizes
    )
    periods = df.groupBy(
        "uid", F.expr("int(opened + opens) AS period_no"), "tariff_code"
    ).agg(F.min("assigned_at").alias("valid_from"), F.count("*").alias("links"))
    latest_first = periods.withColumn("age", -F.col("period_no"))
    periods = with_running_aggregate(
        latest_first, ["uid"], ["age"], "valid_to", Latest("valid_from"), sized_by=sizes
    )
    as_of_ts = timestamp_ntz_literal(as_of)
    state = (
        F.when(F.col("valid_from") >= as_of_ts, "planned")
        .when(F.col("valid_to") < as_of_ts, "past")
        .otherwise("current")
    )
    return with_title(periods, tariffs, "tariff_code", "tariff_name").select(
        "uid",
        "period_no",
        "tariff_code",
        "tariff_name",
        "valid_from",
        "valid_to",
        "links",
        state.alias("state"),
    )


def with_period_start(
    accounts: DataFrame, links: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``activate``: the start of the billing period that ends with the account's next charge."""
    upcoming = links.filter(F.col("next_charge") > timestamp_ntz_literal(as_of))
    next_charges = upcoming.groupBy("uid").agg(
        F.min("next_charge").alias("next_charge")
    )
    return lookup(
        accounts,
        next_charges,
        "uid",
        activate=F.date_sub(F.to_date("next_charge"), BILLING_PERIOD_DAYS),
    )


def scheduled_changes(
    accounts: DataFrame, ledger: DataFrame, tariffs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return (uid, source, change_on, tariff_code, tariff_name) for each account with a planned change.

    A positive ``next_tariff_code`` takes effect on the first of next month. Otherwise, fall back to the
    account's latest tariff-change note in the ledger, formatted as 'date:tariff' or 'date:clerk:tariff'.
    """
    latest_notes = last_per_key(
        ledger.filter(F.col("category") == TARIFF_CHANGE_CATEGORY),
        "uid",
        "paid_at",
        "pay_id",
    )
    df = lookup(
        accounts.select("uid", "next_tariff_code"),
        latest_notes,
        "uid",
        note=F.struct("reason"),
    )
    has_next_code = F.col("next_tariff_code") > 0
    next_month = F.date_add(
        F.last_day(F.to_date(timestamp_ntz_literal(as_of))), 1
    ).cast("string")
    ledger_code = extract_or_null(
        F.substring_index("note.reason", ":", -1), r"\A *(\d{1,18}) *\z"
    ).cast("bigint")
    changes = df.filter(has_next_code | F.col("note").isNotNull()).select(
        "uid",
        F.when(has_next_code, "column").otherwise("ledger").alias("source"),
        F.when(has_next_code, next_month)
        .otherwise(F.substring_index("note.reason", ":", 1))
        .alias("change_on"),
        F.when(has_next_code, F.col("next_tariff_code"))
        .otherwise(ledger_code)
        .alias("tariff_code"),
    )
    return with_title(changes, tariffs, "tariff_code", "tariff_name")


def unbundled_subscriptions(
    links: DataFrame, offers: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Return (link_id, uid, service_code, service_name, price) for active add-ons that are billed separately.

    ``offers`` has columns (code, title, price_e10, tariff_code), with one row per tariff that includes a service,
    or one row with a null tariff. A service is standalone if any of its rows has no match in ``tariffs``.
    """
    standalone_services = (
        offers.join(
            tariffs.selectExpr("code AS tariff_code"), "tariff_code", "left_anti"
        )
        .select(
            F.col("code").alias("service_code"),
            F.col("title").alias("service_name"),
            fixed_point_amount("price_e10").alias("price"),
        )
        .distinct()
    )
    active_links = links.filter("enabled = 1 AND is_deleted = 0 AND uid IS NOT NULL")
    return active_links.join(standalone_services, "service_code").select(
        "link_id", "uid", "service_code", "service_name", "price"
    )


def with_tariff_code_by_name(
    df: DataFrame, tariffs: DataFrame, output_col: str, *, ignore_case: bool
) -> DataFrame:
    """Add ``output_col``: the highest code among the tariffs whose title matches the row's ``tariff_name``."""
    normalize_key = F.lower if ignore_case else F.col
    codes = tariffs.groupBy(normalize_key("title").alias("title")).agg(
        F.max("code").alias("code")
    )
    return lookup(
        df, codes, normalize_key("tariff_name"), "title", **{output_col: "code"}
    )
