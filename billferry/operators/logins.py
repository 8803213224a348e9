"""Validate and deduplicate logins for the target system, and report rejection reasons."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.functions.text import (
    is_blank,
    is_present,
    or_empty,
    starts_with_nul,
    remove_whitespace,
)
from billferry.operators.picking import last_per_key
from billferry.operators.skew import salted_join

# Checks for cleaned logins, keyed by rejection reason. 'range' matches a dash between digits, as in the
# names of the pseudo-accounts that some systems use for address ranges.
LOGIN_CHECKS: dict[str, Callable[[Column], Column]] = {
    "missing": is_blank,
    "nul": starts_with_nul,
    "range": lambda login: login.rlike(r"\d-\d"),
}
STRICT_LOGIN_CHECKS = tuple(LOGIN_CHECKS)


def login_rejection_reason(checks: Sequence[str]) -> Column:
    """Return the name of the first check that the cleaned ``login`` fails, or null if all pass."""
    cleaned = remove_whitespace("login")
    return F.coalesce(*(F.when(LOGIN_CHECKS[name](cleaned), name) for name in checks))


def clean_logins(df: DataFrame) -> DataFrame:
    """Remove whitespace from ``login`` and drop rows left without a usable login."""
    return df.withColumn("login", remove_whitespace("login")).filter(
        is_present("login")
    )


def deduplicate_by_login(df: DataFrame, *order_by: str) -> DataFrame:
    """Clean the logins and keep the last row per login, ordered by ``order_by`` (default ``uid``)."""
    return last_per_key(clean_logins(df), "login", *(order_by or ["uid"]))


def key_by_uid(df: DataFrame) -> DataFrame:
    """Keep rows with a non-zero ``uid`` and use it as ``record_key``. Logins are cleaned but not validated."""
    keyed = df.withColumns(
        {
            "record_key": F.col("uid").cast("string"),
            "login": or_empty(remove_whitespace("login")),
        }
    )
    return keyed.filter("uid != 0")


def validate_logins(
    accounts: DataFrame, checks: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split accounts into valid rows, deduplicated by login, and rejected (uid, login, reason) rows."""
    checked = accounts.withColumn("reason", login_rejection_reason(checks))
    valid = deduplicate_by_login(checked.filter("reason IS NULL").drop("reason"))
    rejected = checked.select("uid", "login", "reason").join(
        valid.select("uid"), "uid", "left_anti"
    )
    return valid, rejected.fillna({"reason": "superseded"})


def find_rejected_logins(accounts: DataFrame) -> DataFrame:
    """Return (uid, login, reason, kept_uid) for each account that strict validation would reject.

    For a 'superseded' account, ``kept_uid`` is the account retained for that login.
    """
    checked = accounts.select(
        "uid",
        "login",
        login_rejection_reason(STRICT_LOGIN_CHECKS).alias("reason"),
        remove_whitespace("login").alias("cleaned"),
    )
    retained_uids = (
        checked.filter("reason IS NULL")
        .groupBy("cleaned")
        .agg(F.max("uid").alias("kept_uid"))
    )
    return (
        salted_join(checked, retained_uids, "cleaned", spread_by="uid")
        .filter("uid IS DISTINCT FROM kept_uid")
        .fillna({"reason": "superseded"})
        .select("uid", "login", "reason", "kept_uid")
    )


def colliding_logins(df: DataFrame) -> DataFrame:
    """Return (login, records) for each duplicate login."""
    return df.groupBy("login").agg(F.count("*").alias("records")).filter("records > 1")
