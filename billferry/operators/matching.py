"""Match source logins to target users, either exactly or within an edit distance of 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billferry.operators.joins import union_by_name
from billferry.operators.skew import shuffle_partitions

# Edit codes relating a target login to a source login. A code i >= 1 means a substitution at position i.
_EQUAL = 0
_TARGET_LONGER = -1
_TARGET_SHORTER = -2


def summarize_logins(accounts: DataFrame, target_users: DataFrame) -> DataFrame:
    """Return each source or target login with its ``source_count``, highest ``uid`` and lowest ``target_uid``."""
    all_logins = union_by_name(
        [accounts.select("login", "uid"), target_users.select("login", "target_uid")]
    )
    return all_logins.groupBy("login").agg(
        F.count("uid").alias("source_count"),
        F.max("uid").alias("uid"),
        F.min("target_uid").alias("target_uid"),
    )


def compare_logins(accounts: DataFrame, target_users: DataFrame) -> DataFrame:
    """Return the login summary with each login's match ``state``: both, case_only, source_only or target_only."""
    in_source = F.col("source_count") > 0
    in_target = F.isnotnull("target_uid")
    # Accounts are already aggregated, so each window partition holds only the case variants of one login.
    login_window = Window.partitionBy("folded")
    state = (
        F.when(in_source & in_target, "both")
        .when(
            F.max(in_source).over(login_window) & F.max(in_target).over(login_window),
            "case_only",
        )
        .when(in_source, "source_only")
        .otherwise("target_only")
    )
    summary = summarize_logins(accounts, target_users).withColumn(
        "folded", F.lower("login")
    )
    return summary.select(
        "login", state.alias("state"), "source_count", "uid", "target_uid"
    )


def _with_blocking_keys(
    df: DataFrame, *, whole_as: int, shortened_as: int
) -> DataFrame:
    """Explode each login into (edit, text) blocking keys. Two logins one edit apart share exactly one key.

    ``text`` is the lowercased login with at most one character deleted. It is keyed by the deleted
    position (0 if none), and again as one side of an insertion.
    """
    # Spark's size estimates don't account for dozens of keys per row, so repartition before exploding.
    normalized = df.withColumn("folded", F.lower("login")).repartition(
        shuffle_partitions(df), "folded"
    )
    positions = normalized.selectExpr(
        "*", "explode_outer(sequence(0, length(folded))) AS cut"
    )
    # Deleting any character in a repeated run gives the same string, so only the last one gets an insertion key.
    is_run_end = "substr(folded, cut, 1) != substr(folded, cut + 1, 1)"
    keyed = positions.withColumn(
        "text", F.expr("IF(cut = 0, folded, overlay(folded, '', cut, 1))")
    ).selectExpr(
        "*",
        f"explode(array(cut, CASE WHEN cut = 0 THEN {whole_as} WHEN {is_run_end} THEN {shortened_as} END)) AS edit",
    )
    return keyed.filter("edit IS NOT NULL")


def fuzzy_match_logins(logins: DataFrame, target_users: DataFrame) -> DataFrame:
    """Match each distinct ``login`` to the closest target user within one edit, ignoring case.

    Returns (login, target_uid, target_login, distance, candidates), omitting logins with no candidate.
    Targets are aggregated by blocking key before the join, which covers every candidate without
    generating all pairs, regardless of how many logins are similar.
    """
    targets = (
        _with_blocking_keys(
            target_users, whole_as=_TARGET_SHORTER, shortened_as=_TARGET_LONGER
        )
        .groupBy("edit", "text")
        .agg(F.min("target_uid").alias("lowest"), F.count("*").alias("users"))
    )
    sources = _with_blocking_keys(
        logins, whole_as=_TARGET_LONGER, shortened_as=_TARGET_SHORTER
    )
    is_equal = F.col("edit") == _EQUAL
    # An equal login also matches on every substitution key, so subtract those duplicate matches.
    overcount = F.when(is_equal, F.col("users") * F.length("folded")).otherwise(0)
    best_matches = (
        sources.join(targets.hint("merge"), ["edit", "text"])
        .groupBy("login")
        .agg(
            F.coalesce(F.min(F.when(is_equal, F.col("lowest"))), F.min("lowest")).alias(
                "target_uid"
            ),
            F.min((~is_equal).cast("int")).alias("distance"),
            F.sum(F.col("users") - overcount).alias("candidates"),
        )
    )
    joined = best_matches.join(
        target_users.selectExpr("target_uid", "login AS target_login"), "target_uid"
    )
    return joined.select(
        "login", "target_uid", "target_login", "distance", "candidates"
    )
