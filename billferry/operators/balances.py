"""Match balance file lines to accounts by login."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billferry.operators.skew import salted_join


def join_deposits_to_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each line with a parsed deposit to every ``uid`` with its login. These lines must be unique by login."""
    parsed_lines = lines.filter("deposit IS NOT NULL")
    return salted_join(
        accounts.select("uid", "login"),
        parsed_lines,
        "login",
        spread_by="uid",
        how="inner",
    )


def find_rejected_balance_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the lines that cannot be applied, with a ``reason`` of 'unreadable_sum' or 'unknown_login'."""
    parsed_lines = lines.filter("deposit IS NOT NULL")
    unmatched = salted_join(
        parsed_lines,
        accounts.select("login").distinct(),
        "login",
        spread_by="line_no",
        how="left_anti",
    )
    rejected = unmatched.unionByName(lines.filter("deposit IS NULL"))
    return rejected.selectExpr(
        "file_name",
        "line_no",
        "login",
        "sum_text",
        "IF(deposit IS NULL, 'unreadable_sum', 'unknown_login') AS reason",
    )
