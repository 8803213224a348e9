"""Operators on the ledger table (pay_id, uid, type_code, category, amount, paid_at, reason)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.functions.numbers import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    total,
    zero_if_null,
)
from billferry.operators.joins import lookup, filter_known_codes
from billferry.operators.ordered import Latest, Sum, with_running_aggregate
from billferry.operators.skew import salted_join

# Ledger type codes and categories.
SUBSCRIPTION_FEE_TYPES = (1, 2)
FEE_TYPES = (1, 2, 9)
NON_PAYMENT_TYPES = (1, 2, 9, 20, 21, 22)
CREDIT_GIVEN_TYPE = 20
CREDIT_CATEGORY = 1000
TARIFF_CHANGE_CATEGORY = 431

# Target field mappings for the columns added by split_credit.
CREDIT_FIELDS = {"1.CREDIT": "credit", "1.CREDIT_DATE": "credit_at", "5.SUM": "opening"}

_ENTRY_ORDER = ("paid_at", "pay_id")


def deduplicate_entries(
    ledger: DataFrame, *columns: str | Column, filtered_later: bool = False
) -> DataFrame:
    """Select ``pay_id`` and the given columns, dropping the exact duplicates caused by overlapping extracts.

    Deduplicating by id is cheaper. With ``filtered_later``, full rows are compared instead, which lets Spark
    push downstream filters below the shuffle.
    """
    entries = ledger.select("pay_id", *columns)
    return entries.distinct() if filtered_later else entries.dropDuplicates(["pay_id"])


def is_credit(*, any_type: bool = False) -> Column:
    """Return true for entries that grant credit. Some layouts identify them by category alone."""
    is_credit_category = F.col("category") == CREDIT_CATEGORY
    return (
        is_credit_category
        if any_type
        else is_credit_category & (F.col("type_code") == CREDIT_GIVEN_TYPE)
    )


def is_payment_type() -> Column:
    """Return true for types that the target stores as payments, or null if ``type_code`` is null."""
    return ~F.col("type_code").isin(*NON_PAYMENT_TYPES)


def is_payment() -> Column:
    """Return true for entries with a payment type and a non-zero amount."""
    return is_payment_type() & (F.col("amount") != 0)


def with_ledger_balance(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Set ``balance`` to the sum of each account's entries, or 0 if it has none."""
    balances = entries.groupBy("uid").agg(F.sum("amount").alias("amount"))
    return lookup(accounts, balances, "uid", balance="amount").withColumn(
        "balance", zero_if_null("balance")
    )


def split_credit(accounts: DataFrame, credit_entries: DataFrame) -> DataFrame:
    """Split the stored ``balance`` into credit and the account's own funds.

    Adds ``credit``, the latest credit timestamp as ``credit_at``, and the remaining balance as ``opening``.
    """
    credits = credit_entries.groupBy("uid").agg(
        F.sum("amount").alias("amount"), F.max("paid_at").alias("latest")
    )
    credit = zero_if_null("credit")
    return lookup(
        accounts, credits, "uid", credit="amount", credit_at="latest"
    ).withColumns(
        {
            "credit": credit,
            "opening": (F.col("balance") - credit).cast(MONEY_TOTAL_TYPE),
        }
    )


def account_totals(entries: DataFrame) -> DataFrame:
    """Aggregate by ``uid``: the ``entries`` count, ``balance``, its ``credit`` portion and the latest ``credit_at``."""
    is_credit_entry = is_credit()
    return entries.groupBy("uid").agg(
        F.count("*").alias("entries"),
        total("amount").alias("balance"),
        total(F.when(is_credit_entry, F.col("amount"))).alias("credit"),
        F.max(F.when(is_credit_entry, F.col("paid_at"))).alias("credit_at"),
    )


def resolve_target_keys(accounts: DataFrame, target_users: DataFrame) -> DataFrame:
    """Return (uid, target_uid, target_bill_id, matched) by exact login match. Both target ids are 0 if unmatched."""
    target_keys = target_users.groupBy("login").agg(
        F.min("target_uid").alias("target_uid"),
        F.min_by("target_bill_id", "target_uid").alias("target_bill_id"),
    )
    return salted_join(
        accounts.select("uid", "login"), target_keys, "login", spread_by="uid"
    ).selectExpr(
        "uid",
        "nvl(target_uid, 0) AS target_uid",
        "nvl(target_bill_id, 0) AS target_bill_id",
        "target_uid IS NOT NULL AS matched",
    )


def select_payments(
    ledger: DataFrame, payers: DataFrame, pay_types: DataFrame
) -> DataFrame:
    """Select the ledger entries that the target stores as payments, without deduplicating.

    These have a non-zero amount, a known payment type and a ``uid`` in ``payers``. Returns
    ``pay_id``, the other columns of ``payers``, ``amount`` and ``paid_at``.
    """
    payments = filter_known_codes(ledger.filter(is_payment()), pay_types, "type_code")
    return payments.join(payers, "uid").select(
        "pay_id", *payers.drop("uid").columns, "amount", "paid_at"
    )


def fee_history(ledger: DataFrame) -> DataFrame:
    """Return each fee with the running balance before it (``last_deposit``) and an overdraft flag (``overdrew``)."""
    valid_entries = ledger.dropna(subset=["uid", "amount", "paid_at"])
    is_fee = F.col("type_code").isin(*FEE_TYPES).alias("is_fee")
    entries = valid_entries.select("pay_id", "uid", "paid_at", "amount", is_fee)
    balances = with_running_aggregate(
        entries,
        ["uid"],
        _ENTRY_ORDER,
        "before",
        Sum("amount"),
        sized_by=ledger,
        drop_copies=True,
    )
    return balances.filter("is_fee").selectExpr(
        "pay_id",
        "uid",
        "paid_at",
        f"CAST(-amount AS {MONEY_TYPE}) AS fee",
        f"CAST(before AS {MONEY_TOTAL_TYPE}) AS last_deposit",
        "before >= 0 AND before + amount < 0 AS overdrew",
    )


def find_duplicate_payments(ledger: DataFrame, within_seconds: int) -> DataFrame:
    """Return payments made at most ``within_seconds`` after another with the same account, type and amount."""
    match_keys = ["uid", "type_code", "amount"]
    payments = (
        ledger.dropna(subset=["uid", "paid_at"])
        .filter(is_payment_type())
        .filter("amount > 0")
    )
    entries = payments.select(
        "pay_id", *match_keys, "paid_at", F.struct("pay_id", "paid_at").alias("entry")
    )
    paired = with_running_aggregate(
        entries, match_keys, _ENTRY_ORDER, "previous", Latest("entry"), drop_copies=True
    )
    gap = F.col("paid_at") - F.col("previous.paid_at")
    return paired.filter(gap <= F.make_dt_interval(secs=F.lit(within_seconds))).select(
        "pay_id",
        F.col("previous.pay_id").alias("previous_id"),
        "uid",
        "amount",
        "paid_at",
        gap.cast("int").alias("gap_seconds"),
    )
