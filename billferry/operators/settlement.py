"""Allocate each account's payments to its charges in FIFO order.

Running totals turn an account's payments, oldest first, into consecutive intervals starting at 0, and likewise its
charges. The overlap of a payment interval and a charge interval is the amount settled. A single sweep-line pass
finds all overlaps, which avoids joining payments to charges and scales to accounts of any size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.numbers import MONEY_TYPE
from billferry.operators.joins import union_by_name
from billferry.operators.ordered import Max, Sum, with_running_aggregate
from billferry.operators.skew import heavy_keys, flag_heavy_keys
from billferry.workspace import materialize


def _match_cumulative_intervals(entries: DataFrame, *, is_heavy: bool) -> DataFrame:
    """Build cumulative payment and charge intervals, and match each to the opposite one covering its start."""
    fifo_order = ["is_beyond", "paid_at", "pay_id"]
    cumulative = with_running_aggregate(
        entries,
        ["uid", "is_payment"],
        fifo_order,
        "start",
        Sum("size"),
        is_heavy=is_heavy,
        drop_copies=True,
    )
    interval_sql = "struct(is_beyond, start + size AS stop, pay_id, paid_at) AS own"
    intervals = cumulative.selectExpr("uid", "is_payment", "start", interval_sql)
    # Intervals on the same side never overlap, so an earlier one that extends past this start is the counterpart.
    return with_running_aggregate(
        intervals,
        ["uid"],
        ["start", "is_payment"],
        "other",
        Max("own"),
        is_heavy=is_heavy,
    )


def _build_settlement_intervals(ledger: DataFrame) -> DataFrame:
    """Return (uid, is_payment, start, own, other) per entry; an interval is (is_beyond, stop, pay_id, paid_at).

    Each side ends with an unbounded sentinel interval (``is_beyond``). Any amount that overlaps it is unsettled.
    """
    valid_ledger = ledger.filter("uid IS NOT NULL AND amount != 0")
    entries = valid_ledger.selectExpr(
        "uid", "amount > 0 AS is_payment", "paid_at", "pay_id", "abs(amount) AS size"
    )
    # A single ledger scan provides both the account list and the row counts for skew detection.
    account_counts = materialize(valid_ledger.groupBy("uid").count())
    sentinels = account_counts.selectExpr(
        "uid", "explode(array(true, false)) AS is_payment"
    )
    all_entries = union_by_name([entries, sentinels]).withColumn(
        "is_beyond", F.isnull("size")
    )
    heavy_hashes = heavy_keys(account_counts, ["uid"], counted=True)
    if heavy_hashes is None:
        return _match_cumulative_intervals(all_entries, is_heavy=False)
    flagged = flag_heavy_keys(all_entries, ["uid"], heavy_hashes)
    regular_result = _match_cumulative_intervals(
        flagged.filter("NOT _is_heavy").drop("_is_heavy"), is_heavy=False
    )
    return regular_result.unionByName(
        _match_cumulative_intervals(
            flagged.filter("_is_heavy").drop("_is_heavy"), is_heavy=True
        )
    )


def settle_fifo(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return allocations and unsettled balances as (uid, state, payment_id, charge_id, amount, age_days).

    Positive entries are payments and negative ones are charges. Entries are deduplicated, and those without an
    account or an amount are ignored. FIFO order is ``paid_at`` (nulls first), then id. A matched pair is 'settled'.
    A charge's remainder is 'open' and a payment's is 'prepaid', with 0 as the counterpart id and, if the entry is
    dated, its age in days at ``as_of``. The output rows for an entry sum to its absolute amount.
    """
    intervals = _build_settlement_intervals(ledger)
    overlaps = intervals.filter("other IS NOT NULL").selectExpr(
        "uid",
        "IF(is_payment, own, other) AS payment",
        "IF(is_payment, other, own) AS charge",
        f"CAST(least(own.stop, other.stop) - start AS {MONEY_TYPE}) AS amount",
    )
    unsettled_since = "CASE WHEN payment.is_beyond THEN charge.paid_at WHEN charge.is_beyond THEN payment.paid_at END"
    state = (
        F.when(F.col("payment.is_beyond"), "open")
        .when(F.col("charge.is_beyond"), "prepaid")
        .otherwise("settled")
    )
    return overlaps.filter("amount > 0").select(
        "uid",
        state.alias("state"),
        F.expr("nvl(payment.pay_id, 0) AS payment_id"),
        F.expr("nvl(charge.pay_id, 0) AS charge_id"),
        "amount",
        F.datediff(F.lit(as_of.date()), F.to_date(F.expr(unsettled_since))).alias(
            "age_days"
        ),
    )
