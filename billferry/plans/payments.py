"""Load each payment into the target exactly once and reconcile the load against the source ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billferry.functions.dates import (
    timestamp_ntz_literal,
    format_month,
    truncate_to_month,
)
from billferry.functions.numbers import total
from billferry.operators.joins import lookup
from billferry.operators.ledger import (
    is_payment_type,
    select_payments,
    resolve_target_keys,
)
from billferry.operators.skew import partition_with_salt
from billferry.sinks import Output, StoredTable
from billferry.sinks.output import WriteResult
from billferry.sinks.payments import append_payments, payments_table, unmatched_count
from billferry.sources import Data, Source
from billferry.workspace import materialize


def load_payments(
    spark: SparkSession, data: Data, out_dir: str | None = None, passes: int = 1
) -> DataFrame:
    """Append payments missing from the target, using its user and bill ids, and return the full table.

    Payments with no matching target user are loaded with ids of 0. A second pass picks up rows added
    to a live ledger during the first; on a snapshot it confirms that the load is complete.
    """
    source = Source.of(spark, data)
    output = Output(spark, out_dir)
    payers = resolve_target_keys(source["subscribers"], source["target_users"])
    payments = select_payments(
        source["ledger"], materialize(payers), source.codes("pay_type")
    )
    table = payments_table(output)
    results = [
        append_payments(table, payments, unmatched=unmatched_count())
        for _ in range(passes)
    ]
    output.report(
        added=[result.rows for result in results],
        unmatched=sum(result.figures["unmatched"] for result in results),
    )
    return table.read()


def _append_payments_with_run_number(
    table: StoredTable, payments: DataFrame, cutoff: datetime | None
) -> WriteResult:
    if cutoff is not None:
        payments = payments.filter(F.col("paid_at") < timestamp_ntz_literal(cutoff))
    run_no = len(table.current_paths()) + 1
    return append_payments(table, payments.withColumn("run_no", F.lit(run_no)))


def resume_payment_load(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    run_cutoffs: Sequence[datetime | None] = (None,),
) -> DataFrame:
    """Incrementally load payments into ``payment_runs`` and return its totals by run number and month.

    Each entry of ``run_cutoffs`` is one run's exclusive upper bound on ``paid_at``, or None for no bound.
    Each run determines the remaining payments from committed writes only, so after any failure the job
    can safely be rerun with the same ``out_dir``.
    """
    source = Source.of(spark, data)
    output = Output(spark, out_dir)
    payments = select_payments(
        source["ledger"], source["subscribers"].select("uid"), source.codes("pay_type")
    )
    table = output.table("payment_runs")
    output.report(
        added=[
            _append_payments_with_run_number(table, payments, cutoff).rows
            for cutoff in run_cutoffs
        ]
    )
    return (
        table.read()
        .groupBy("run_no", truncate_to_month("paid_at").alias("pay_month"))
        .agg(F.count("*").alias("payments"), total("amount").alias("total"))
        .withColumn("pay_month", format_month("pay_month"))
    )


def _with_outcomes(
    entries: DataFrame, payers: DataFrame, pay_types: DataFrame
) -> DataFrame:
    """Add each row's load ``outcome``, using a single shuffle and sort by account.

    ``is_first`` flags one row per account, month and outcome, provided those rows are contiguous after the sort.
    Non-contiguous rows are flagged ``is_scattered``: duplicates, and rows of a skewed or duplicated account.
    """
    entries, payers = partition_with_salt(entries, payers, "uid", spread_by="pay_id")
    # Broadcast the payment types: they are always small, and a shuffle by type would lose the account partitioning.
    entries = lookup(
        entries,
        F.broadcast(pay_types.groupBy("code").count()),
        "type_code",
        "code",
        listings="count",
    )
    rejection_reason = (
        F.when(F.isnull("listings"), "unknown_type")
        .when(~is_payment_type(), "excluded_type")
        .when(F.expr("nvl(amount, 0) = 0"), "no_amount")
    )
    sort_columns = ["fault", "pay_id", "type_code", "amount"]
    account_window = Window.partitionBy("_part")
    month_window = Window.partitionBy("_part", "month").orderBy(*sort_columns)
    # Lag each column separately: lagging a whole struct would add a second copy of each row to the sort.
    previous_row = F.when(
        F.row_number().over(month_window) > 1,
        F.struct(*(F.lag(c).over(month_window).alias(c) for c in sort_columns)),
    )
    entries = entries.withColumn("fault", rejection_reason).withColumn(
        "previous", previous_row
    )
    entries = lookup(
        entries,
        payers,
        "_part",
        matched="matched",
        payer_rows=F.count("*").over(account_window),
    )
    outcome = (
        F.when(F.col("previous").eqNullSafe(F.struct(*sort_columns)), "repeat")
        .when(F.isnull("matched"), "no_subscriber")
        .when(F.isnotnull("fault"), F.col("fault"))
        .when(F.col("matched"), "matched")
        .otherwise("no_target_user")
    )
    return entries.withColumn("outcome", outcome).selectExpr(
        "*",
        "previous IS NULL OR (matched IS NOT NULL AND previous.fault IS DISTINCT FROM fault) AS is_first",
        "outcome = 'repeat' OR _is_heavy OR nvl(payer_rows, 0) > 1 AS is_scattered",
    )


def reconcile_payment_load(spark: SparkSession, data: Data) -> DataFrame:
    """Count and sum all ledger rows by month and outcome (loaded into the target, or the rejection reason)."""
    source = Source.of(spark, data)
    payers = resolve_target_keys(source["subscribers"], source["target_users"])
    month = truncate_to_month("paid_at").alias("month")
    entries = source["ledger"].select("pay_id", "uid", "type_code", "amount", month)
    # Only rows flagged is_scattered need count(DISTINCT), so only their uids go through the extra shuffle.
    account_count_sql = "count(IF(is_first AND NOT is_scattered, uid, NULL)) + count(DISTINCT IF(is_scattered, uid, NULL))"
    # Reproduce join fan-out: a row counts once for each match in the payment type lookup table.
    weight = F.coalesce("listings", F.lit(1))
    return (
        _with_outcomes(entries, payers, source.codes("pay_type"))
        .groupBy("month", "outcome")
        .agg(
            F.sum(weight).alias("row_count"),
            F.expr(account_count_sql).alias("accounts"),
            total(F.col("amount") * weight).alias("total"),
        )
        .select(
            format_month("month").alias("pay_month"),
            "outcome",
            "row_count",
            "accounts",
            "total",
        )
    )
