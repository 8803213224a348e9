"""Streaming ingestion of ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billferry.functions.dates import format_day
from billferry.functions.numbers import MONEY_TOTAL_TYPE, total
from billferry.operators.id_ranges import compute_id_ranges, filter_by_id_ranges
from billferry.operators.joins import filter_new_rows
from billferry.operators.ledger import (
    account_totals,
    is_payment,
    select_payments,
    resolve_target_keys,
)
from billferry.sinks import Output
from billferry.sinks.output import AppendOnlyTable
from billferry.sinks.payments import append_payments, payments_table, unmatched_count
from billferry.sources import Source
from billferry.streaming.inbox import start
from billferry.streaming.lookup import KeyedLookup
from billferry.workspace import materialized


def follow_payments(
    ledger: DataFrame, source: Source, output: Output, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each incoming payment to the output's payments table exactly once.

    Payments are deduplicated against the table itself, so the stream can take over from the bulk load and
    replaying a micro-batch is idempotent. Each micro-batch reads only the stored payments in its id ranges
    (see :func:`compute_id_ranges`), and fetches its payers from a :class:`KeyedLookup` of the accounts in
    ``source`` as of query start.
    """
    payer_lookup = KeyedLookup(
        output,
        "payments",
        resolve_target_keys(source["subscribers"], source["target_users"]),
        "uid",
    )
    pay_types = source.codes("pay_type")
    table = payments_table(output)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with payer_lookup.opened(batch_df) as (entries, matched_payers):
            payments = select_payments(entries, matched_payers, pay_types)
            result = append_payments(
                table,
                payments,
                compute_id_ranges(entries, "pay_id"),
                unmatched=unmatched_count(),
            )
        output.report(added=result.rows, unmatched=result.figures["unmatched"])

    return start(
        payer_lookup.attach(ledger.filter(is_payment()).drop("category", "reason")),
        process_batch,
        output,
        "payments",
        every,
    )


def payments_by_day(output: Output) -> DataFrame:
    """Aggregate stored payments into (pay_day, payments, unmatched, total) to reconcile with the legacy system."""
    by_day = (
        payments_table(output).read().groupBy(F.to_date("paid_at").alias("pay_day"))
    )
    totals = by_day.agg(
        F.count("*").alias("payments"),
        unmatched_count().alias("unmatched"),
        total("amount").alias("total"),
    )
    return totals.withColumn("pay_day", format_day("pay_day"))


class _BalanceStore(AppendOnlyTable):
    """Per-account totals. Each micro-batch appends deltas, which are aggregated on read or during compaction."""

    def __init__(self, output: Output) -> None:
        super().__init__(output, "balance_parts", keys=["uid"])

    def _in_force(self, deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("uid").agg(
            F.sum("entries").alias("entries"),
            total("balance").alias("balance"),
            total("credit").alias("credit"),
            F.max("credit_at").alias("credit_at"),
        )


def current_balances(output: Output) -> DataFrame:
    """Return (uid, entries, balance, credit, credit_at, opening) as maintained by :func:`start_balances_stream`."""
    return (
        _BalanceStore(output)
        .read()
        .withColumn(
            "opening", (F.col("balance") - F.col("credit")).cast(MONEY_TOTAL_TYPE)
        )
    )


def start_balances_stream(
    ledger: DataFrame, output: Output, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each account's balance and credit, so the final export need not recompute them.

    Duplicates can arrive arbitrarily late, so every entry is retained, in the columnar table ``entries``
    rather than in the state store. Each micro-batch reads only the stored entries in its id ranges (see
    :func:`compute_id_ranges`) and never reads stored balances, regardless of how its accounts are distributed.
    Entries and totals are committed atomically, so replaying a micro-batch is idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with output.all_or_nothing() as transaction:
            entries_table, deduped_df = transaction.growing_table(
                "entries", keys=["pay_id"]
            ), batch_df.dropDuplicates(["pay_id"])
            if entries_table.exists():
                deduped_df = filter_new_rows(
                    deduped_df,
                    filter_by_id_ranges(entries_table.read(), batch_df, "pay_id"),
                    ["pay_id"],
                )
            with materialized(deduped_df, output.spark) as new_entries:
                balances_result = _BalanceStore(transaction).append(
                    account_totals(new_entries)
                )
                entries_result = entries_table.append(new_entries)
        output.report(added=entries_result.rows, accounts=balances_result.rows)

    return start(
        ledger.filter("uid IS NOT NULL").drop("reason"),
        process_batch,
        output,
        "balances",
        every,
    )
