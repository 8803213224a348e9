"""Rebuild the ledger history for the target system and run data quality checks on it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.functions.dates import format_month, truncate_to_month
from billferry.functions.numbers import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    total,
    zero_if_null,
)
from billferry.operators.joins import lookup, filter_known_codes, with_title
from billferry.operators.ledger import (
    SUBSCRIPTION_FEE_TYPES,
    deduplicate_entries,
    find_duplicate_payments,
    fee_history,
)
from billferry.operators.ordered import as_of_join
from billferry.operators.settlement import settle_fifo
from billferry.options import CUTOVER_TIME
from billferry.sinks import Output
from billferry.sources import Data, Source

NO_TARIFF = -1

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
_QUANTILE_ACCURACY = 1_000

# Below this magnitude, an amount with six decimal places round-trips through a double without precision loss.
_EXACT_DOUBLE_LIMIT = 10**9


def opening_balance_adjustments(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the opening entry that reconciles each subscriber's migrated ledger with its bill deposits."""
    source = Source.of(spark, data)
    deposits = (
        source["bills"]
        .filter("is_deleted = 0")
        .groupBy("uid")
        .agg(F.sum("deposit").alias("deposit"))
    )
    ledger_totals = (
        deduplicate_entries(
            source["ledger"].filter("amount != 0"), "uid", "amount", "paid_at"
        )
        .groupBy("uid")
        .agg(
            F.expr("sum(amount) FILTER (WHERE amount > 0) AS money_in"),
            F.expr("sum(amount) FILTER (WHERE amount < 0) AS money_out"),
            F.min("paid_at").alias("first_at"),
        )
    )
    amount_columns = ("deposit", "money_in", "money_out")
    return (
        source["subscribers"]
        .select("uid")
        .join(deposits, "uid", "left")
        .join(ledger_totals, "uid", "left")
        .withColumns({name: zero_if_null(name) for name in amount_columns})
        .selectExpr(
            "uid",
            *amount_columns,
            f"CAST(deposit - money_in - money_out AS {MONEY_TOTAL_TYPE}) AS adjustment",
            "first_at",
        )
    )


def allocate_payments_to_charges(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    as_of: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Allocate each account's payments to its charges in FIFO order to find debts and prepayments by date.

    Returns the output of :func:`settle_fifo`, which is stored as ``allocations``. Items still open or prepaid
    at cutover are also written to ``open_items``, so the target can import them instead of a single balance.
    """
    output = Output(spark, out_dir)
    with output.all_or_nothing() as transaction:
        allocations = transaction.store(
            "allocations", settle_fifo(Source.of(spark, data)["ledger"], as_of)
        )
        totals_by_state = {
            state: total(F.when(F.col("state") == state, F.col("amount")))
            for state in ("open", "prepaid")
        }
        write_result = transaction.table("open_items").replace(
            allocations.filter("state != 'settled'"), **totals_by_state
        )
    output.report(**write_result.figures)
    return allocations


def fees_with_prior_balance(spark: SparkSession, data: Data) -> DataFrame:
    """Return the fee history for the target, with the account balance immediately before each fee."""
    return fee_history(Source.of(spark, data)["ledger"])


def fees_by_tariff_in_force(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate subscription fees by month and by the tariff in effect at charge time (-1 if none)."""
    source = Source.of(spark, data)
    tariffs = source.codes("tariff")
    fee_entries = source["ledger"].filter(
        F.col("type_code").isin(*SUBSCRIPTION_FEE_TYPES)
    )
    deduplicated = deduplicate_entries(
        fee_entries, "uid", "amount", "paid_at", filtered_later=True
    )
    fees = deduplicated.dropna().withColumnsRenamed({"pay_id": "id", "paid_at": "at"})
    links = (
        source["tariff_links"]
        .selectExpr("link_id AS id", "uid", "tariff_code", "assigned_at AS at")
        .dropna()
    )
    uids = fee_entries.select("uid").union(links.select("uid"))
    tariff_history = filter_known_codes(links, tariffs, "tariff_code")
    fees_with_tariff = as_of_join(
        fees,
        tariff_history,
        key="uid",
        time="at",
        tie_break="id",
        value="tariff_code",
        sized_by=uids,
    )
    totals = fees_with_tariff.groupBy(
        truncate_to_month("at").alias("month"), "tariff_code"
    ).agg(
        F.count("*").alias("fees"),
        F.count_distinct("uid").alias("accounts"),
        total(-F.col("amount")).alias("total"),
    )
    return (
        with_title(totals, tariffs, "tariff_code", "tariff_name")
        .fillna({"tariff_code": NO_TARIFF})
        .select(
            format_month("month").alias("fee_month"),
            "tariff_code",
            "tariff_name",
            "fees",
            "accounts",
            "total",
        )
    )


def find_double_payments(
    spark: SparkSession, data: Data, within_seconds: int = 60
) -> DataFrame:
    """Find likely duplicate payments with different ids, each paired with the payment it duplicates."""
    return find_duplicate_payments(Source.of(spark, data)["ledger"], within_seconds)


def approx_payment_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Profile amounts by type and year to detect unit or currency errors before loading.

    Count, min and max are exact. Each quantile is an actual amount from its group, within 0.1% of the true rank.
    """
    group_keys = ["type_code", "pay_year"]
    entries = (
        Source.of(spark, data)["ledger"]
        .withColumn("pay_year", F.year("paid_at"))
        .dropna(subset=group_keys)
    )
    summary = (
        deduplicate_entries(entries.filter("amount != 0"), *group_keys, "amount")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("payments"),
            F.min("amount").alias("smallest"),
            F.max("amount").alias("largest"),
            F.percentile_approx(
                F.expr("double(amount)"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("at"),
        )
    )
    # The quantile sketch stores doubles, so large estimates lose precision. Look up the exact amounts in the ledger.
    large_amounts = (
        entries.filter(
            ~F.col("amount").between(-_EXACT_DOUBLE_LIMIT, _EXACT_DOUBLE_LIMIT)
        )
        .groupBy(
            F.struct(*group_keys, F.expr("double(amount) AS estimate")).alias("key")
        )
        .agg(F.min("amount").alias("amount"))
    )
    for index, name in enumerate(_QUANTILES):
        estimate = F.col("at")[index]
        summary = lookup(
            summary,
            large_amounts,
            F.struct(*group_keys, estimate.alias("estimate")),
            "key",
            **{name: "amount"},
        )
        summary = summary.withColumn(
            name, F.coalesce(name, estimate.try_cast(MONEY_TYPE))
        )
    return summary.select(*group_keys, "payments", "smallest", *_QUANTILES, "largest")
