"""Write each source payment to the target payments table exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.operators.id_ranges import in_ranges
from billferry.operators.joins import filter_new_rows
from billferry.sinks.output import AppendOnlyTable, Output, StoredTable, WriteResult

# Prepended to the source id to mark a target payment as migrated.
EXT_ID_PREFIX = "migrate: "


def payments_table(output: Output) -> AppendOnlyTable:
    """Return the payments table shared by the batch and streaming jobs."""
    return output.growing_table("payments", keys=["ext_id"])


def unmatched_count() -> Column:
    """Return an aggregate that counts payments with no matching target user."""
    return F.count_if(~F.col("matched"))


def append_payments(
    table: StoredTable,
    payments: DataFrame,
    pay_id_ranges: list[tuple[int, int]] | None = None,
    **metrics: Column,
) -> WriteResult:
    """Deduplicate payments and append those whose ``ext_id``, derived from ``pay_id``, isn't in the table yet.

    If given, ``pay_id_ranges`` must cover every incoming ``pay_id``; the table scan is pruned to those ranges.
    """
    ext_id = F.concat(F.lit(EXT_ID_PREFIX), "pay_id")
    new_payments = payments.dropDuplicates(["pay_id"])
    if (existing := table.read_if_exists()) is not None:
        if pay_id_ranges is not None:
            ext_id_ranges = [
                (f"{EXT_ID_PREFIX}{min_id}", f"{EXT_ID_PREFIX}{max_id}")
                for min_id, max_id in pay_id_ranges
            ]
            existing = existing.filter(in_ranges("ext_id", ext_id_ranges))
        # Use the unprefixed id as the join key so the anti-join reuses the deduplication shuffle.
        pay_id = F.substr("ext_id", F.lit(len(EXT_ID_PREFIX) + 1)).try_cast(
            payments.schema["pay_id"].dataType
        )
        new_payments = filter_new_rows(
            new_payments,
            existing.withColumn("pay_id", pay_id).filter(F.col("ext_id") == ext_id),
            ["pay_id"],
        )
    return table.append(
        new_payments.select(ext_id.alias("ext_id"), *payments.drop("pay_id").columns),
        **metrics,
    )
