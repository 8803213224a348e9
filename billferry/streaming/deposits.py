"""Streaming ingestion of balance files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billferry.operators.balances import find_rejected_balance_lines
from billferry.operators.picking import last_per_key
from billferry.operators.skew import salted_join
from billferry.sinks import Output
from billferry.sinks.output import KeyedTable, WriteResult
from billferry.sources import Source
from billferry.sources.delimited import parse_balance_lines
from billferry.sources.text import (
    FILE_ORDER,
    assign_line_numbers,
    check_no_hidden_inputs,
    with_row_order,
    strip_carriage_return,
)
from billferry.streaming.inbox import read_text_stream, start
from billferry.streaming.lookup import KeyedLookup
from billferry.workspace import run_concurrently


def deposits_table(output: Output) -> KeyedTable:
    """Return the (bill_id, uid, deposit) table, which also records each deposit's source file and line."""
    return output.keyed_table("deposits", keys=["bill_id"], newest=FILE_ORDER)


def quarantine_table(output: Output) -> KeyedTable:
    """Return the table of lines rejected for an unparseable amount or an unknown login."""
    return output.keyed_table("quarantine", keys=FILE_ORDER, newest=["reason"])


def _build_bill_lookup(source: Source, output: Output) -> KeyedLookup:
    """Build a lookup from login to (uid, bill_id).

    Accounts without a bill get a null bill_id, so their logins still count as known.
    """
    bills = (
        source["subscribers"]
        .select("uid", "login")
        .join(source["bills"].select("uid", "bill_id"), "uid", "left")
    )
    return KeyedLookup(output, "deposits", bills, "login")


def _parse_raw_lines(raw_lines: DataFrame) -> DataFrame:
    return parse_balance_lines(strip_carriage_return(raw_lines))


def _upsert_balance_lines(lines: DataFrame, bills: DataFrame, output: Output) -> None:
    def upsert_deposits() -> WriteResult:
        latest_lines = last_per_key(
            lines.filter("deposit IS NOT NULL"), "login", *FILE_ORDER
        )
        deposits = salted_join(
            bills.dropna(), latest_lines, "login", spread_by="bill_id", how="inner"
        )
        return deposits_table(output).upsert(
            deposits.select("bill_id", "uid", "deposit", *FILE_ORDER)
        )

    def quarantine_rejected_lines() -> WriteResult:
        return quarantine_table(output).upsert(
            find_rejected_balance_lines(lines, bills)
        )

    results = run_concurrently(
        output.spark,
        {"deposits": upsert_deposits, "quarantined": quarantine_rejected_lines},
    )
    output.report(**{name: result.rows for name, result in results.items()})


def follow_balance_lines(
    lines: DataFrame, source: Source, output: Output, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts deposits from a stream of (file_name, line_no, raw_line).

    Lines are matched against the bills in ``source`` as of query start. Each bill gets the amount from its
    last valid line in file order, not arrival order, so a late-arriving older file never overwrites a newer
    one. Each micro-batch fetches the bills for its logins from a :class:`KeyedLookup` and does not read the
    stored deposits.
    """
    bill_lookup = _build_bill_lookup(source, output)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with bill_lookup.opened(batch_df) as (raw_lines, matched_bills):
            _upsert_balance_lines(_parse_raw_lines(raw_lines), matched_bills, output)

    return start(
        bill_lookup.attach(lines, _parse_raw_lines(lines)),
        process_batch,
        output,
        "deposits",
        every,
    )


def start_balance_files_stream(
    folder: str, source: Source, output: Output, every: str | None = None
) -> StreamingQuery:
    """Like :func:`follow_balance_lines`, but read text files as they arrive under a folder.

    The query fails at startup, or before its next micro-batch, if the folder contains a file that Spark would skip.
    """
    check_no_hidden_inputs(source.spark, folder)
    bill_lookup = _build_bill_lookup(source, output)
    text_stream = read_text_stream(source.spark, folder)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        check_no_hidden_inputs(source.spark, folder)
        with bill_lookup.opened(with_row_order(batch_df)) as (raw_lines, matched_bills):
            _upsert_balance_lines(
                _parse_raw_lines(assign_line_numbers(raw_lines, folder)),
                matched_bills,
                output,
            )

    # Line numbers can only be assigned within a micro-batch, but parsing the logins doesn't require them.
    unnumbered_lines = text_stream.withColumns(dict.fromkeys(FILE_ORDER, F.lit(None)))
    return start(
        bill_lookup.attach(text_stream, _parse_raw_lines(unnumbered_lines)),
        process_batch,
        output,
        "deposits",
        every,
    )
