"""Streams reach the same final state regardless of arrival order, restarts and replays.

All logins and amounts are synthetic.
"""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from random import Random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from billferry import Output, Source
from billferry.plans.payments import load_payments
from billferry.sinks import StoredTable
from billferry.sinks import output as output_module
from billferry.sources.schema import SNAPSHOT_TABLES
from billferry.streaming import attributes, deposits, ledger, lookup
from billferry.streaming.inbox import read_parquet_stream
from billferry.workspace import materialize
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    read_latest_report,
    rows_of,
    write_files,
)

# Stream name -> (input table, function that starts the query, function that reads the result).
STREAMS = {
    "stream_payment_load": ("ledger", ledger.follow_payments, ledger.payments_by_day),
    "stream_ledger_balances": (
        "ledger",
        lambda stream_df, _, *args: ledger.start_balances_stream(stream_df, *args),
        ledger.current_balances,
    ),
    "stream_latest_attributes": (
        "attribute_values",
        lambda stream_df, _, output: attributes.start_attributes_stream(
            stream_df, output
        ),
        lambda output: attributes.attributes_table(output).read(),
    ),
    "stream_balance_sync": (
        "file_lines",
        deposits.follow_balance_lines,
        lambda output: deposits.deposits_table(output).read(),
    ),
}


def shuffle_into_thirds(data_dir, name):
    table = pq.read_table(
        f"{data_dir}/{name}.parquet",
        filters=pc.field("feed") == "balances" if name == "file_lines" else None,
    )
    shuffled_indices = Random(0).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[start::3]) for start in range(3)]


@pytest.mark.parametrize(
    ("name", "writes"),
    [*((name, 1) for name in STREAMS), ("stream_ledger_balances", 2)],
)
def test_final_state_matches_sql_after_crash_and_restart(
    spark, odd_data, tmp_path, monkeypatch, name, writes
):
    table_name, start_query, read_result = STREAMS[name]
    inbox = tmp_path / "inbox"
    original_append = StoredTable.append
    append_results = []
    inbox.mkdir()

    def run_batch(batch_number, rows):
        pq.write_table(rows, inbox / f"{batch_number}.parquet")
        stream_df = read_parquet_stream(spark, inbox, table_name, files_per_batch=1)
        start_query(
            stream_df, Source.of(spark, odd_data), Output(spark, tmp_path)
        ).awaitTermination()

    def crash_after_writing(self, *args, **kwargs):
        append_results.append(original_append(self, *args, **kwargs))
        if len(append_results) >= writes:
            raise ConnectionError(
                "made-up failure between a write and the saving of progress"
            )
        return append_results[-1]

    first_batch, second_batch, third_batch = shuffle_into_thirds(odd_data, table_name)
    run_batch(1, first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(StoredTable, "append", crash_after_writing)
        run_batch(2, second_batch)
    run_batch(3, third_batch)
    assert_matches_sql(
        read_result(Output(spark, tmp_path)), odd_data, "billferry.streaming", name
    )


def get_rows_read_by_stage(spark):
    """Return the number of input records read so far, keyed by stage ID."""
    spark_context = spark._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        spark_context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(200)
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


def measure_rows_read(spark, action):
    last_stage_id = max(get_rows_read_by_stage(spark))
    action()
    rows_by_stage = get_rows_read_by_stage(spark)
    assert min(rows_by_stage) <= last_stage_id
    return sum(
        row_count
        for stage_id, row_count in rows_by_stage.items()
        if stage_id > last_stage_id
    )


@pytest.mark.parametrize(
    ("name", "stored"),
    [("stream_payment_load", "payments"), ("stream_ledger_balances", "entries")],
)
def test_small_batch_avoids_full_history_scan(
    spark, snapshot, configure, tmp_path, monkeypatch, name, stored
):
    monkeypatch.setattr(output_module, "_MOST_VERSIONS_TO_MERGE", 3)
    configure({"spark.sql.files.maxRecordsPerFile": "1000"})
    source = snapshot(
        subscribers=[{"uid": 1}], dictionaries=[{"kind": "pay_type", "code": 3}]
    )
    inbox = tmp_path / "inbox"
    output = Output(spark, tmp_path)
    inbox.mkdir()

    def ingest(*batches):
        for ids in batches:
            entries = [
                {
                    "pay_id": n,
                    "uid": 1 if stored == "payments" else n,
                    "type_code": 3,
                    "amount": 1,
                }
                for n in ids
            ]
            pq.write_table(
                make_arrow_table(SNAPSHOT_TABLES["ledger"], entries),
                inbox / f"{ids[0]}.parquet",
            )
        STREAMS[name][1](
            read_parquet_stream(spark, inbox, "ledger", files_per_batch=1),
            source,
            output,
        ).awaitTermination()

    ingest(*(range(start, start + 5_000) for start in range(10_000, 45_000, 5_000)))
    assert 0 < measure_rows_read(spark, lambda: ingest([12_345, 45_000])) < 3_000
    assert len(output.table(stored).current_paths()) <= 3
    assert output.table(stored).read().count() == 35_001


@contextmanager
def running(name, source, folder):
    """Run a streaming query and yield a function that writes input rows and blocks until they are processed."""
    (table_name, start_query, _), file_counter = STREAMS[name], count()
    (folder / "inbox").mkdir()
    stream_df = read_parquet_stream(source.spark, folder / "inbox", table_name)
    query = start_query(stream_df, source, Output(source.spark, folder), "0 seconds")

    def ingest(rows):
        pq.write_table(
            make_arrow_table(SNAPSHOT_TABLES[table_name], rows), folder / "incoming"
        )
        (folder / "incoming").rename(folder / "inbox" / f"{next(file_counter)}.parquet")
        # Wait twice, since the query may have listed the inbox just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        yield ingest
    finally:
        query.stop()


@pytest.fixture(scope="module")
def many_accounts(spark, frame):
    """Return a source of 200,000 materialized accounts with one bill each; 1% share the same login."""
    accounts_df = spark.range(200_000).selectExpr(
        "id AS uid", "IF(id % 100 = 0, 'test', concat('user', id)) AS login"
    )
    return Source.frames(
        spark,
        subscribers=materialize(accounts_df),
        bills=materialize(accounts_df.selectExpr("-uid AS bill_id", "uid")),
        target_users=materialize(
            accounts_df.selectExpr(
                "uid + 1 AS target_uid", "login", "uid AS target_bill_id"
            )
        ),
        dictionaries=frame(
            SNAPSHOT_TABLES["dictionaries"], {"kind": "pay_type", "code": 3}
        ),
    )


def test_random_login_lookup_avoids_full_scan(spark, many_accounts, tmp_path):
    uids = [uid for uid in Random(0).sample(range(200_000), 1_100) if uid % 100][:1_000]
    lines = [
        ("b.txt", line_no, "balances", f"user{uid}\t{uid}")
        for line_no, uid in enumerate(uids, 1)
    ]
    with running("stream_balance_sync", many_accounts, tmp_path) as ingest:
        ingest([("a.txt", 1, "balances", "test\t7")])
        assert 0 < measure_rows_read(spark, lambda: ingest(lines)) < 20_000
    expected = {
        **dict.fromkeys(range(0, 200_000, 100), 7),
        **dict(zip(uids, uids, strict=True)),
    }
    assert (
        dict(
            rows_of(
                deposits.deposits_table(Output(spark, tmp_path))
                .read()
                .select("uid", "deposit")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("name", "counted"),
    [("stream_payment_load", "payments"), ("stream_ledger_balances", "entries")],
)
def test_large_id_and_sparse_account_lookups_avoid_full_scan(
    spark, many_accounts, tmp_path, name, counted
):
    def make_entries(indices):
        payment = {"type_code": 3, "amount": 1}
        return [
            {"pay_id": 10**12 + 4_000 * n, "uid": n * 7_919 % 200_000, **payment}
            for n in indices
        ]

    with running(name, many_accounts, tmp_path) as ingest:
        ingest(make_entries(range(200_000)))
        assert (
            0
            < measure_rows_read(spark, lambda: ingest(make_entries([5, 200_000])))
            < 2_000
        )
        replayed_and_new = [*range(0, 200_000, 20_000), *range(200_001, 201_001)]
        assert (
            0
            < measure_rows_read(spark, lambda: ingest(make_entries(replayed_and_new)))
            < 20_000
        )
    assert rows_of(
        STREAMS[name][2](Output(spark, tmp_path)).groupBy().sum(counted)
    ) == [(201_001,)]


def test_restart_refreshes_account_lookup(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(lookup, "_ROWS_IN_STATE", 2)
    output = Output(spark, tmp_path)

    def apply(deposit, **bills):
        bill_rows = [
            (bill_id, uid)
            for uid, bill_ids in enumerate(bills.values())
            for bill_id in bill_ids
        ]
        source = Source.frames(
            spark,
            subscribers=frame(
                "uid bigint, login string", *enumerate(bills), (99, None)
            ),
            bills=frame("bill_id bigint, uid bigint", *bill_rows),
        )
        text = "".join(
            f"{login}\t{deposit}\n"
            for login in ("same", "gone", "grown", "shrunk", "new", "unbilled")
        )
        inbox = write_files(tmp_path / "inbox", {f"{deposit}.txt": text})
        deposits.start_balance_files_stream(inbox, source, output).awaitTermination()

    apply(1, same=[1], gone=[2], grown=[3], shrunk=[4, 5, 6], unbilled=[])
    apply(2, same=[1], new=[9], grown=[3, 7, 8], shrunk=[4], unbilled=[])
    deposits_by_bill = dict(
        rows_of(deposits.deposits_table(output).read().select("bill_id", "deposit"))
    )
    assert deposits_by_bill == {1: 2, 2: 1, 3: 2, 4: 2, 5: 1, 6: 1, 7: 2, 8: 2, 9: 2}
    quarantine_df = (
        deposits.quarantine_table(output).read().select("file_name", "login")
    )
    assert sorted(rows_of(quarantine_df)) == [("1.txt", "new"), ("2.txt", "gone")]
    refreshed_logins = pq.read_table(
        tmp_path / "progress" / "deposits-lookup" / "000002"
    )["login"].to_pylist()
    assert sorted(refreshed_logins) == ["gone", "grown", "new", "shrunk"]


@pytest.mark.parametrize(
    "name", ["stream_balance_sync", "stream_payment_load", "stream_ledger_balances"]
)
def test_empty_tables_and_empty_file_produce_empty_result(
    spark, snapshot, tmp_path, name
):
    with running(name, snapshot(), tmp_path) as ingest:
        ingest([])
    assert STREAMS[name][2](Output(spark, tmp_path)).isEmpty()


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, small_data, tmp_path
):
    original_conf = dict(spark.conf.getAll)
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        shuffle_into_thirds(small_data, "attribute_values")[0],
        tmp_path / "inbox" / "1.parquet",
    )
    stream_df = read_parquet_stream(spark, tmp_path / "inbox", "attribute_values")
    query = attributes.start_attributes_stream(stream_df, Output(spark, tmp_path))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert dict(spark.conf.getAll) == original_conf


def test_stream_does_not_duplicate_bulk_loaded_payments(spark, small_data, tmp_path):
    loaded_count = load_payments(spark, small_data, tmp_path).count()
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        shuffle_into_thirds(small_data, "ledger")[0],
        tmp_path / "inbox" / "overlap.parquet",
    )
    stream_df = read_parquet_stream(spark, tmp_path / "inbox", "ledger")
    ledger.follow_payments(
        stream_df, Source.of(spark, small_data), Output(spark, tmp_path)
    ).awaitTermination()
    assert read_latest_report(tmp_path)["added"] == 0
    assert Output(spark, tmp_path).table("payments").read().count() == loaded_count


def test_late_arriving_file_does_not_overwrite_newer_deposits(spark, frame, tmp_path):
    source = Source.frames(
        spark,
        subscribers=frame("uid bigint, login string", (1, "ann"), (2, "bob")),
        bills=frame("bill_id bigint, uid bigint", (10, 1), (20, 2), (30, 3)),
    )
    output = Output(spark, tmp_path)
    for files in (
        {"02.txt": "ann\t1\r\nann\t2\r\nann\tmuch\r\n"},
        {"01.txt": "cat\t3\nbob\t4\nann\t5\n"},
    ):
        deposits.start_balance_files_stream(
            write_files(tmp_path / "inbox", files), source, output
        ).awaitTermination()
    assert sorted(rows_of(deposits.deposits_table(output).read())) == [
        (10, 1, 2, "02.txt", 2),
        (20, 2, 4, "01.txt", 2),
    ]
    quarantine_df = (
        deposits.quarantine_table(output)
        .read()
        .select("file_name", "line_no", "reason")
    )
    assert sorted(rows_of(quarantine_df)) == [
        ("01.txt", 1, "unknown_login"),
        ("02.txt", 3, "unreadable_sum"),
    ]
