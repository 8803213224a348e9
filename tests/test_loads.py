"""Tests for output tables and for load idempotency, failure recovery and dry runs. All logins are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import suppress
from datetime import datetime
from decimal import Decimal
from ipaddress import IPv4Address, IPv4Network

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from billferry import Output, Source
from billferry.operators.skew import SKEW_THRESHOLD_SETTING
from billferry.operators.tariffs import get_current_links
from billferry.options import CUTOVER_TIME, TRIAL_IMPORT_TIME
from billferry.plans import (
    audits,
    cleansing,
    loads,
    lookups,
    payments,
    remodel,
    staging,
)
from billferry.sinks import output as output_module
from billferry.sources.schema import SNAPSHOT_TABLES, SchemaMismatchError
from tests.support import assert_matches_sql, read_latest_report, rows_of, write_files


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Output(spark, tmp_path).table("numbers")
    table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    table.append(spark.range(5, 6))
    assert sorted(rows_of(Output(spark, tmp_path).table("numbers").read())) == [
        (0,),
        (1,),
        (5,),
    ]


def test_version_numbers_can_exceed_six_digits(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "numbers" / "999999-full"))
    table = Output(spark, tmp_path).table("numbers")
    assert table.replace(spark.range(1, 2)).path.endswith("/1000000-full")
    table.append(spark.range(2, 3))
    assert sorted(rows_of(Output(spark, tmp_path).table("numbers").read())) == [
        (1,),
        (2,),
    ]


def test_failed_remodel_leaves_all_tables_unchanged(
    spark, small_data, odd_data, tmp_path
):
    row_counts = dict(
        rows_of(
            remodel.remodel_database(spark, small_data, tmp_path).select(
                "table_name", "row_count"
            )
        )
    )
    tables = {name: Source.of(spark, odd_data)[name] for name in SNAPSHOT_TABLES}
    tables["ledger"] = tables["ledger"].filter(
        F.assert_true(F.isnull("pay_id")).isNull()
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        remodel.remodel_database(spark, Source.frames(spark, **tables), tmp_path)
    assert len(list(tmp_path.glob("users/*/_SUCCESS"))) == 2
    assert {
        name: Output(spark, tmp_path).table(name).read().count() for name in row_counts
    } == row_counts


def test_out_of_order_upserts_keep_latest_rows_after_compaction(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(output_module, "_MOST_VERSIONS_TO_MERGE", 2)
    table = Output(spark, tmp_path).keyed_table(
        "state", keys=["uid"], newest=["version"]
    )
    for row in [(1, 2), (2, 1), (2, 3), (1, 1)]:
        table.upsert(frame("uid int, version int", row))
    assert sorted(rows_of(table.read())) == [(1, 2), (2, 3)]
    assert len(table.current_paths()) == 2


def test_payment_load_is_idempotent(spark, small_data, tmp_path):
    loaded = payments.load_payments(spark, small_data, tmp_path, passes=2)
    assert read_latest_report(tmp_path) == {
        "added": [loaded.count(), 0],
        "unmatched": loaded.filter("NOT matched").count(),
    }
    assert_matches_sql(
        payments.load_payments(spark, small_data, tmp_path),
        small_data,
        "billferry.plans",
        "load_payments",
    )
    assert read_latest_report(tmp_path)["added"] == [0]


def test_payments_are_deduplicated_by_external_id_only(
    spark, frame, snapshot, tmp_path
):
    columns = "ext_id string, target_uid bigint, target_bill_id bigint, matched boolean, amount decimal(20,6)"
    Output(spark, tmp_path).store(
        "payments", frame(f"{columns}, paid_at timestamp_ntz", {"ext_id": "migrate: 1"})
    )
    source = snapshot(
        subscribers=[{"uid": 1}],
        ledger=[
            {"pay_id": pay_id, "uid": 1, "type_code": 3, "amount": 5}
            for pay_id in (1, 2)
        ],
        dictionaries=[{"kind": "pay_type", "code": 3}],
    )
    loaded = payments.load_payments(spark, source, tmp_path)
    assert sorted(rows_of(loaded.select("ext_id", "amount"))) == [
        ("migrate: 1", None),
        ("migrate: 2", 5),
    ]


def test_resumed_load_ignores_uncommitted_files(spark, small_data, tmp_path):
    run_cutoffs = (datetime(2024, 1, 15, 12), None, None)
    payments.resume_payment_load(spark, small_data, tmp_path / "complete", run_cutoffs)
    uncommitted_dir = tmp_path / "crashed" / "payment_runs" / "000001-more"
    uncommitted_dir.mkdir(parents=True)
    all_payments = Output(spark, tmp_path / "complete").table("payment_runs").read()
    pq.write_table(all_payments.toArrow(), uncommitted_dir / "part-0.parquet")
    resumed = payments.resume_payment_load(
        spark, small_data, tmp_path / "crashed", run_cutoffs
    )
    assert_matches_sql(resumed, small_data, "billferry.plans", "resume_payment_load")
    assert read_latest_report(tmp_path / "crashed") == read_latest_report(
        tmp_path / "complete"
    )
    assert [
        bool(added) for added in read_latest_report(tmp_path / "crashed")["added"]
    ] == [True, True, False]


def test_balance_sync_quarantines_invalid_rows_and_is_idempotent(
    spark, frame, tmp_path
):
    subscribers = frame("uid bigint, login string", (1, "ann"), (2, "bob"))
    bills = frame(
        "bill_id bigint, uid bigint, deposit decimal(20,6)",
        (10, 1, None),
        (11, 1, 7),
        (20, 2, 3),
    )
    feed_dir = write_files(
        tmp_path / "in",
        {"1.txt": "ann\t1\r\nbob\t2\r\n", "2.txt": '"ann"\t7\nbob\tx\ncat\t1\n'},
    )

    synced = loads.sync_balances(
        spark,
        Source.frames(spark, subscribers=subscribers, bills=bills),
        tmp_path,
        feed_dir,
    )
    assert sorted(rows_of(synced)) == [
        (10, 1, 7, True),
        (11, 1, 7, False),
        (20, 2, 3, False),
    ]
    quarantine = (
        Output(spark, tmp_path).table("quarantine").read().select("login", "reason")
    )
    assert sorted(rows_of(quarantine)) == [
        ("bob", "unreadable_sum"),
        ("cat", "unknown_login"),
    ]

    loads.sync_balances(
        spark,
        Source.frames(spark, subscribers=subscribers, bills=synced),
        tmp_path,
        feed_dir,
    )
    assert read_latest_report(tmp_path)["changed"] == 0


def test_device_load_is_idempotent_and_generates_identifiers(spark, frame, tmp_path):
    existing = frame(
        "device_id bigint, device_name string, ip string, mac string",
        (1, "sw1", "10.0.0.1", "00:11:22:aa:bb:cc"),
    )
    inventory = "sw1\t10.0.0.1\t0011.22aa.bbcc\nsw2\t10.0.0.1\nsw2\t10.0.0.1\t\nsw3\t10.0.0.1\tx\nap\n"
    source = Source.frames(spark, devices=existing)
    feed_dir = write_files(tmp_path / "in", {"1.txt": inventory})

    def run_load(**kwargs):
        added = loads.load_devices(
            spark, source, tmp_path / "out", feed_dir=feed_dir, **kwargs
        )
        return sorted(rows_of(added.select("device_name", "ip", "identifier")))

    expected = [
        ("ap", "0.0.0.0", None),
        ("sw2", "10.0.0.1", "NAS_2"),
        ("sw3", "10.0.0.1", "NAS_3"),
    ]
    assert run_load(dry_run=True) == expected
    assert not (tmp_path / "out").exists()
    assert (run_load(), run_load()) == (expected, [])
    assert Output(spark, tmp_path / "out").table("devices").read().count() == 4
    with pytest.raises(ValueError, match="declared"):
        run_load(fields=())


def test_device_load_accepts_target_field_names(spark, snapshot, tmp_path):
    feed_dir = write_files(
        tmp_path,
        {"1.txt": "0011.22aa.bbcc\t10.0.0.1\tcore\n\t10.0.0.2\n\t10.0.0.1\tedge\n"},
    )
    fields = ("MAC", "NAS_IP", "NAS_IDENTIFIER")
    added = loads.load_devices(
        spark, snapshot(), fields=fields, feed_dir=feed_dir, dry_run=True
    )
    assert sorted(rows_of(added.select("line_no", "mac", "ip", "identifier"))) == [
        (1, "00:11:22:aa:bb:cc", "10.0.0.1", "core"),
        (2, "", "10.0.0.2", None),
        (3, "", "10.0.0.1", "NAS_2"),
    ]


@pytest.mark.parametrize("trial", [None, TRIAL_IMPORT_TIME])
def test_staged_tables_match_source_tables(spark, odd_data, tmp_path, trial):
    staging.snapshot_source_tables(spark, odd_data, tmp_path, trial=trial)
    assert len(list((tmp_path / "bills").iterdir())) == (2 if trial else 1)
    for name in staging.STAGED_TABLES:
        staged = Output(spark, tmp_path).table(name).read()
        original = Source.of(spark, odd_data)[name]
        assert staged.dtypes == original.dtypes
        assert Counter(map(repr, rows_of(staged))) == Counter(
            map(repr, rows_of(original))
        )


def test_staging_validates_all_schemas_before_writing(spark, small_data, tmp_path):
    source = Source.of(spark, small_data)
    invalid_source = Source.frames(
        spark,
        bills=source["bills"],
        houses=source["houses"].withColumn("zip", F.lit(1)),
    )
    with pytest.raises(SchemaMismatchError, match="zip"):
        staging.snapshot_source_tables(
            spark, invalid_source, tmp_path, names=["bills", "houses"]
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("data", "heavy_rows"), [("medium_data", "500000"), ("odd_data", "4")]
)
def test_ip_reassignment_matches_sequential_reference(
    spark, request, configure, data, heavy_rows
):
    configure({SKEW_THRESHOLD_SETTING: heavy_rows})
    source = Source.of(spark, request.getfixturevalue(data))
    pools = []
    for device in (
        source["devices"].dropna(subset=["sector", "subnet", "netmask"]).collect()
    ):
        with suppress(ValueError):
            subnet, mask = (
                re.sub(r"\b0(?:0(?=\d\b)|(?=\d\d?\b))", "", device[name])
                for name in ("subnet", "netmask")
            )
            if (
                str((network := IPv4Network((subnet, mask), strict=False)).netmask)
                == mask
            ):
                pools.append(
                    (-network.prefixlen, device.device_id, network, device.gateway)
                )

    def find_pool(address):
        return min(
            (pool for pool in pools if address in pool[2]), default=(0, None, (), None)
        )[1:]

    def find_free_ip(pool_id, network, gateway):
        candidate, broadcast_ip = (
            (int(network[0]) + 1, int(network[-1])) if network else (0, 0)
        )
        while candidate < broadcast_ip:
            matched_pool_id, matched_network, _ = find_pool(
                address := IPv4Address(candidate)
            )
            if (
                matched_pool_id == pool_id
                and address not in used_ips
                and str(address) != gateway
            ):
                return address
            candidate = 1 + (
                candidate if matched_pool_id == pool_id else int(matched_network[-1])
            )
        return None

    active_logins = (
        source["service_logins"]
        .filter("archived = 0 AND ip % 4294967296 != 0")
        .orderBy("login_id")
    )
    services = [
        (row.login_id, IPv4Address(row.ip % 2**32)) for row in active_logins.collect()
    ]
    used_ips = {old_ip for _, old_ip in services}
    ip_owners = {}
    expected = []
    for login_id, old_ip in services:
        new_ip = (
            old_ip
            if ip_owners.setdefault(old_ip, login_id) == login_id
            else find_free_ip(*find_pool(old_ip))
        )
        used_ips.add(new_ip)
        expected.append(
            (login_id, str(old_ip), find_pool(old_ip)[0], new_ip and str(new_ip))
        )
    assert (
        sorted(rows_of(lookups.reassign_duplicate_ips(spark, source).drop("state")))
        == expected
    )


def test_merged_tariff_deltas_match_cutover_state(spark, odd_data, tmp_path):
    source = Source.of(spark, odd_data)
    loads.delta_tariff_export(spark, source, tmp_path)
    merged = (
        Output(spark, tmp_path).keyed_table("tariffs", ["uid"], ["assigned_at"]).read()
    )
    links = get_current_links(
        source["tariff_links"], source.codes("tariff"), CUTOVER_TIME
    )
    expected = links.join(source["subscribers"], "uid", "semi")
    assert sorted(rows_of(merged.select("uid", "tariff_code"))) == sorted(
        rows_of(expected.select("uid", "tariff_code"))
    )


def test_remodelled_tables_preserve_referential_integrity(spark, odd_data):
    source = Source.of(spark, odd_data)
    tables = {
        name: df.collect()
        for name, df in remodel.build_target_tables(source, CUTOVER_TIME, [154]).items()
    }
    streets = {
        row.id: row.name
        for row in tables["streets"]
        if row.district_id == tables["districts"][0].id
    }
    locations = {
        row.id: (streets[row.street_id], row.number) for row in tables["builds"]
    }
    for person in tables["users_pi"]:
        address = (person.address_street, person.address_build)
        assert locations.get(person.location_id) == (
            None if None in address else address
        )
    disabled = {
        row.uid: row.killed == "killed" and row.status_code != 3
        for row in source["subscribers"].collect()
    }
    assert {row.bill_id: row.disable for row in tables["users"]} == disabled
    assert {row[2:] for row in tables["payments"]} == {
        (datetime(2025, 6, 1), 2_130_706_433, 2, "Migration")
    }


def test_preflight_lists_failing_accounts(spark, small_data, tmp_path):
    report = audits.preflight_report(spark, small_data, tmp_path)
    failures = Output(spark, tmp_path).table("failures").read()
    assert failures.columns == ["uid", "origin", "check_name"]
    assert failures.count() == sum(row.failed for row in report.collect()) > 0


def test_conflicting_attributes_can_fail_the_job(spark, odd_data):
    with pytest.raises(PySparkException, match="several rows"):
        lookups.lookup_attributes_strict(
            spark, odd_data, fail_on_conflict=True
        ).collect()


def test_unparseable_amounts_are_counted(spark, odd_data, tmp_path):
    amounts = cleansing.normalize_money(spark, odd_data, tmp_path, rate=Decimal(-1))
    assert read_latest_report(tmp_path) == {
        "unparsed": amounts.filter("status = 'unparsed'").count()
    }
    assert amounts.filter("amount != converted").isEmpty()
