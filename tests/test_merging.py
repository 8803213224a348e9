"""Tests for payment allocation, account merging and ID remapping. All personal data and passwords are synthetic."""

from __future__ import annotations

from collections import Counter, deque
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from billferry import Output, Source
from billferry.operators.skew import SKEW_THRESHOLD_SETTING
from billferry.plans import merging
from billferry.plans.ledger import allocate_payments_to_charges
from tests.support import read_latest_report, rows_of

CUTOVER_TIME = datetime(2024, 3, 11, 0, 30)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def reference_settlement(uid, entries):
    oldest_first = sorted(
        entries, key=lambda entry: (entry[3] or datetime.min, entry[0])
    )
    payments, charges = (
        deque(
            [pay_id, sign * amount, paid_at]
            for pay_id, _, amount, paid_at in oldest_first
            if sign * amount > 0
        )
        for sign in (1, -1)
    )
    while payments and charges:
        amount = min(payments[0][1], charges[0][1])
        yield uid, "settled", payments[0][0], charges[0][0], amount, None
        for queue in (payments, charges):
            queue[0][1] -= amount
            if not queue[0][1]:
                queue.popleft()
    for pay_id, amount, paid_at in payments or charges:
        item = ("prepaid", pay_id, 0) if payments else ("open", 0, pay_id)
        yield uid, *item, amount, paid_at and (
            CUTOVER_TIME.date() - paid_at.date()
        ).days


@pytest.mark.parametrize("heavy_rows", ["500000", "30"])
def test_allocation_matches_fifo_reference(
    spark, snapshot, configure, tmp_path, heavy_rows
):
    configure(
        {
            SKEW_THRESHOLD_SETTING: heavy_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = Random(0)
    max_amount = Decimal("99999999999999.999999")
    amounts = [
        None,
        0,
        *[1, -1, 2, -2, 5, -5] * 9,
        Decimal("0.000001"),
        max_amount,
        -max_amount,
    ]
    timestamps = [None, *(CUTOVER_TIME - timedelta(hours=11 * n) for n in range(-3, 9))]
    uids = [None, *[1] * 20, *range(2, 60)]
    entries = [
        (n, rng.choice(uids), rng.choice(amounts), rng.choice(timestamps))
        for n in range(1, 500)
    ]
    expected = Counter()
    for uid in set(uids) - {None}:
        expected.update(
            reference_settlement(
                uid, [entry for entry in entries if entry[1] == uid and entry[2]]
            )
        )

    source = snapshot(ledger=rows("pay_id uid amount paid_at", *entries, *entries[::7]))
    assert (
        Counter(
            rows_of(
                allocate_payments_to_charges(
                    spark, source, tmp_path, as_of=CUTOVER_TIME
                )
            )
        )
        == expected
    )
    open_items = Counter(row for row in expected if row[1] != "settled")
    assert (
        Counter(rows_of(Output(spark, tmp_path).table("open_items").read()))
        == open_items
    )
    assert Decimal(read_latest_report(tmp_path)["open"]) == sum(
        row[4] for row in open_items if row[1] == "open"
    )


@pytest.mark.parametrize(("heavy_rows", "passes"), [("500000", 2), ("30", 3)])
def test_allocation_scans_ledger_once_to_detect_skew_and_once_per_branch(
    spark, configure, heavy_rows, passes
):
    configure({SKEW_THRESHOLD_SETTING: heavy_rows})
    entries = [
        (n, 1 if n % 2 else n % 20, Decimal(n % 7 - 3), None) for n in range(1, 200)
    ]
    rows_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(entries, 2).map(
        lambda entry: rows_read.add(1) or entry
    )
    ledger = spark.createDataFrame(
        rdd, "pay_id bigint, uid bigint, amount decimal(20,6), paid_at timestamp_ntz"
    )
    allocate_payments_to_charges(spark, Source.frames(spark, ledger=ledger)).collect()
    assert rows_read.value == passes * len(entries)


@pytest.mark.parametrize("heavy_rows", ["500000", "3"])
def test_allocation_handles_duplicate_and_invalid_entries(
    spark, snapshot, configure, heavy_rows
):
    configure({SKEW_THRESHOLD_SETTING: heavy_rows})
    duplicate_rows = [*[(1, 1, 5, None)] * 3, *[(2, 1, -8, CUTOVER_TIME)] * 2]
    same_id_rows = [(3, 2, 4, CUTOVER_TIME), (3, 2, 1, None), (3, 3, -6, None)]
    invalid_rows = [
        (4, None, 9, CUTOVER_TIME),
        (5, 4, None, CUTOVER_TIME),
        (6, 4, 0, None),
    ]
    source = snapshot(
        ledger=rows(
            "pay_id uid amount paid_at", *duplicate_rows, *same_id_rows, *invalid_rows
        )
    )
    assert sorted(
        rows_of(allocate_payments_to_charges(spark, source, as_of=CUTOVER_TIME))
    ) == [
        (1, "open", 0, 2, 3, 0),
        (1, "settled", 1, 2, 5, None),
        (2, "prepaid", 3, 0, 1, None),
        (2, "prepaid", 3, 0, 4, 0),
        (3, "open", 0, 3, 6, None),
    ]


@pytest.fixture
def one_person_thrice(snapshot):
    return snapshot(
        subscribers=rows(
            "uid login status_code deleted_at email mobile passport_series passport_no balance company_id",
            (1, "oldest", 4, None, "Ann@example.org", "555-01001", "AB", "12", 1, 0),
            (2, "ann", 1, None, "none@example.org", "55501001", "AB", "000", None, 3),
            (3, "closed", 1, CUTOVER_TIME, "ann@example.org", None, "CD", "34", 4, 0),
            (4, "bob", None, None, "none@example.org", "0000000", "", "5", None, 1),
        ),
        bills=rows(
            "bill_id uid deposit is_deleted",
            (10, 1, 5, 0),
            (30, 3, None, 1),
            (90, 9, 7, 0),
        ),
        ledger=rows(
            "pay_id uid amount", (1, 1, 2), (1, 1, 2), (2, 2, -5), (3, None, 9)
        ),
        service_logins=rows("login_id uid archived", (1, 3, 1)),
        tariff_links=rows("link_id uid", (1, 1)),
    )


def test_merge_applies_survivorship_rules_and_preserves_balances(
    spark, one_person_thrice, tmp_path
):
    assert sorted(
        rows_of(merging.merge_duplicate_accounts(spark, one_person_thrice, tmp_path))
    ) == [
        (
            2,
            3,
            "ann",
            None,
            "Ann@example.org",
            "55501001",
            "AB",
            "12",
            5,
            2,
            1,
            2,
            5,
            -3,
        ),
        (4, 1, "bob", None, None, None, None, None, 0, 0, 0, 0, 0, 0),
    ]
    merged = Output(spark, tmp_path).as_source()
    assert dict(rows_of(merged["survivors"])) == {1: 2, 2: 2, 3: 2, 4: 4}
    assert dict(rows_of(merged["subscribers"].select("uid", "company_id"))) == {
        2: 0,
        4: 2,
    }
    assert dict(rows_of(merged["bills"].select("bill_id", "uid"))) == {
        10: 2,
        30: 2,
        90: 9,
    }
    assert sorted(rows_of(merged["ledger"].select("pay_id", "uid"))) == [
        (1, 2),
        (2, 2),
        (3, None),
    ]
    assert rows_of(merged["tariff_links"].select("uid")) == [(2,)]


def test_merge_is_not_committed_when_totals_do_not_reconcile(
    spark, one_person_thrice, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "repoint", lambda df, *_: df.dropna(subset=["uid"]))
    with pytest.raises(merging.MoneyMismatchError):
        merging.merge_duplicate_accounts(spark, one_person_thrice, tmp_path)
    assert not any(
        Output(spark, tmp_path).table(name).exists()
        for name in ("subscribers", "survivors", "ledger")
    )


def test_target_ids_are_stable_and_reruns_are_incremental(spark, snapshot, tmp_path):
    subscribers = [
        (1, "zoe", 0),
        (2, "z oe", 3),
        (3, "old", 1),
        (4, "Zoe", 404),
        (5, " 0", 2),
    ]
    tables = {
        "subscribers": [
            {**row, "passwd": "made-up"}
            for row in rows("uid login parent_id", *subscribers)
        ],
        "target_users": [(70, "old", 700), (100, "other", None)],
        "ledger": rows(
            "pay_id uid amount",
            (1, 2, 5),
            (1, 2, 5),
            (2, 1, 6),
            (2, 1, 6),
            (3, None, 7),
        ),
        "service_logins": rows(
            "login_id uid passwd", (1, 5, "made-up"), (2, 3, "made-up")
        ),
        "group_links": [(4, 1), (4, 1), (4, None)],
    }

    def run_load():
        result = merging.renumber_into_target(spark, snapshot(**tables), tmp_path)
        columns = (
            "uid",
            "state",
            "target_uid",
            "target_parent",
            "entries",
            "services",
            "memberships",
            "total",
        )
        return sorted(rows_of(result.select(*columns))), +Counter(
            read_latest_report(tmp_path)["added"]
        )

    first_run, _ = run_load()
    assert first_run == [
        (1, "superseded", None, None, 0, 0, 0, 0),
        (2, "new", 102, 70, 1, 0, 0, 5),
        (3, "existing", 70, None, 0, 1, 0, 0),
        (4, "new", 101, None, 0, 0, 3, 0),
        (5, "rejected", None, 102, 0, 0, 0, 0),
    ]
    quarantine = rows_of(Output(spark, tmp_path).table("quarantine").read())
    assert sorted((name, reason) for name, _, reason, _ in quarantine) == [
        ("ledger", "no_subscriber"),
        ("ledger", "superseded"),
        ("service_logins", "rejected"),
        ("subscribers", "rejected"),
        ("subscribers", "superseded"),
    ]
    assert "made-up" not in str(quarantine)
    assert run_load() == (first_run, {})

    tables["subscribers"] += rows("uid login", (6, "abe"), (7, "zoe"))
    tables["group_links"] += [(4, 1), (6, 1)]
    third_run, added = run_load()
    assert [row[:3] for row in third_run] == [
        *(row[:3] for row in first_run),
        (6, "new", 103),
        (7, "superseded", None),
    ]
    assert added == {"id_map": 2, "target_users": 1, "group_links": 2}
    users = sorted(rows_of(Output(spark, tmp_path).table("target_users").read()))
    assert users == [
        *tables["target_users"],
        (101, "Zoe", None),
        (102, "zoe", None),
        (103, "abe", None),
    ]
