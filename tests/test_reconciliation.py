"""Tests for ledger reconciliation: edge cases, skewed keys and shuffle count. All data is synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime
from random import Random

import pytest

from billferry.operators.skew import SKEW_THRESHOLD_SETTING, partition_with_salt
from billferry.plans.payments import reconcile_payment_load
from tests.support import get_final_plan, rows_of

SUBSCRIBERS = [
    (1, "ann"),
    (2, "Ann"),
    (3, None),
    (4, "ann"),
    (4, "ann"),
    (5, "ann"),
    (5, "bob"),
    (None, "ann"),
]
PAY_TYPES = [1, 3, 4, 4, 20]
TIMES = [None, datetime(2024, 3, 1), datetime(2024, 3, 31), datetime(2024, 4, 1)]


def make_edge_case_entries():
    pick = Random(1).choice
    uids = [None] * 3 + [1] * 5 + [*range(2, 9)]
    types = [None, 2, 77, *PAY_TYPES]
    amounts = [None, 0, 5, -7]
    entries = [
        (pick([None, *range(60)]), pick(uids), pick(types), pick(amounts), pick(TIMES))
        for _ in range(300)
    ]
    return entries + entries[:60] + entries[:20]


def make_source(snapshot, entries):
    columns = ("pay_id", "uid", "type_code", "amount", "paid_at")
    return snapshot(
        ledger=[dict(zip(columns, entry, strict=True)) for entry in entries],
        subscribers=[{"uid": uid, "login": login} for uid, login in SUBSCRIBERS],
        target_users=[{"target_uid": 10, "login": "ann"}],
        dictionaries=[{"kind": "pay_type", "code": code} for code in PAY_TYPES],
    )


def reference_reconciliation(entries):
    groups = defaultdict(list)
    entry_counts = Counter(
        (*entry, f"{paid_at:%Y-%m}" if paid_at else "unknown")
        for *entry, paid_at in entries
    )
    for (_, uid, code, amount, month), count in entry_counts.items():
        for matched in [
            login == "ann"
            for subscriber_uid, login in SUBSCRIBERS
            if uid is not None and subscriber_uid == uid
        ] or [None]:
            outcome_conditions = {
                "no_subscriber": matched is None,
                "unknown_type": code not in PAY_TYPES,
                "excluded_type": code in (1, 20),
                "no_amount": not amount,
                "no_target_user": not matched,
            }
            entry_outcome = next(
                (outcome for outcome, applies in outcome_conditions.items() if applies),
                "matched",
            )
            for outcome in [entry_outcome] + ["repeat"] * (count - 1):
                groups[month, outcome] += [(uid, amount or 0)] * max(
                    1, PAY_TYPES.count(code)
                )
    return sorted(
        (
            *key,
            len(rows),
            len({uid for uid, _ in rows} - {None}),
            sum(amount for _, amount in rows),
        )
        for key, rows in groups.items()
    )


@pytest.mark.parametrize("heavy_rows", ["500000", "50"])
def test_reconciles_nulls_duplicate_rows_and_duplicate_ids(
    spark, snapshot, configure, heavy_rows
):
    configure({SKEW_THRESHOLD_SETTING: heavy_rows})
    entries = make_edge_case_entries()
    assert sorted(
        rows_of(reconcile_payment_load(spark, make_source(snapshot, entries)))
    ) == reference_reconciliation(entries)


def test_empty_ledger_returns_no_rows(spark, snapshot):
    assert rows_of(reconcile_payment_load(spark, make_source(snapshot, []))) == []


@pytest.mark.parametrize("heavy_rows", ["500000", "50"])
def test_ledger_is_shuffled_once_before_aggregation(
    spark, snapshot, configure, heavy_rows
):
    configure(
        {
            SKEW_THRESHOLD_SETTING: heavy_rows,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    plan = get_final_plan(
        reconcile_payment_load(spark, make_source(snapshot, make_edge_case_entries()))
    )
    pre_aggregation_plan = plan[plan.index("partial_sum") : plan.index("Scan")]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", pre_aggregation_plan) in (
        ["uid"],
        ["_part"],
    )


def test_only_skewed_keys_are_salted(frame, configure):
    configure({SKEW_THRESHOLD_SETTING: "50"})
    skewed_df = frame(
        "id bigint, uid bigint", *enumerate([1] * 100 + [None] * 100 + [2] * 10)
    )
    salted_df, _ = partition_with_salt(
        skewed_df, frame("uid int", (1,), (2,)), "uid", spread_by="id"
    )
    assert dict(
        rows_of(salted_df.select("uid", "_part").distinct().groupBy("uid").count())
    ) == {1: 3, None: 3, 2: 1}
