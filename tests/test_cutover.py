"""Tests for migration waves and incremental exports. All logins and passwords are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from billferry import Source
from billferry.plans import cutover
from tests.support import read_latest_report, run_query, rows_of, text_of


def test_accounts_with_shared_billing_are_in_same_wave(spark, frame):
    accounts = [
        (1, 0, None),
        (2, 6, None),
        (3, 404, 30),
        (4, 4, 404),
        (5, None, 50),
        (6, 0, 60),
        (7, 0, 70),
        (8, 0, 80),
    ]
    source = Source.frames(
        spark,
        subscribers=frame("uid bigint, company_id bigint, bill_id bigint", *accounts),
        bills=frame(
            "bill_id bigint, uid bigint",
            (30, 404),
            (50, 404),
            (60, 8),
            (70, None),
            (80, 8),
        ),
    )
    assert sorted(rows_of(cutover.plan_migration_waves(spark, source, waves=2))) == [
        (1, 1, 1, 1),
        (2, 2, 3, 1),
        (3, 3, 1, 2),
        (4, 4, 1, 2),
        (5, 5, 1, 2),
        (6, 2, 3, 1),
        (7, 7, 1, 2),
        (8, 2, 3, 1),
    ]


def test_waves_match_reference_connected_components(spark, odd_data):
    cursor = run_query(
        odd_data,
        "SELECT s.uid, nullif(company_id, 0), b.uid FROM subscribers s LEFT JOIN bills b USING (bill_id)",
    )
    account_links = cursor.fetchall()
    components = {uid: frozenset([uid]) for uid, *_ in account_links}
    for members in account_links:
        merged = frozenset().union(*(components.get(member, ()) for member in members))
        components |= dict.fromkeys(merged, merged)
    root_ids = sorted(min(uids) for uids in components.values())
    expected = [
        (uid, min(uids), len(uids), root_ids.index(min(uids)) * 4 // len(root_ids) + 1)
        for uid, uids in components.items()
    ]
    assert sorted(rows_of(cutover.plan_migration_waves(spark, odd_data))) == sorted(
        expected
    )


def test_diff_lists_changed_fields(frame):
    old_rows = [
        ("ann", 'ann\tpw\t1.GID="1"\t3.FIO="A"\t4.IP="x"\t'),
        ("bob", "bob\tpw\t"),
        ("cat", "cat\tpw\t"),
    ]
    new_rows = [
        ("ann", 'ann\tk=v\t3.FIO="A"\t4.IP="y"\t5.SUM="1"\t'),
        ("bob", "bob\tpw\t"),
        ("dan", "dan\tpw\t"),
    ]
    changes_df = cutover.diff_exports(
        *(frame("login string, line string", *rows) for rows in (old_rows, new_rows))
    )
    assert sorted(rows_of(changes_df.drop("line"))) == [
        ("ann", "update", "1.GID,4.IP,5.SUM,PASSWORD"),
        ("cat", "delete", None),
        ("dan", "insert", None),
    ]


@pytest.mark.parametrize("snapshot", ["small_data", "odd_data"])
def test_upserting_delta_into_trial_import_yields_final_import(
    spark, request, tmp_path, snapshot
):
    def read_lines(output_dir):
        return {
            line.split("\t")[0]: line
            for line in text_of(read_latest_report(output_dir)["path"]).split("\n")[:-1]
        }

    changes_df = cutover.export_changed_records(
        spark, request.getfixturevalue(snapshot), tmp_path
    )
    trial = read_lines(tmp_path / "trial")
    final = read_lines(tmp_path / "final")
    delta = read_lines(tmp_path)
    assert trial | delta == final
    assert delta and not delta.items() & trial.items()
    assert Counter(row.action for row in changes_df.collect()) == Counter(
        "update" if login in trial else "insert" for login in delta
    )
