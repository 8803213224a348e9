"""Tests for ties, nulls and boundary conditions with hand-computed expected results. All data is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from ipaddress import ip_address

import duckdb
from pyspark.sql import functions as F

from billferry import Options, Output
from billferry.functions.codecs import derive_mysql_aes_key
from billferry.plans import (
    audits,
    cleansing,
    ledger,
    linkage,
    loads,
    lookups,
    migrations,
    payments,
    publishing,
)
from tests.support import read_latest_report, rows_of, text_of, write_files

NOON = datetime(2024, 3, 31, 12)
CUTOVER_TIME = datetime(2025, 6, 1)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def codes(kind, titles):
    return [
        {"kind": kind, "code": code, "title": title} for code, title in titles.items()
    ]


def feed(name, *lines):
    return rows(
        "file_name line_no feed raw_line",
        *((f"{name}.txt", n, name, line) for n, line in enumerate(lines, 1)),
    )


def after(seconds):
    return NOON + timedelta(seconds=seconds)


def ip(address):
    return int(ip_address(address))


def collect_sorted_rows(df):
    return sorted(
        rows_of(df), key=lambda row: [(value is None, value) for value in row]
    )


def test_ip_pool_assignment_uses_longest_prefix_match(snapshot):
    source = snapshot(
        devices=rows(
            "device_id sector subnet netmask",
            (1, "wide", "10.9.9.9", "255.0.0.0"),
            (3, "twin", "10.1.0.0", "255.255.255.0"),
            (2, "narrow", "10.1.0.7", "255.255.255.0"),
            (4, "holed", "10.1.0.0", "255.0.255.0"),
            (5, None, "10.1.0.0", "255.255.255.252"),
        ),
        service_logins=rows(
            "login_id ip",
            (1, ip("10.1.0.255")),
            (2, ip("10.1.1.0")),
            (3, -1),
            (4, None),
        ),
    )
    assert collect_sorted_rows(lookups.assign_ip_pools(source.spark, source)) == [
        (1, "10.1.0.255", 2, "narrow", 24, 3),
        (2, "10.1.1.0", 1, "wide", 8, 1),
        (3, "255.255.255.255", None, None, None, 0),
    ]


def test_duplicate_ip_reassignment_skips_gateways_and_nested_pools(snapshot):
    assigned_ips = (
        ["10.0.0.2"] * 3
        + ["10.0.0.5"] * 3
        + ["10.0.0.8", "11.0.0.1", "11.0.0.1", "0.0.0.0"]
    )
    source = snapshot(
        devices=rows(
            "device_id sector subnet netmask gateway",
            (1, "outer", "10.0.0.0", "255.0.0.0", "10.0.0.1"),
            (2, "inner", "10.0.0.4", "255.255.255.252", "10.0.0.06"),
        ),
        service_logins=rows(
            "login_id ip archived",
            *((n, ip(addr), 0) for n, addr in enumerate(assigned_ips, 1)),
            (20, ip("10.0.0.3"), 1),
        ),
    )
    assert collect_sorted_rows(
        lookups.reassign_duplicate_ips(source.spark, source)
    ) == [
        (1, "10.0.0.2", 1, "10.0.0.2", "kept"),
        (2, "10.0.0.2", 1, "10.0.0.3", "moved"),
        (3, "10.0.0.2", 1, "10.0.0.9", "moved"),
        (4, "10.0.0.5", 2, "10.0.0.5", "kept"),
        (5, "10.0.0.5", 2, "10.0.0.6", "moved"),
        (6, "10.0.0.5", 2, None, "pool_full"),
        (7, "10.0.0.8", 1, "10.0.0.8", "kept"),
        (8, "11.0.0.1", None, "11.0.0.1", "kept"),
        (9, "11.0.0.1", None, None, "no_pool"),
    ]


def test_reference_audit_counts_null_and_orphaned_keys(snapshot):
    links = rows("uid", *zip([2, 2, 1, 1, 8, 8, 8, None]))
    source = snapshot(subscribers=rows("uid", [1], [2], [3]), group_links=links)
    report = {
        table: tuple(metrics)
        for table, *metrics in rows_of(audits.audit_references(source.spark, source))
    }
    assert report.pop("group_links") == (8, 1, 3, 1, 1, 2, 1)
    assert list(report.values()) == [(0, 0, 0, 0, 3, 0, None)] * 5


def test_tariff_map_check_reports_mapped_blank_and_unmapped_codes(snapshot):
    source = snapshot(
        subscribers=rows("tariff_code", *zip([5, 5, 7, 9, 0, None])),
        dictionaries=codes("tariff", {5: "Home"}),
        file_lines=feed("tariff_map", "5=1", "5=9\r", "7=3", "7=", "nonsense"),
    )
    assert collect_sorted_rows(audits.check_tariff_map(source.spark, source)) == [
        (5, "Home", 2, "9", "mapped", True),
        (7, None, 1, "7", "blank", False),
        (9, None, 1, "9", "unmapped", True),
    ]


def test_file_values_take_precedence_over_database_values(snapshot):
    source = snapshot(
        subscribers=rows(
            "uid login passwd tariff_name",
            (1, "ann", "x", "A"),
            (2, " ann", "p", None),
            (3, "bob", "q", "B"),
        ),
        file_lines=feed(
            "subscribers", "ann\tz", "'ann'\t0\t\t\tC", "bob\tr", "Bob", "0\tnobody"
        ),
    )
    assert collect_sorted_rows(
        migrations.consolidate_sources(source.spark, source)
    ) == [
        ("Bob", "file", None, None, None, False, 1),
        ("ann", "both", 2, "p", "C", False, 4),
        ("bob", "both", 3, "r", "B", True, 2),
    ]


def test_source_target_diff_classifies_logins(snapshot):
    source = snapshot(
        subscribers=rows(
            "uid login",
            (1, "ann"),
            (2, "a nn"),
            (3, "Ann"),
            (4, "Юра"),
            (5, "0"),
            (6, "bob"),
        ),
        target_users=rows("target_uid login", (10, "ann"), (11, "юра"), (12, "bob ")),
    )
    assert collect_sorted_rows(audits.diff_source_target(source.spark, source)) == [
        ("Ann", "case_only", 1, 3, None),
        ("ann", "both", 2, 2, 10),
        ("bob", "source_only", 1, 6, None),
        ("bob ", "target_only", 0, None, 12),
        ("Юра", "case_only", 1, 4, None),
        ("юра", "case_only", 0, None, 11),
    ]


def test_tariff_assigned_at_fee_timestamp_is_not_yet_effective(snapshot):
    fee = (2, 1, 2, -20, after(1))
    source = snapshot(
        ledger=rows(
            "pay_id uid type_code amount paid_at",
            *[
                (1, 1, 1, -10, NOON),
                fee,
                fee,
                (3, 1, 1, -40, after(43_200)),
                (4, 1, 9, -1, NOON),
                (5, 1, 1, -1, None),
            ],
        ),
        tariff_links=rows(
            "link_id uid tariff_code assigned_at",
            *[(1, 1, 5, NOON), (2, 1, 7, NOON), (3, 1, 99, after(5)), (4, 1, 5, None)],
        ),
        dictionaries=codes("tariff", {5: "Home", 7: "Work"}),
    )
    assert collect_sorted_rows(
        ledger.fees_by_tariff_in_force(source.spark, source)
    ) == [
        ("2024-03", -1, None, 1, 1, 10),
        ("2024-03", 7, "Work", 1, 1, 20),
        ("2024-04", 7, "Work", 1, 1, 40),
    ]


def test_detects_double_payments_at_most_60_seconds_apart(snapshot):
    offsets = [(2, 0), (1, 0), (1, 0), (3, 60), (4, 121), (5, 122.9), (6, 183)]
    non_matches = [
        (7, 1, 4, 5, NOON),
        (8, 2, 3, 5, NOON),
        (9, 1, 3, 6, NOON),
        (10, 1, 20, 5, NOON),
        (11, 1, 20, 5, NOON),
    ]
    entries = [
        *((pay_id, 1, 3, 5, after(seconds)) for pay_id, seconds in offsets),
        *non_matches,
    ]
    source = snapshot(ledger=rows("pay_id uid type_code amount paid_at", *entries))
    duplicates_df = ledger.find_double_payments(source.spark, source).select(
        "pay_id", "previous_id", "gap_seconds"
    )
    assert collect_sorted_rows(duplicates_df) == [(2, 1, 0), (3, 2, 60), (5, 4, 1)]


def test_detects_ip_mac_and_port_conflicts_between_subscribers(snapshot):
    source = snapshot(
        service_logins=rows(
            "login_id uid archived ip mac device_id port_name",
            (1, 1, 0, -1, "AA-BB-CC-00-11-22", 7, "1"),
            (2, 1, 0, 2**32 - 1, "00:00:00:00:00:00", 7, "1"),
            (3, 2, 0, 2**32 - 1, "aabb.cc00.1122", 7, ""),
            (4, 3, 0, 0, "000000000000", 7, ""),
            (5, 4, 0, 0, None, 8, "1"),
            (6, 5, 1, -1, None, 7, "1"),
            (7, 6, 0, None, None, 8, "1"),
        )
    )
    assert collect_sorted_rows(audits.find_network_conflicts(source.spark, source)) == [
        ("ip", "255.255.255.255", 2, 3, 1, 3),
        ("mac", "aabbcc001122", 2, 2, 1, 3),
        ("port", "8#1", 2, 2, 5, 7),
    ]


def test_multiple_bills_do_not_fan_out_ledger_rows(snapshot):
    payment = (1, 1, 100, after(2))
    source = snapshot(
        subscribers=rows("uid", [1], [2]),
        bills=rows(
            "uid deposit is_deleted",
            (1, 50, 0),
            (1, 25, 0),
            (1, 999, 1),
            (1, None, 0),
            (9, 1, 0),
        ),
        ledger=rows(
            "pay_id uid amount paid_at",
            payment,
            payment,
            (2, 1, -30, None),
            (3, 1, 0, NOON),
            (4, 2, None, NOON),
        ),
    )
    adjustments_df = ledger.opening_balance_adjustments(source.spark, source)
    assert collect_sorted_rows(adjustments_df) == [
        (1, 75, 100, -30, 5, after(2)),
        (2, 0, 0, 0, 0, None),
    ]


def test_reconciliation_assigns_first_matching_outcome_to_each_ledger_row(snapshot):
    entries = [
        *[(1, 1, 3, 10)] * 3,
        (2, 9, 77, 20),
        (3, 1, 77, 0),
        (4, 1, 1, None),
        (5, 1, 3, 0),
        (6, 2, 3, 40),
    ]
    source = snapshot(
        subscribers=rows("uid login", (1, "ann"), (2, "Ann")),
        target_users=rows("target_uid login", (10, "ann")),
        dictionaries=codes("pay_type", {1: "fee", 3: "cash"}),
        ledger=rows(
            "pay_id uid type_code amount paid_at",
            *((*row, NOON) for row in entries),
            (7, None, 3, 5, None),
        ),
    )
    assert collect_sorted_rows(
        payments.reconcile_payment_load(source.spark, source)
    ) == [
        ("2024-03", "excluded_type", 1, 1, 0),
        ("2024-03", "matched", 1, 1, 10),
        ("2024-03", "no_amount", 1, 1, 0),
        ("2024-03", "no_subscriber", 1, 1, 20),
        ("2024-03", "no_target_user", 1, 1, 40),
        ("2024-03", "repeat", 2, 1, 20),
        ("2024-03", "unknown_type", 1, 1, 0),
        ("unknown", "no_subscriber", 1, 0, 5),
    ]


def test_reports_login_rejection_reasons(snapshot):
    logins = [
        None,
        " 0",
        "\0a1-2",
        "a1 -2",
        "a1-2",
        "ann",
        "a nn",
        "ann ",
        "Ann",
        "a-1",
    ]
    source = snapshot(subscribers=rows("uid login", *enumerate(logins)))
    assert collect_sorted_rows(audits.report_rejected_logins(source.spark, source)) == [
        (0, None, "missing", None),
        (1, " 0", "missing", None),
        (2, "\0a1-2", "nul", None),
        (3, "a1 -2", "range", None),
        (4, "a1-2", "range", None),
        (5, "ann", "superseded", 7),
        (6, "a nn", "superseded", 7),
    ]


def test_used_fields_considers_only_latest_attribute_value(snapshot):
    values = [
        (1, 9, "555"),
        (1, 9, "---"),
        (2, 9, "ї"),
        (1, 37, "TV"),
        (1, 4, "\0x"),
        (8, 19, "a"),
        (2, 100, "0"),
    ]
    source = snapshot(
        subscribers=rows("uid", [1], [2]),
        attribute_values=rows(
            "line_id uid attr_code field_value",
            *((n, *value) for n, value in enumerate(values)),
        ),
    )
    usage_df = audits.used_fields(source.spark, source)
    assert collect_sorted_rows(usage_df) == [
        ("11.TP_NAME", 1, 1, 0),
        ("3.PHONE", 2, 1, 1),
        ("3._FIELD_100", 3, 1, 0),
    ]


def test_import_file_verification_counts_round_trip_outcomes(snapshot):
    source = snapshot(
        subscribers=rows(
            "uid login passwd fio add_date",
            (1, "ann", "p", 'Ann "A" Lee', "2020-01-02"),
            (2, "bob", "p", "NULL", "2.1.2020"),
            (3, "cat", "a\tb", "Cat", None),
        )
    )
    outcomes_df = audits.verify_import_file(source.spark, source)
    assert collect_sorted_rows(outcomes_df) == [
        ("3.CONTRACT_DATE", 1, 1, 0),
        ("3.FIO", 1, 0, 2),
    ]


def test_speed_normalization_marks_ranges_as_unparsed(snapshot):
    expected = {
        "30-50 Mb": (None, "unparsed"),
        "30 - 50 Mb": (None, "unparsed"),
        "fast": (None, "unparsed"),
        "2,5 Mb": ("2.5", "changed"),
        "100": ("100", "ok"),
        " ": (None, "missing"),
        None: (None, "missing"),
    }
    source = snapshot(subscribers=rows("uid speed_text", *enumerate(expected)))
    assert [
        row[2:]
        for row in collect_sorted_rows(cleansing.normalize_speeds(source.spark, source))
    ] == list(expected.values())


def test_embedded_carriage_return_does_not_drop_logins(snapshot):
    source = snapshot(
        file_lines=feed("subscribers", "ann\tp\rw\t6.4.2024 р.\r", "bob\tpw\t\t\ta\rb")
    )
    assert collect_sorted_rows(
        migrations.migrate_delimited_file(source.spark, source)
    ) == [
        ("ann", 'ann\tp\rw\t3.CONTRACT_DATE="2024-04-06"\t'),
        ("bob", 'bob\tpw\t4.TP="a\rb"\t4.TP_NAME="a\rb"\t4.TP_NUM="10"\t'),
    ]


def test_record_positions_reconcile_with_exported_and_rejected_rows(snapshot, tmp_path):
    source = snapshot(
        subscribers=rows(
            "uid login passwd", (9, "cat", "c"), (11, "bob", "b\n"), (10, "ann", None)
        )
    )
    df = migrations.migrate_id_keyed(source.spark, source, tmp_path)
    assert collect_sorted_rows(df.select("position", "line_no", "login")) == [
        (1, 1, "ann"),
        (2, None, "bob"),
        (3, 2, "cat"),
    ]
    assert text_of(read_latest_report(tmp_path)["path"]) == "ann\t-\t\ncat\tc\t\n"
    assert rows_of(Output(source.spark, tmp_path).table("rejected").read()) == [
        ("11", "bob", 2, "password_unsafe")
    ]


def test_tariff_periods_are_classified_relative_to_cutover(snapshot):
    links = [
        (5, NOON),
        (5, after(1)),
        (99, after(2)),
        (5, after(3)),
        (7, after(3)),
        (5, CUTOVER_TIME),
        (7, None),
    ]
    source = snapshot(
        subscribers=rows("uid", [1], [2]),
        tariff_links=rows(
            "link_id uid tariff_code assigned_at",
            *((n, 1, *link) for n, link in enumerate(links)),
            (9, 8, 5, NOON),
        ),
        dictionaries=codes("tariff", {5: "Home", 7: "Work"}),
    )
    assert collect_sorted_rows(loads.build_tariff_periods(source.spark, source)) == [
        (1, 1, 5, "Home", NOON, after(3), 2, "past"),
        (1, 2, 7, "Work", after(3), CUTOVER_TIME, 1, "current"),
        (1, 3, 5, "Home", CUTOVER_TIME, None, 1, "planned"),
    ]


def test_migration_exports_scheduled_changes(spark, snapshot):
    key_phrase = "a made-up phrase"
    encrypted = F.aes_encrypt(
        F.lit("s3cret"),
        F.lit(derive_mysql_aes_key(key_phrase)),
        F.lit("ECB"),
        F.lit("PKCS"),
    )
    ann = {
        "uid": 1,
        "login": "ann",
        "passwd_aes": spark.range(1).select(encrypted).first()[0],
        "fio": "Ann Lee",
    }
    ann |= {
        "balance": Decimal("12.5"),
        "tariff_code": 5,
        "next_tariff_code": 7,
        "service_mask": 5,
        "group_code": 2,
    }
    ann |= {"note": "a\r\nb", "created": 0, "contract": "K-1", "framed_ip": "10.0.0.1"}
    values = [
        (5, "30"),
        (6, "12"),
        (10, "old"),
        (10, "x\n\ny"),
        (39, "2"),
        (26, "unmapped"),
    ]
    source = snapshot(
        subscribers=[ann, {"uid": 2, "login": "bob", "next_tariff_code": 0}],
        attribute_values=rows(
            "line_id uid attr_code field_value",
            *((n, 1, *value) for n, value in enumerate(values)),
        ),
        ledger=rows(
            "pay_id uid type_code category amount paid_at reason",
            (1, 1, 20, 1000, 10, NOON, None),
            (2, 2, 30, 431, 0, NOON, "1.8.2025:clerk:5"),
        ),
        dictionaries=codes("tariff", {5: "Home", 7: "Work"})
        + codes("street", {30: "Київ вул. Садова"}),
    )
    lines_df = migrations.migrate_with_scheduled_changes(
        spark, source, options=Options(key_phrase=key_phrase)
    )
    assert [line for _, line in collect_sorted_rows(lines_df)] == [
        'ann\ts3cret\t1.CREDIT="10.00"\t1.CREDIT_DATE="2024-03-31"\t1.GID="2"\t1.UID="1"\t13.DATE="2025-07-01"\t'
        '13.TP_NAME="Work"\t3.ADDRESS_BUILD="12"\t3.ADDRESS_STREET="Садова"\t3.CITY="Київ "\t3.COMMENTS="a b"\t'
        '3.CONTRACT_DATE="1970-01-01"\t3.CONTRACT_ID="K-1"\t3.FIO="Ann Lee"\t3._COMMENTS="x y"\t3._CPE_UNITS="2"\t'
        '3._FIELD_5="30"\t3._NEXT_PAKET="7"\t3._SUM1="12.50"\t3._SUM2="10.00"\t4.IP="10.0.0.1"\t4.TP_NAME="Home"\t'
        '5.SUM="2.50"\t9.TP_NAMES="3,1"\t',
        'bob\t-\t1.CREDIT="0.00"\t1.UID="2"\t13.DATE="2025-08-01"\t13.TP_NAME="Home"\t3._SUM2="0.00"\t',
    ]


def test_migration_exports_standalone_services(snapshot):
    ann = {
        "uid": 1,
        "bill_id": 1,
        "house_id": 1,
        "tariff_code": 5,
        "fio": "Ann Lee",
        "email": "---",
        "mobile": "\0x",
    }
    services = rows(
        "kind code title price_e10 bundled_in",
        *[
            ("service", 1, "Mail", 0, [5]),
            ("service", 2, "Cloud", 125 * 10**9, []),
            ("service", 3, "Fax", 0, None),
        ],
    )
    source = snapshot(
        subscribers=[
            ann | {"contract": "K-1", "created": 86_400},
            {"uid": 2, "tariff_code": 99},
        ],
        service_logins=rows(
            "login_id uid login passwd ip",
            (1, 1, " ann", "0", 1),
            (2, 1, "tv", "pin", None),
            (3, 2, "bob", "pw", -1),
        ),
        bills=rows("bill_id rest_e10 debit_e10 credit_e10", (1, 10**10, 5 * 10**7, 0)),
        tariff_links=rows(
            "link_id uid service_code enabled is_deleted next_charge",
            *((n, 1, n, 1, 0, datetime(2025, 7, n)) for n in (1, 2, 3)),
        ),
        attribute_values=rows(
            "line_id uid attr_code field_value",
            (1, 1, 14, "AB"),
            (2, 1, 13, "12"),
            (3, 1, 17, "01.02.31"),
        ),
        houses=rows("house_id street_code building district_code", (1, 30, "12а", 4)),
        dictionaries=[
            *services,
            {"kind": "street", "code": 30, "title": "Садова", "ref_code": 3},
            *codes("city", {3: "Київ"}),
            *codes("district", {4: "North"}),
            *codes("tariff", {5: "Home"}),
        ],
    )
    assert [
        line
        for _, line in collect_sorted_rows(
            migrations.migrate_with_standalone_services(source.spark, source)
        )
    ] == [
        'ann\txxxx\t1.ACTIVATE="2025-06-01"\t11.IPTV_LOGIN="tv"\t11.IPTV_PASSWORD="pin"\t12.TP_ID="2"\t'
        '12.TP_NAME="Cloud"\t12.TP_SUM="12.50"\t3.ADDRESS_BUILD="12а"\t3.ADDRESS_STREET="Садова"\t3.CITY="Київ"\t'
        '3.CONTRACT_DATE="1970-01-02"\t3.CONTRACT_ID="K-1"\t3.FIO="Ann Lee"\t3.PASPORT_DATE="1931-02-01"\t'
        '3.PASPORT_NUM="AB12"\t3._REGION="North"\t4.IP="0.0.0.1"\t4.LOGIN=" ann"\t4.TP_NUM="5"\t5.SUM="1.01"\t',
        'bob\tpw\t4.IP="255.255.255.255"\t4.LOGIN="bob"\t4.PASSWORD="pw"\t',
    ]


def test_publish_writes_only_changes_and_is_idempotent(spark, snapshot, tmp_path):
    inventory = feed("devices", "sw1\t10.0.0.1\t0011.22aa.bbcc", "sw2\t10.0.0.1")
    source = snapshot(
        subscribers=rows("uid login", (1, "ann"), (2, "bob")),
        bills=rows("bill_id uid deposit", (10, 1, None), (11, 1, 7), (20, 2, 3)),
        devices=rows(
            "device_id device_name ip mac", (1, "sw1", "10.0.0.1", "00:11:22:aa:bb:cc")
        ),
        file_lines=feed("balances", "ann\t7", "bob\tx") + inventory,
    )
    new_device = {
        "MAC": "",
        "NAS_IDENTIFIER": "NAS_2",
        "NAS_IP": "10.0.0.1",
        "NAS_NAME": "sw2",
    }
    expected_journal = [
        ("bills", "10", "deposit", "update", None, "7.000000"),
        *(
            ("nas", "devices.txt:2", field, "insert", None, value)
            for field, value in new_device.items()
        ),
    ]
    for dry_run in (True, False, False):
        assert (
            collect_sorted_rows(
                publishing.publish_target_changes(
                    spark, source, tmp_path, dry_run=dry_run
                )
            )
            == expected_journal
        )
        assert any(tmp_path.iterdir()) != dry_run
    target = Output(spark, tmp_path)
    report = read_latest_report(tmp_path)
    assert (report["staged_deposits"], report["staged_devices"]) == (0, 0)
    assert collect_sorted_rows(
        publishing.read_published_bills(target).select("bill_id", "deposit")
    ) == [(10, 7), (11, 7), (20, 3)]
    assert collect_sorted_rows(
        target.table("nas").read().select("NAS_NAME", "device_id")
    ) == [("sw1", 1), ("sw2", None)]

    connection = duckdb.connect()
    connection.execute("CREATE TABLE bills (id, deposit) AS VALUES (1, 5), (2, 6)")
    connection.execute(
        "CREATE TABLE staged_deposits (id, deposit) AS VALUES (2, 9), (3, 9)"
    )
    connection.execute(report["statement"])
    assert connection.execute("FROM bills ORDER BY id").fetchall() == [(1, 5), (2, 9)]


def test_publish_from_directories_writes_only_changed_bills(spark, snapshot, tmp_path):
    source = snapshot(
        subscribers=rows("uid login", (1, "ann"), (2, "bob")),
        bills=rows(
            "bill_id uid deposit agreement",
            (10, 1, 5, "A"),
            (20, 2, 3, "B"),
            (30, None, 1, "C"),
        ),
    )
    target = Output(spark, tmp_path / "target")
    devices_dir = write_files(tmp_path / "devices", {"d.txt": "sw\t10.0.0.1"})
    for day, text in enumerate(["ann\t6\r\nbob\t4\r\n", "ann\t5\nbob\t4\n"]):
        balances_dir = write_files(tmp_path / f"day{day}", {"b.txt": text})
        journal_df = publishing.publish_target_changes(
            spark,
            source,
            target.path,
            balances_dir=balances_dir,
            devices_dir=devices_dir,
        )
    assert collect_sorted_rows(
        spark.read.parquet(target.table("bills").current_paths()[-1]).select("bill_id")
    ) == [(10,)]
    bills_df = publishing.read_published_bills(target)
    assert bills_df.columns == source["bills"].columns
    assert collect_sorted_rows(bills_df.select("bill_id", "deposit", "agreement")) == [
        (10, 5, "A"),
        (20, 4, "B"),
        (30, 1, "C"),
    ]
    changes_df = journal_df.filter("field IN ('deposit', 'NAS_NAME')").select(
        "row_key", "new_value"
    )
    assert collect_sorted_rows(changes_df) == [
        ("10", "5.000000"),
        ("10", "6.000000"),
        ("20", "4.000000"),
        ("d.txt:1", "sw"),
    ]


def test_fee_overdraws_only_when_balance_becomes_negative(spark, snapshot):
    next_day = NOON + timedelta(days=1)
    entries = rows(
        "pay_id uid type_code amount paid_at",
        *[(9, 1, 3, 10, NOON)] * 2,
        (2, 1, 1, -10, next_day),
        *[(3, 1, 2, -1, next_day)] * 2,
        (4, 1, 9, -2, next_day),
        (5, 1, 3, 100, None),
        (6, 2, 1, -4, NOON),
        (7, None, 1, -4, NOON),
    )
    fees_df = ledger.fees_with_prior_balance(spark, snapshot(ledger=entries))
    expected = [(2, 10, 10, False), (3, 1, 0, True), (4, 2, -1, False), (6, 4, 0, True)]
    assert (
        collect_sorted_rows(fees_df.select("pay_id", "fee", "last_deposit", "overdrew"))
        == expected
    )


def test_clustering_matches_identifiers_transitively_and_ignores_placeholders(
    spark, snapshot
):
    subscribers = rows(
        "uid email mobile passport_series passport_no",
        (8, " Ann@example.org", None, None, None),
        (5, "ann@example.org", "+1 (555) 010-01", None, None),
        (7, None, "155501001", "A1", "23"),
        (3, "none@example.org", "0000000", "A1", "23"),
        (1, "none@example.org", "0000000", "A", "123"),
        (2, "155501001", "555010", "B", "000"),
        (4, None, "555010", "B", "000"),
    )
    clusters_df = linkage.cluster_duplicate_subscribers(
        spark, snapshot(subscribers=subscribers)
    )
    assert collect_sorted_rows(clusters_df) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 4),
        (4, 4, 1),
        (5, 3, 4),
        (7, 3, 4),
        (8, 3, 4),
    ]
