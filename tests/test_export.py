"""Tests for the shared export's files, options and reports. All logins and passwords are synthetic."""

from __future__ import annotations

from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.errors import AnalysisException

from billferry import Options, Output, Records, Source, Wave, migrate
from billferry.migration import EmptyExportError
from billferry.plans import migrations
from tests.odd_snapshot import LOGINS
from tests.support import read_latest_report, run_query, rows_of, text_of, write_files


@pytest.fixture
def export(spark, frame, tmp_path):
    """Return a function that exports (login, password, fields) records through a test-only profile."""

    def run_export(*records, **options):
        df = frame("login string, password string, fields map<string,string>", *records)
        source = Source.frames(spark, people=df).with_feed(
            "tariff_map", options.pop("tariff_map", None)
        )
        return migrate(
            lambda tables, _: Records.from_map(tables["people"], "fields"),
            source,
            tmp_path,
            Options(**options),
        )

    return run_export


def read_export(migration):
    return text_of(migration.report["path"])


def test_fields_are_sorted_cleaned_and_omitted_when_empty(export):
    fields = {
        "3.FIO": 'NULL "ANNULLED"\tx',
        "11.TP_NAME": "TV",
        "1.REGISTRATION": "5.3.2021 x",
        "1.EXPIRE": "5.3.2021",
        "1.CREDIT": "none",
        "1.DISABLE": "-1",
        "3.COMMENTS": "a\r\n\r\nb",
        "3._cel_phone": "1",
        "3._CEL_PHONE": "2",
        "4.IP": "0",
        "4.CID": "NULL",
        "5.SUM": "0.00",
    }
    assert read_export(export(("ann", "0", fields))) == (
        'ann\t-\t1.EXPIRE="5.3.2021"\t1.REGISTRATION="2021-03-05"\t11.TP_NAME="TV"\t3.COMMENTS="a b"\t'
        '3.FIO=" "ANNULLED" x"\t3._CEL_PHONE="2"\t3._cel_phone="1"\t5.SUM="0.00"\t\n'
    )


def test_records_may_have_any_number_of_fields(export):
    keys = sorted(f"3._FIELD_{i}" for i in range(2_001))
    migration = export(
        ("ann", "pw", dict.fromkeys(keys[::-1], "x")), ("bob", "pw", None)
    )
    assert (
        read_export(migration)
        == "ann\tpw\t" + "".join(f'{key}="x"\t' for key in keys) + "\nbob\tpw\t\n"
    )


def test_records_without_fields(export):
    assert read_export(export(("ann", "pw", {}))) == "ann\tpw\t\n"


def test_part_files_are_globally_sorted_by_login_bytes(export, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    logins = ["9", "10", "a", "B", "я", "ａ", "😀", *(f"user{i}" for i in range(50))]
    migration = export(*((login, "pw", {}) for login in logins))
    assert len(list(Path(migration.report["path"]).glob("part-*"))) > 1
    assert read_export(migration) == "".join(
        f"{login}\tpw\t\n" for login in sorted(logins, key=str.encode)
    )


def test_layout_independent_options_are_applied(export, tmp_path):
    migration = export(
        (
            "17",
            "pw",
            {"4.TP_ID": "7", "3.PHONE": "1", "3.ADDRESS_FULL": "Main st 12/5"},
        ),
        (
            "bob",
            "pw",
            {"4.TP_ID": "107", "1.UID": "5", "1.GID": "3", "3.ADDRESS_FULL": "Main"},
        ),
        overrides={"1.GID": "1000"},
        skip_fields=["3.PHONE", "PASSWORD"],
        key_as_uid=True,
        remap_tariffs=True,
        tariff_map=write_files(
            tmp_path / "map", {"map.txt": "7=1\r\n107=9\r\n7=107\r\n107=\r\n"}
        ),
        address_delimiters=(" ", "/"),
        skip_errors=True,
        extra_items=["5.STATUS=5"],
    )
    line_suffix = "SKIP_ERRORS=1\t4.INTERNET_SKIP_FEE=1\t9.SKIP_FEE\t5.STATUS=5\t\n"
    assert read_export(migration) == (
        '17\tpw\t1.GID="1000"\t1.UID="17"\t3.ADDRESS_STREET="Main st"\t3.ADDRESS_BUILD="12"\t3.ADDRESS_FLAT="5"\t'
        f'4.TP_ID="107"\t{line_suffix}'
        f'bob\tpw\t1.GID="1000"\t1.UID="5"\t3.ADDRESS_STREET="Main"\t4.TP_ID="107"\t{line_suffix}'
    )


def test_legacy_charset_is_decoded_once(spark, frame, tmp_path):
    df = frame(
        "login string, password string, address binary",
        ("ann", "pw", "Садова 1/2".encode("cp1251")),
    )
    options = Options(legacy_charset=True, address_delimiters=(" ", "/"))
    migration = migrate(
        lambda *_: Records(df, {"3.ADDRESS_FULL": "address"}),
        Source.frames(spark),
        tmp_path,
        options,
    )
    assert '3.ADDRESS_STREET="Садова"' in read_export(migration)


def test_unsafe_passwords_are_rejected_and_not_leaked(spark, export, tmp_path):
    migration = export(("ann", "a\tb", {}), ("bob", "pw", {}), ("cat", "a\n", {}))
    assert read_export(migration) == "bob\tpw\t\n"
    assert sorted(rows_of(Output(spark, tmp_path).table("rejected").read())) == [
        ("ann", "ann", "password_unsafe"),
        ("cat", "cat", "password_unsafe"),
    ]
    assert read_latest_report(tmp_path) == {
        "records": 1,
        "rejected": 2,
        "path": migration.report["path"],
    }


def test_rerun_overwrites_previous_output(spark, export, tmp_path):
    export(("ann", "a\tb", {}), ("bob", "pw", {}))
    export(("cat", "pw", {}))
    output = Output(spark, tmp_path)
    assert rows_of(output.text("import").read()) == [("cat\tpw\t",)]
    assert output.table("rejected").read().isEmpty()


def test_failed_rerun_preserves_previous_output(spark, export, tmp_path):
    export(("ann", "pw", {}))
    with pytest.raises(EmptyExportError):
        export(fail_on_empty=True)
    output = Output(spark, tmp_path)
    assert (
        output.table("records").read().count()
        == output.text("import").read().count()
        == 1
    )


def test_empty_input_is_an_error(spark, empty_data, tmp_path):
    with pytest.raises(EmptyExportError):
        migrations.export_import_lines(spark, empty_data, tmp_path)
    assert read_latest_report(tmp_path)["error"] == "no input records"
    assert not (tmp_path / "import").exists()


def test_html_files_form_one_table(export, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [
        ("bob", None, {"3.FIO": "<b>&NULL"}),
        ("ann", "NULL", {"3.BIRTH_DATE": "1.2.2000"}),
    ]
    migration = export(
        *records, html=True, html_preamble="<!-- trial -->", default_password="none"
    )
    assert read_export(migration).startswith("<!-- trial --><table")
    assert [
        [cell.text for cell in row]
        for row in ElementTree.fromstring(read_export(migration))
    ] == [
        ["LOGIN", "PASSWORD", "3.BIRTH_DATE", "3.FIO"],
        ["ann", "NULL", "2000-02-01", None],
        ["bob", "none", None, "<b>&"],
    ]
    assert migration.report["records"] == 2


@pytest.mark.parametrize("partitions", ["1", "12"])
def test_html_rows_are_sorted_and_numbered_by_key(export, configure, partitions):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": partitions,
        }
    )
    logins = [f"u{i * 37 % 101}" for i in range(101)]
    records = [
        (login, "pw", {"3.COMMENTS": "line\n" * (index % 17)})
        for index, login in enumerate(logins)
    ]
    migration = export(*records, html=True)
    assert [row[0].text for row in ElementTree.fromstring(read_export(migration))] == [
        "LOGIN",
        *sorted(logins),
    ]
    row_numbers, html_rows = zip(*sorted(rows_of(migration.printed)), strict=True)
    assert row_numbers == tuple(range(102))
    assert read_export(migration) == "\n".join(
        ['<table border="1">', *html_rows, "</table>\n"]
    )


def test_wave_and_limit_filter_accounts(spark, small_data):
    wave_df = migrations.migrate_id_keyed(
        spark, small_data, options=Options(wave=Wave(uids=(8, 11), groups=(404,)))
    )
    assert sorted(rows_of(wave_df.select("position", "record_key"))) == [
        (1, "10"),
        (2, "11"),
        (3, "8"),
        (4, "9"),
    ]
    assert (
        migrations.migrate_vouchers(spark, small_data, options=Options(limit=3)).count()
        == 3
    )


def test_wave_filter_applies_to_all_profiles(spark, odd_data):
    fields_df = migrations.migrate_by_profile(
        spark, odd_data, options=Options(wave=Wave(logins=LOGINS[-20:]))
    )
    logins = rows_of(
        fields_df.filter("field = 'LOGIN'").select("profile", "field_value")
    )
    assert {profile for profile, _ in logins} == set(migrations.SITE_PROFILES)
    assert {login for _, login in logins} <= set(LOGINS[-20:])


def test_export_is_partitioned_sorted_and_counted_per_origin(spark, odd_data, tmp_path):
    migrations.migrate_status_tables(spark, odd_data, tmp_path)
    report = read_latest_report(tmp_path)
    assert set(report["records_per_file"]) == {"active", "blocked", "deleted", "frozen"}
    for origin, count in report["records_per_file"].items():
        lines = text_of(f"{report['path']}/origin={origin}").split("\n")[:-1]
        logins = [line.split("\t")[0].encode() for line in lines]
        assert (len(logins), logins) == (count, sorted(logins))

    migrations.migrate_status_tables(
        spark, odd_data, tmp_path, Options(origin="frozen")
    )
    assert read_latest_report(tmp_path)["records_per_file"] == {
        "frozen": report["records_per_file"]["frozen"]
    }


@pytest.mark.parametrize(
    ("broken", "error"),
    [
        ("no_such_profile", ValueError),
        (
            lambda source, _: Records(source["bills"], {"5.SUM": "gone"}),
            AnalysisException,
        ),
    ],
)
def test_invalid_profile_fails_before_writing_output(
    spark, small_data, tmp_path, broken, error
):
    with pytest.raises(error):
        migrations.migrate_by_profile(
            spark,
            small_data,
            tmp_path,
            profiles={"sound": "by_login", "broken": broken},
        )
    assert not list(tmp_path.iterdir())


def test_dropped_contracts_are_listed_with_reasons(spark, odd_data, tmp_path):
    migrated_df = migrations.migrate_child_logins(spark, odd_data, tmp_path)
    dropped_df = Output(spark, tmp_path).table("dropped").read()
    assert dropped_df.columns == ["uid", "login", "reason"]
    assert {row.reason for row in dropped_df.collect()} <= {
        "missing",
        "nul",
        "range",
        "superseded",
    }
    all_uids = run_query(
        odd_data, "SELECT uid FROM subscribers ORDER BY uid"
    ).fetchall()
    assert (
        sorted(rows_of(migrated_df.select("uid").union(dropped_df.select("uid"))))
        == all_uids
    )
