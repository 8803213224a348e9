"""Test ingestion from directories of text files. All logins, passwords and PINs are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from billferry import Options, Output, Source, migrate
from billferry.plans import files, loads, migrations
from billferry.sources.text import HiddenInputError, read_lines
from tests.support import read_latest_report, rows_of, text_of, write_files

BRANCH_FILE = """\
bob\told\t01.01.2020\t10.0.0.1\tGold\t1,25
\tx\t01.01.2020\t10.0.0.2\tBronze\t2,25
"ann"\t\t05.03.2021\t10.1.2.3/24\tSilver\t12,55
bob\tnew\t07-08-2019\tip 10.0.0.9\tGold\tn/a
"""


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    contents = {
        "big.txt": "".join(f"line {i}\n" for i in range(300)),
        "sub folder/а+б%20.txt": "one\r\n\nlone\rreturn\nno ending",
        "empty.txt": "",
    }
    expected = [
        (name, line_no, line)
        for name, content in contents.items()
        for line_no, line in enumerate(
            content.removesuffix("\n").split("\n") if content else [], 1
        )
    ]
    assert sorted(
        rows_of(read_lines(spark, write_files(tmp_path / "in put", contents)))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "name", ["_north.txt", "deep/er/.north, old.txt", "_north/1.txt"]
)
def test_hidden_input_raises_error_with_path(spark, tmp_path, name):
    input_dir = write_files(
        tmp_path, {"south.txt": "a\n", "_SUCCESS": "", ".gone.txt.crc": ""}
    )
    assert rows_of(read_lines(spark, input_dir)) == [("south.txt", 1, "a")]
    with pytest.raises(HiddenInputError, match=name.removesuffix("/1.txt")):
        read_lines(spark, write_files(tmp_path, {name: "b\n"}))


def test_reads_single_cp1251_file(spark, tmp_path):
    write_files(tmp_path, {"old.txt": "Иван\n".encode("cp1251")})
    assert rows_of(read_lines(spark, tmp_path / "old.txt", cp1251=True)) == [
        ("old.txt", 1, "Иван")
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_converts_subscriber_files_to_import_file(spark, tmp_path, ending):
    input_dir = write_files(
        tmp_path / "in", {"branch.txt": BRANCH_FILE.replace("\n", ending)}
    )
    migrations.migrate_delimited_file(
        spark, Source.frames(spark), tmp_path, feed_dir=input_dir
    )
    assert text_of(read_latest_report(tmp_path)["path"]) == (
        'ann\t-\t3.CONTRACT_DATE="2021-03-05"\t4.IP="10.1.2.3"\t4.NETMASK="255.255.255.0"\t4.TP="Silver"\t'
        '4.TP_NAME="Silver"\t4.TP_NUM="30"\t5.SUM="12.55"\t\n'
        'bob\tnew\t3.CONTRACT_DATE="2019-08-07"\t4.IP="10.0.0.9"\t4.TP="Gold"\t4.TP_NAME="Gold"\t4.TP_NUM="10"\t\n'
    )


def test_applies_custom_fields_separator_and_exchange_rate(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"branch.txt": "12,5;a;ann;skip;b;Lee;Ann\nmuch|x|bob\n"}
    )
    fields = ("5.SUM", "3.COMMENTS", "LOGIN", "", "3.COMMENTS", "F1", "F2")
    options = Options(
        file_fields=fields,
        separator="[;|]",
        exchange_rate=Decimal(2),
        skip_fields=("F1", "F2"),
    )
    migration = migrate(
        "delimited_file",
        Source.frames(spark).with_feed("subscribers", input_dir),
        tmp_path,
        options,
    )
    assert text_of(migration.report["path"]) == (
        'ann\t-\t3.COMMENTS="ab"\t3.FIO="Lee Ann "\t5.SUM="25.00"\t\nbob\t-\t3.COMMENTS="x"\t\n'
    )
    assert migration.report["unreadable_amounts"] == 1


def test_router_entries_never_span_files(spark, tmp_path):
    header = " 0   ;;; flat 12"
    details = "     ann   pppoe   s3 cret   home   10.0.0.7  "
    listings = {
        "a.txt": f"{header}\r\n{details}\r\n{header}\r\n",
        "b.txt": f"{details}\n\n\n{details}\n",
    }
    entries_df = files.parse_router_listings(
        spark, Source.frames(spark), feed_dir=write_files(tmp_path, listings)
    )
    assert rows_of(entries_df) == [
        ("a.txt", 1, 0, "flat 12", "ann", "pppoe", "s3 cret", "home", "10.0.0.7")
    ]


def test_skips_header_of_each_card_file(spark, tmp_path):
    card_files = {
        "1.csv": "header\r\n007,x,0042,25.0,x,31.12.2030,x,01.09.2029\r\n",
        "2.csv": "header\n8,x,1,much\n",
    }
    input_dir = write_files(tmp_path / "in", card_files)
    out_dir = tmp_path / "out"
    expected = [
        ("007", "0042", Decimal(25), "2030-12-31", 1),
        ("8", "1", None, "0000-00-00", 0),
    ]
    for dry_run in (True, False):
        cards_df = loads.load_prepaid_cards(
            spark, Source.frames(spark), out_dir, feed_dir=input_dir, dry_run=dry_run
        )
        assert (
            sorted(
                rows_of(
                    cards_df.select("card_number", "pin", "amount", "expire", "status")
                )
            )
            == expected
        )
        assert out_dir.exists() != dry_run
    assert rows_of(Output(spark, out_dir).table("unreadable_amounts").read()) == [
        ("2.csv", 2, "much")
    ]
