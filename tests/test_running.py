"""Tests for the CLI and the shared checkpoint directory. All credentials are fake."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from unittest.mock import MagicMock

import pytest

from billferry import Database, Options, Output, cli
from billferry.plans import migrations
from billferry.plans.loads import load_devices
from billferry.sinks.target import UPDATE_DEPOSITS_SQL
from billferry.workspace import materialize, new_work_path
from tests.support import read_latest_report, rows_of, text_of, write_files

DATABASE = Database("jdbc:postgresql://db.invalid/old", {"password": "made-up"})


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(subcommand, name, config_toml):
        (tmp_path / "move.toml").write_text(
            f'out_dir = "{tmp_path}/out"\n{config_toml}'
        )
        cli.main([subcommand, name, str(tmp_path / "move.toml")])
        return read_latest_report(tmp_path / "out")

    return run_cli


def test_help_describes_profiles_and_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "  native.vouchers: Hotspot vouchers" in help_text
    assert "  sync_balances: Overwrite the deposit" in help_text


def test_export_command(command, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"branch.txt": "ann;Іва;2,5\n".encode("cp1251")}
    )
    config_toml = f"""
        source.feeds.subscribers = {{ folder = "{input_dir}", cp1251 = true }}
        [options]
        file_fields = ["LOGIN", "3.FIO", "5.SUM"]
        separator = ";"
        exchange_rate = 0.1
        overrides = {{ "1.GID" = "9" }}
    """
    report = command("export", "delimited_file", config_toml)
    assert text_of(report["path"]) == 'ann\t-\t1.GID="9"\t3.FIO="Іва"\t5.SUM="0.25"\t\n'


@pytest.mark.parametrize(
    ("options", "limit"), [("", None), ("[options]", None), ("[options]\nlimit = 5", 5)]
)
def test_job_preserves_default_options_and_uses_current_time(
    command, small_data, monkeypatch, options, limit
):
    migrate_spy = MagicMock(wraps=migrations.migrate)
    monkeypatch.setattr(migrations, "migrate", migrate_spy)
    monkeypatch.setattr(cli, "_now", lambda: datetime(2030, 1, 2))
    command("job", "migrate_passwordless", f'source.folder = "{small_data}"\n{options}')
    expected = Options(
        skip_errors=True, as_of=datetime(2030, 1, 2), fail_on_empty=True, limit=limit
    )
    assert migrate_spy.call_args.args[-1] == expected


@pytest.fixture
def target(monkeypatch):
    """Replace the target database with an in-memory fake and return its tables by name."""
    tables = {}

    def fake_write(_, rows, table, replace):
        tables[table] = rows if replace else tables[table].unionByName(rows)

    monkeypatch.setattr(Database, "read", lambda _, __, table: tables[table])
    monkeypatch.setattr(Database, "write", fake_write)
    return tables


def test_only_changed_deposits_are_published(
    spark, command, small_data, target, tmp_path
):
    report = command(
        "job",
        "sync_balances",
        f'source.folder = "{small_data}"\npublish.url = "{DATABASE.url}"',
    )
    changed_df = (
        Output(spark, tmp_path / "out")
        .table("result")
        .read()
        .filter("changed")
        .select("bill_id", "deposit")
    )
    assert sorted(rows_of(target["staged_deposits"])) == sorted(rows_of(changed_df))
    assert 0 < changed_df.count() < report["result"]
    assert report["statements_to_run"] == [UPDATE_DEPOSITS_SQL]


def test_publishing_devices_is_idempotent(spark, frame, command, small_data, target):
    target["nas"] = frame(
        "NAS_NAME string, NAS_IP string, MAC string, NAS_IDENTIFIER string"
    )
    expected_df = load_devices(spark, small_data, dry_run=True).drop(
        "file_name", "line_no"
    )
    for _ in range(2):
        command(
            "job",
            "load_devices",
            f'source.folder = "{small_data}"\npublish.url = "{DATABASE.url}"',
        )
    assert Counter(rows_of(target["nas"])) == Counter(rows_of(expected_df)) != Counter()


def test_job_publishes_only_rows_missing_from_target(
    spark, frame, command, small_data, tmp_path, target
):
    target["payments"] = frame(
        "uid bigint, bill_id bigint, sum decimal(20,6), date timestamp_ntz, ext_id string",
        {},
    )
    config_toml = f'source.folder = "{small_data}"\narguments.passes = 1\npublish.url = "{DATABASE.url}"'
    for _ in range(2):
        report = command("job", "load_payments", config_toml)
        assert target["payments"].count() - 1 == report["result"] > 0
    assert (
        Output(spark, tmp_path / "out").table("result").read().count()
        == report["result"]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(mock_spark, "scratch")
