"""Compare every job that has an exact result with its reference SQL query."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from importlib.resources import files

import pytest

from billferry import plans
from billferry.operators.skew import SKEW_THRESHOLD_SETTING
from billferry.workspace import materialize, run_concurrently
from tests.support import assert_matches_sql

JOBS = plans.all_jobs()
JOBS_WITH_SQL = sorted(
    entry.name.removesuffix(".sql") for entry in files(plans).joinpath("sql").iterdir()
)

# Jobs with special handling for skewed keys.
SKEW_AWARE_JOBS = (
    "allocate_payments_to_charges",
    "build_tariff_periods",
    "cluster_duplicate_subscribers",
    "fees_by_tariff_in_force",
    "fees_with_prior_balance",
    "find_double_payments",
    "load_devices",
    "merge_duplicate_accounts",
    "migrate_service_records",
    "preflight_report",
    "reconcile_payment_load",
    "report_rejected_logins",
    "resolve_parent_chains",
)

# Jobs that iterate, assign row numbers or read back their own output, and so could fail on empty input.
SENSITIVE_TO_EMPTY_INPUT = (
    "advise_table_splits",
    "allocate_payments_to_charges",
    "assign_ip_pools",
    "audit_references",
    "cluster_duplicate_subscribers",
    "export_html_table",
    "load_payments",
    "merge_duplicate_accounts",
    "migrate_delimited_file",
    "migrate_status_tables",
    "remodel_database",
    "renumber_into_target",
    "resolve_parent_chains",
)

# Job arguments that the reference SQL assumes.
JOB_ARGUMENTS = {
    "resume_payment_load": {"runs_until": (datetime(2024, 1, 15, 12), None)}
}


def check(spark, name, data):
    result_df = JOBS[name](spark, data, **JOB_ARGUMENTS.get(name, {}))
    assert_matches_sql(result_df, data, plans.__name__, name)
    return result_df


@pytest.fixture
def written_frames(spark, monkeypatch):
    """Capture every DataFrame written during the test."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_getter = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or original_getter(df)),
    )
    return captured_dfs


def find_slow_operators(dfs):
    physical_plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in dfs
    )
    return [
        node
        for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
        if node in physical_plans
    ]


def test_slow_operators_are_detected_upstream_of_materialization(spark, written_frames):
    materialized_df = materialize(
        spark.range(2).crossJoin(spark.range(2).toDF("other"))
    )
    assert find_slow_operators(written_frames) and not find_slow_operators(
        [materialized_df]
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_and_edge_case_data(
    spark, small_data, odd_data, written_frames, name
):
    results = run_concurrently(
        spark,
        {data: partial(check, spark, name, data) for data in (small_data, odd_data)},
    )
    assert not results[odd_data].isEmpty()
    assert not find_slow_operators([results[odd_data], *written_frames])


@pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
def test_matches_sql_on_skewed_keys_without_auto_broadcast(
    spark, odd_data, configure, name
):
    configure(
        {
            SKEW_THRESHOLD_SETTING: "4",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    check(spark, name, odd_data)


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    check(spark, name, empty_data)
