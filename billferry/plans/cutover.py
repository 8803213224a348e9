"""Jobs that shorten the cutover: migration wave planning and incremental export since a trial import."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.migration import migrate
from billferry.operators.graph import with_component
from billferry.operators.ordered import number_rows
from billferry.operators.skew import salted_join
from billferry.options import DEFAULT_OPTIONS, TRIAL_IMPORT_TIME, Options
from billferry.sinks import Output
from billferry.sources import Data, Source
from billferry.workspace import run_concurrently


def _build_billing_edges(source: Source) -> DataFrame:
    """Return (high, low) edges linking each account to its paying company and main bill's owner, if they exist."""
    subscribers = source["subscribers"]
    bill_owners = subscribers.join(
        source["bills"].selectExpr("bill_id", "uid AS other"), "bill_id"
    )
    edges = subscribers.selectExpr("uid", "nullif(company_id, 0) AS other").union(
        bill_owners.select("uid", "other")
    )
    valid_edges = edges.filter("uid != other").join(
        subscribers.selectExpr("uid AS other"), "other", "left_semi"
    )
    return valid_edges.selectExpr(
        "greatest(uid, other) AS high", "least(uid, other) AS low"
    )


def plan_migration_waves(spark: SparkSession, data: Data, waves: int = 4) -> DataFrame:
    """Assign accounts to waves of roughly equal size, keeping accounts with shared billing together.

    A bill can exist in only one system at a time, so accounts linked transitively by a paying company or
    a main bill must migrate together. Each connected component is a ``unit``, identified by its lowest uid.
    Returns (uid, unit, unit_size, wave).
    """
    source = Source.of(spark, data)
    accounts = with_component(
        source["subscribers"].select("uid"), _build_billing_edges(source), "unit"
    )
    numbered = number_rows(accounts, ["unit", "uid"], "place")
    wave = F.expr(f"int((min(place) - 1) * {waves} div {max(numbered.count(), 1)}) + 1")
    units = numbered.groupBy("unit").agg(
        F.count("*").alias("unit_size"), wave.alias("wave")
    )
    return salted_join(numbered, units, "unit", spread_by="uid").select(
        "uid", "unit", "unit_size", "wave"
    )


def _changed_fields() -> Column:
    """List the field keys whose values differ between ``old_line`` and ``line``.

    The second item of a line is its password.
    """
    old_items = F.split("old_line", "\t")
    new_items = F.split("line", "\t")
    old_cells = F.slice(old_items, 3, F.size(old_items))
    new_cells = F.slice(new_items, 3, F.size(new_items))
    changed_cells = F.concat(
        F.array_except(old_cells, new_cells), F.array_except(new_cells, old_cells)
    )
    keys = F.array_distinct(
        F.transform(changed_cells, lambda cell: F.substring_index(cell, "=", 1))
    )
    return F.concat_ws(
        ",", F.sort_array(keys), F.when(old_items[1] != new_items[1], "PASSWORD")
    )


def diff_exports(old_export: DataFrame, new_export: DataFrame) -> DataFrame:
    """Compare two (login, line) exports and return (login, action, changed_fields, line) where they differ."""
    joined = old_export.withColumnRenamed("line", "old_line").join(
        new_export, "login", "full"
    )
    action = (
        F.when(F.isnull("old_line"), "insert")
        .when(F.isnull("line"), "delete")
        .otherwise("update")
    )
    fields = F.when(action == "update", _changed_fields())
    return joined.filter("line IS DISTINCT FROM old_line").select(
        "login", action.alias("action"), fields.alias("changed_fields"), "line"
    )


def export_changed_records(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
    profile: str = "tariff_history",
    trial_time: datetime = TRIAL_IMPORT_TIME,
    trial_data: Data | None = None,
) -> DataFrame:
    """Write an incremental import file of the records inserted or updated since a trial import.

    The login-keyed profile is exported twice: as of ``trial_time`` (from the ``trial_data`` snapshot, if
    provided) and as of the cutover. Deleted records are listed but must be removed manually.
    """
    source = Source.of(spark, data)
    output = Output(spark, out_dir)
    trial_source = Source.of(spark, trial_data or source)
    trial_options = replace(options, as_of=trial_time)
    runs = {
        "trial": partial(
            migrate,
            profile,
            trial_source,
            output.subfolder("trial").path,
            trial_options,
        ),
        "final": partial(
            migrate, profile, source, output.subfolder("final").path, options
        ),
    }
    exports = run_concurrently(spark, runs)
    changes = output.store(
        "changes", diff_exports(exports["trial"].printed, exports["final"].printed)
    )
    write_result = output.text("import").replace(
        changes.dropna(subset=["line"]).orderBy("login").select("line")
    )
    output.report(records=write_result.rows, path=write_result.path)
    return changes
