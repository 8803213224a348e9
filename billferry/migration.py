"""The source-to-export pipeline: run a profile, apply the shared options, write the output and report."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.codecs import from_cp1251
from billferry.functions.text import default_if_blank, null_if_blank
from billferry.operators.joins import lookup
from billferry.options import DEFAULT_OPTIONS, Options
from billferry.profiles import Profile, resolve_profile
from billferry.records import Records
from billferry.sinks import Output
from billferry.sinks.html_table import render_html_document, render_html_rows
from billferry.sinks.import_file import (
    format_import_line,
    is_exportable,
    find_unexportable_records,
)
from billferry.sources import Source
from billferry.sources.delimited import tariff_map
from billferry.workspace import run_concurrently

TARIFF_FIELD = "4.TP_ID"
UID_FIELD = "1.UID"


class EmptyExportError(RuntimeError):
    """Raised when the profile produces no records to export."""


@dataclass(frozen=True)
class Migration:
    """The result of a completed export.

    Attributes:
        records: The records, as read back from the output's ``records`` table.
        printed: The rendered output: (login, line) for the import file, or (row_no, html) for the HTML table.
        report: The output ``path``, the number of ``records`` written and the row count of each finding.
    """

    records: Records
    printed: DataFrame
    report: Mapping[str, Any]

    @property
    def rows(self) -> DataFrame:
        """The records' typed rows."""
        return self.records.rows


def remap_tariffs(records: Records, mapping: DataFrame) -> Records:
    """Remap ``4.TP_ID`` non-transitively using (old, new) pairs, and add ``new_tariff`` (null if unmapped)."""
    old_tariff = null_if_blank(records.text_of(TARIFF_FIELD))
    rows = lookup(records.rows, mapping, old_tariff, "old", new_tariff="new")
    return replace(records, rows=rows).with_fields(
        {TARIFF_FIELD: F.coalesce("new_tariff", old_tariff)}
    )


def build_records(
    profile: str | Profile, source: Source, options: Options = DEFAULT_OPTIONS
) -> Records:
    """Run a profile and apply the options shared by all layouts, without writing output.

    Raises if the profile name is unknown or the source is missing a column.
    """
    records = resolve_profile(profile)(source, options)
    if options.limit is not None:
        records = replace(
            records, rows=records.rows.orderBy(records.key).limit(options.limit)
        )
    if options.legacy_charset:
        records = records.map_free_text(from_cp1251)
    records = records.with_fields(
        {key: F.lit(value) for key, value in options.overrides.items()}
    )
    if options.key_as_uid:
        current_uid = records.text_of(UID_FIELD)
        key = F.col(records.key)
        records = records.with_fields(
            {
                UID_FIELD: (
                    key if current_uid is None else default_if_blank(current_uid, key)
                )
            }
        )
    records = records.without_fields(options.skip_fields)
    if options.remap_tariffs and records.text_of(TARIFF_FIELD) is not None:
        records = remap_tariffs(records, tariff_map(source.feed("tariff_map")))
    return records.checked()


def _write_html(
    records: Records, output: Output, options: Options
) -> tuple[DataFrame, dict[str, Any]]:
    actions = {
        "rows": lambda: render_html_rows(records, options),
        "path": lambda: output.text("html")
        .replace(render_html_document(records, options))
        .path,
    }
    results = run_concurrently(output.spark, actions)
    return results.pop("rows"), results


def _write_import_file(
    records: Records, output: Output, options: Options
) -> tuple[DataFrame, dict[str, Any]]:
    rows = records.rows.filter(is_exportable(options))
    files = output.text("import")
    partition_cols = [records.split_by] if records.split_by else []
    lines = rows.orderBy(*records.order).select(
        *partition_cols, format_import_line(records, options)
    )
    actions = {
        "path": lambda: files.replace(lines, records.split_by).path,
        "rejected": lambda: output.table("rejected")
        .replace(find_unexportable_records(records, options))
        .rows,
    }
    if partition_cols:
        actions["records_per_file"] = lambda: dict(
            rows.groupBy(*partition_cols).count().collect()
        )
    metrics = run_concurrently(output.spark, actions)
    return (
        files.read().select(F.substring_index("line", "\t", 1).alias("login"), "line"),
        metrics,
    )


def export(
    records: Records, output: Output, options: Options = DEFAULT_OPTIONS
) -> Migration:
    """Write the records, their findings and the import file, overwriting any previous run.

    The records are materialized first, so the profile's joins run once and the file and rejected rows stay
    consistent with them even if the source is live. All outputs are committed together, so a failed run
    changes nothing.
    """
    with output.all_or_nothing() as transaction:
        metrics: dict[str, Any] = transaction.replace_all(
            {"records": records.rows, **records.findings}
        )
        if not metrics["records"]:
            metrics["error"] = "no input records"
            if options.fail_on_empty:
                raise EmptyExportError(output.report(**metrics)["error"])

        stored = replace(records, rows=transaction.table("records").read())
        rendered, file_metrics = (_write_html if options.html else _write_import_file)(
            stored, transaction, options
        )
    metrics["records"] -= file_metrics.get("rejected", 0)
    return Migration(stored, rendered, output.report(**metrics, **file_metrics))


def migrate(
    profile: str | Profile,
    source: Source,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> Migration:
    """Export a source using a named built-in profile or a custom profile."""
    return export(
        build_records(profile, source, options), Output(source.spark, out_dir), options
    )
