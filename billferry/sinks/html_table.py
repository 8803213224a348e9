"""Render records as a dense HTML table for manual review before the import."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.functions.dates import normalize_date
from billferry.functions.text import drop_null_word, default_if_blank, null_if_blank
from billferry.operators.ordered import number_rows
from billferry.options import DEFAULT_OPTIONS, Options
from billferry.records import Records
from billferry.sinks.import_file import is_date_field

# Escape the ampersand first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def _escape_html(text: Column) -> Column:
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _literal_row(spark: SparkSession, markup: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.lit(markup).alias("html"))


def _render_row(tag: str, values: Column) -> Column:
    cells = F.array_join(F.transform(values, _escape_html), f"</{tag}><{tag}>", "")
    return F.concat(F.lit(f"<tr><{tag}>"), cells, F.lit(f"</{tag}></tr>")).alias("html")


def _format_value(key: Column, text: Column) -> Column:
    return F.when(
        is_date_field(key), normalize_date(null_if_blank(text), "export")
    ).otherwise(text)


def _field_keys(records: Records) -> Column:
    """Return a sorted array of the distinct field keys across all records."""
    static_keys = F.lit(sorted(records.fields)).cast("array<string>")
    if records.loose_fields is None:
        return static_keys
    dynamic_keys_df = records.rows.select(
        F.explode(F.map_keys(records.loose_fields)).alias("key")
    )
    return dynamic_keys_df.agg(
        F.sort_array(F.array_union(F.collect_set("key"), static_keys))
    ).scalar()


def _render_header(records: Records) -> DataFrame:
    keys_df = _literal_row(records.rows.sparkSession, "").withColumn(
        "_keys", _field_keys(records)
    )
    return keys_df.select(
        _render_row("th", F.concat(F.lit(["LOGIN", "PASSWORD"]), "_keys"))
    )


def _render_body(
    df: DataFrame, records: Records, options: Options, *extra_columns: str
) -> DataFrame:
    """Return ``extra_columns`` and the rendered ``html`` for ``df``, a sorted or numbered ``records.rows``."""
    field_map = F.map_zip_with(
        F.map_from_arrays("_keys", "_keys"),
        records.text_map(),
        lambda k, _, v: _format_value(k, v),
    )
    credentials = F.array(
        "login", default_if_blank("password", options.default_password)
    )
    cells = F.concat(credentials, F.transform(F.map_values(field_map), drop_null_word))
    return df.withColumn("_keys", _field_keys(records)).select(
        *extra_columns, _render_row("td", cells)
    )


def render_html_rows(records: Records, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Return (row_no, html) with the header as row 0, followed by one row per record in key order.

    Each row has a cell for every field found in any record. Only the sort keys are sorted and
    materialized for row numbering; the fields are evaluated lazily.
    """
    keyed_df = records.rows.withColumn("_order", F.struct(*records.order))
    numbered_df = keyed_df.join(
        number_rows(keyed_df.select("_order"), ["_order"], "_row_no"), "_order"
    )
    header_df = _render_header(records).selectExpr("0L AS row_no", "html")
    return header_df.union(_render_body(numbered_df, records, options, "_row_no"))


def render_html_document(
    records: Records, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the ordered lines of an HTML table. Union preserves input order, so the records are sorted only once."""
    spark = records.rows.sparkSession
    opening_df = _literal_row(spark, f'{options.html_preamble}<table border="1">')
    body_df = _render_body(records.rows.orderBy(*records.order), records, options)
    return (
        opening_df.union(_render_header(records))
        .union(body_df)
        .union(_literal_row(spark, "</table>"))
    )
