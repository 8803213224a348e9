"""Serialize records to the target's import format: login, password and sparse KEY="value" cells."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.functions.dates import normalize_date
from billferry.functions.people import split_address
from billferry.functions.text import (
    TSV_DELIMITERS,
    contains_delimiters,
    drop_null_word,
    is_present,
    default_if_blank,
    or_empty,
    replace_delimiters,
    single_line_comment,
)
from billferry.options import DEFAULT_OPTIONS, Options
from billferry.records import Records

NO_PASSWORD = "-"

# Flags that tell the importer to continue on errors and charge no fees for the import.
SKIP_ERROR_ITEMS = ("SKIP_ERRORS=1", "4.INTERNET_SKIP_FEE=1", "9.SKIP_FEE")

_DATE_KEY_PATTERN = "DATE|REGISTRATION"

# Maps field key patterns to formatting rules; the first match applies.
# Fields that the importer parses as numbers are written only if the entire value matches the expected format.
_FIELD_FORMAT_RULES: dict[str, Callable[[Column], Column]] = {
    r"^(?:1\.CREDIT|5\.SUM)$": lambda text: F.regexp_extract(text, r"(?s)\A\D*\d.*", 0),
    r"^1\.DISABLE$": lambda text: F.regexp_extract(text, r"\A\d+\z", 0),
    _DATE_KEY_PATTERN: lambda text: normalize_date(text, "export"),
    "COMMENTS": single_line_comment,
}

_FULL_ADDRESS = "3.ADDRESS_FULL"
_ADDRESS_PIECES = {
    "3.ADDRESS_STREET": "street",
    "3.ADDRESS_BUILD": "building",
    "3.ADDRESS_FLAT": "flat",
}


def is_date_field(key: Column) -> Column:
    """Return whether the importer expects a yyyy-mm-dd date in this field."""
    return key.rlike(_DATE_KEY_PATTERN)


def _line_break_chars(options: Options) -> str:
    return (
        TSV_DELIMITERS.replace("\r", "")
        if options.keep_carriage_returns
        else TSV_DELIMITERS
    )


def _sanitize_value(text: Column, options: Options) -> Column:
    # Nearly all values are clean, and four substring checks are far cheaper than two replacements.
    is_dirty = reduce(
        or_, (text.contains(token) for token in (*_line_break_chars(options), "NULL"))
    )
    return F.when(
        is_dirty, drop_null_word(replace_delimiters(text, _line_break_chars(options)))
    ).otherwise(text)


def _format_cell(key: Column, value: Column) -> Column:
    return F.when(is_present(value), F.concat(key, F.lit('="'), value, F.lit('"')))


def _address_cells(address: Column, options: Options) -> list[tuple[str, Column]]:
    components = split_address(
        _sanitize_value(address, options), *options.address_delimiters
    )
    return [(key, components[name]) for key, name in _ADDRESS_PIECES.items()]


def _static_field_arrays(records: Records, options: Options) -> tuple[Column, Column]:
    """Build key and value arrays for static fields, selecting each formatting rule on the driver."""
    cells = []
    for key, text in records.texts().items():
        if key == _FULL_ADDRESS and options.address_delimiters:
            cells += _address_cells(text, options)
        else:
            cells.append(
                (
                    key,
                    next(
                        (
                            rule(text)
                            for pattern, rule in _FIELD_FORMAT_RULES.items()
                            if re.search(pattern, key)
                        ),
                        text,
                    ),
                )
            )
    return F.lit([key for key, _ in cells]), F.array(*(value for _, value in cells))


def _dynamic_field_arrays(records: Records, options: Options) -> tuple[Column, Column]:
    """Build key and value arrays for records with dynamic fields, selecting formatting rules per row."""

    def build_entry(key: Column | str, value: Column) -> Column:
        return F.struct(F.lit(key).alias("key"), value.alias("value"))

    def build_cells(field: Column) -> Column:
        value = field.value
        for pattern, rule in reversed(_FIELD_FORMAT_RULES.items()):
            value = F.when(field.key.rlike(pattern), rule(field.value)).otherwise(value)
        if not options.address_delimiters:
            return F.array(build_entry(field.key, value))
        address_entries = F.array(
            *(build_entry(*cell) for cell in _address_cells(field.value, options))
        )
        return F.when(field.key == _FULL_ADDRESS, address_entries).otherwise(
            F.array(build_entry(field.key, value))
        )

    cells = F.flatten(
        F.transform(F.sort_array(F.map_entries(records.text_map())), build_cells)
    )
    return cells["key"], cells["value"]


def format_import_line(records: Records, options: Options = DEFAULT_OPTIONS) -> Column:
    """Format each record as a ``line`` of tab-terminated items, with cells in key byte order and blanks omitted.

    The shared rules are applied to all values as a single array. Repeating them per field would make
    the generated code for wide schemas too large for the JVM to compile.
    """
    keys, values = (
        _static_field_arrays if records.loose_fields is None else _dynamic_field_arrays
    )(records, options)
    cells = F.zip_with(
        keys,
        F.transform(values, lambda value: _sanitize_value(value, options)),
        _format_cell,
    )
    suffix = F.lit(
        "\t".join(
            [
                *(SKIP_ERROR_ITEMS if options.skip_errors else ()),
                *options.extra_items,
                "",
            ]
        )
    )
    return F.concat_ws(
        "\t",
        or_empty("login"),
        default_if_blank("password", NO_PASSWORD),
        cells,
        suffix,
    ).alias("line")


def is_exportable(options: Options = DEFAULT_OPTIONS) -> Column:
    """Return whether the record can be exported, meaning its password contains no delimiters.

    Other values are sanitized, but altering a password would lock the subscriber out.
    """
    return ~contains_delimiters("password", _line_break_chars(options))


def find_unexportable_records(
    records: Records, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return (record_key, login, *traced_by, reason) for records whose password contains a delimiter."""
    rejected_df = records.rows.filter(~is_exportable(options))
    return rejected_df.selectExpr(
        f"{records.key} AS record_key",
        "login",
        *records.traced_by,
        "'password_unsafe' AS reason",
    )
