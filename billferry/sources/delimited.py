"""Parse headerless delimited files by field position. Quotes do not escape separators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.functions.numbers import parse_plain_amount
from billferry.functions.text import (
    ColumnOrName,
    is_present,
    strip_quotes,
    null_if_blank,
    unless_empty,
)
from billferry.operators.picking import last_per_key
from billferry.sources.text import FILE_ORDER

# Fields of a prepaid card file, in order.
CARD_CELLS = (
    "card_number",
    "batch",
    "pin",
    "amount_text",
    "currency",
    "expiry",
    "tariff",
    "used_on",
)


def _require_fields(fields: Sequence[str]) -> None:
    if not any(fields):
        raise ValueError("The file has no header, so its fields must be declared.")


def _split_lines(lines: DataFrame, text_col: ColumnOrName, separator: str) -> DataFrame:
    """Return (file_name, line_no, cells). The explode keeps downstream filters from re-evaluating the split."""
    return lines.select(
        *FILE_ORDER, F.explode(F.array(F.split(text_col, separator))).alias("cells")
    )


def parse_declared_cells(
    lines: DataFrame, fields: Sequence[str], separator: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Split ``line`` on a regex; return the rows, with file name and line number, and a field-to-column mapping.

    One leading and one trailing quote are stripped from each cell. Cells that are undeclared or named ''
    are ignored, and cells with the same name are concatenated. A field is null if its first cell is
    missing once trailing empty cells are removed.
    """
    _require_fields(fields)
    cells_by_field = defaultdict(list)
    for index, field in enumerate(fields):
        if field:
            cells_by_field[field].append(strip_quotes(F.get("cells", index)))
    values = [
        F.concat(first, F.concat_ws("", *rest)) if rest else first
        for first, *rest in cells_by_field.values()
    ]
    trimmed_line = unless_empty(F.regexp_replace("line", rf"(?:{separator})++\z", ""))
    parsed = _split_lines(lines, trimmed_line, separator).select(
        *FILE_ORDER,
        *(value.alias(f"cell_{position}") for position, value in enumerate(values)),
    )
    return parsed, {
        field: F.col(f"cell_{position}")
        for position, field in enumerate(cells_by_field)
    }


def parse_plain_cells(
    lines: DataFrame, columns: Sequence[str], separator: str
) -> DataFrame:
    """Split each non-empty line into ``columns``, preserving quotes. Missing cells are null."""
    _require_fields(columns)
    cells = {name: F.get("cells", index) for index, name in enumerate(columns) if name}
    return (
        _split_lines(lines.filter("line != ''"), "line", separator)
        .withColumns(cells)
        .drop("cells")
    )


def parse_card_lines(lines: DataFrame) -> DataFrame:
    """Parse card files into :data:`CARD_CELLS` and ``amount`` (null if invalid), skipping each file's header."""
    return parse_plain_cells(lines.filter("line_no != 1"), CARD_CELLS, ",").withColumn(
        "amount", parse_plain_amount("amount_text")
    )


def unreadable_amounts(cards: DataFrame) -> DataFrame:
    """Return the location and raw text of card amounts that failed to parse. PINs are excluded."""
    return cards.filter("amount IS NULL").select(*FILE_ORDER, "amount_text")


def parse_balance_lines(lines: DataFrame) -> DataFrame:
    """Parse balance files into (file_name, line_no, login, sum_text, deposit). Invalid deposits are null."""
    columns = ("login", "sum_text")
    unquoted = parse_plain_cells(lines, columns, "\t").withColumns(
        {name: strip_quotes(name) for name in columns}
    )
    return unquoted.filter(is_present("login")).withColumn(
        "deposit", parse_plain_amount("sum_text")
    )


def tariff_map(lines: DataFrame) -> DataFrame:
    """Return (old, new) from the last 'old=new' line for each old id. A blank ``new`` value becomes null."""
    parts = F.split("line", "=", 2)
    pairs = lines.withColumns(
        {"old": F.get(parts, 0), "new": null_if_blank(F.get(parts, 1))}
    )
    return last_per_key(pairs, "old", *FILE_ORDER).select("old", "new")


def parse_import_cells(lines: DataFrame) -> DataFrame:
    """Return (login, field, field_value) for each KEY="value" cell in the (login, line) rows of an import file."""
    items = lines.select(
        "login", F.posexplode(F.split("line", "\t")).alias("position", "item")
    )
    parts = F.split("item", '="', 2)
    value = F.regexp_replace(F.get(parts, 1), r'"\z', "")
    cells = items.filter("position > 1").select(
        "login", F.get(parts, 0).alias("field"), value.alias("field_value")
    )
    return cells.dropna()
