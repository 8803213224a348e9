"""Clean string columns: blanks, whitespace, placeholder values, quotes and delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Sentinels that legacy billing systems use for missing values, in addition to null.
BLANK_TEXTS = ("", "0")

# Field and line delimiters in a TSV file.
TSV_DELIMITERS = "\t\r\n"

_WORD_CHARACTERS = r"\p{L}0-9_"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_present(value: ColumnOrName) -> Column:
    """Return true for strings other than '' and '0'. Null input returns null, which filters treat as false."""
    return ~as_column(value).isin(*BLANK_TEXTS)


def is_blank(value: ColumnOrName) -> Column:
    """Return true for null, '' and '0'. The result is never null."""
    return or_empty(value).isin(*BLANK_TEXTS)


def null_if_blank(value: ColumnOrName) -> Column:
    """Replace '' and '0' with null."""
    value = as_column(value)
    return F.when(is_present(value), value)


def unless_empty(value: ColumnOrName) -> Column:
    """Replace '' with null."""
    return F.nullif(value, F.lit(""))


def extract_or_null(value: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match. Return null if there is no match or the group is empty."""
    return unless_empty(F.regexp_extract(value, pattern, group))


def default_if_blank(value: ColumnOrName, default: Column | str) -> Column:
    """Replace null, '' and '0' with ``default``, a column or a string literal."""
    return null_if_blank(value).otherwise(default)


def or_empty(value: ColumnOrName) -> Column:
    """Replace null with ''."""
    return F.coalesce(value, F.lit(""))


def concat_keep_empty(separator: str, *values: ColumnOrName) -> Column:
    """Concatenate strings with a separator, treating null as '' to preserve field positions."""
    return F.concat_ws(separator, *map(or_empty, values))


def concat_non_empty(separator: str, *values: ColumnOrName) -> Column:
    """Concatenate strings with a separator, skipping null and ''."""
    return F.concat_ws(separator, *map(unless_empty, values))


def remove_substring(value: ColumnOrName, substring: str) -> Column:
    """Remove every occurrence of a literal substring."""
    return F.replace(value, F.lit(substring))


def remove_whitespace(value: ColumnOrName) -> Column:
    """Remove all ASCII whitespace, including inside the string. Non-breaking spaces are preserved."""
    return F.regexp_replace(value, r"\s+", "")


def strip_quotes(value: ColumnOrName) -> Column:
    """Remove one leading and one trailing single or double quote. The quotes need not be paired."""
    return F.regexp_replace(value, r"""\A['"]|['"]\z""", "")


def contains_delimiters(
    value: ColumnOrName, delimiters: str = TSV_DELIMITERS
) -> Column:
    """Return true if the value contains a delimiter that would corrupt a TSV row (tab, CR or LF by default)."""
    return or_empty(value).rlike(f"[{delimiters}]")


def replace_delimiters(value: ColumnOrName, delimiters: str = TSV_DELIMITERS) -> Column:
    """Replace each delimiter (tab, CR or LF by default) with a space."""
    return F.regexp_replace(value, f"[{delimiters}]", " ")


def single_line_comment(value: ColumnOrName) -> Column:
    """Replace each run of line breaks, and each tab, with a single space."""
    return F.regexp_replace(value, r"[\r\n]+|\t", " ")


def drop_null_word(value: ColumnOrName) -> Column:
    """Remove the standalone word NULL left by earlier dumps. Words such as 'ANNULLED' are preserved."""
    # A lookbehind would see only half of a surrogate pair, so capture the preceding character and restore it.
    value = as_column(value)
    cleaned = F.regexp_replace(
        value, rf"(\A|[^{_WORD_CHARACTERS}])NULL(?![{_WORD_CHARACTERS}])", "$1"
    )
    return F.when(value.contains("NULL"), cleaned).otherwise(value)


def starts_with_nul(value: ColumnOrName) -> Column:
    """Return true if the first character is NUL, which indicates a cleared fixed-width field."""
    return as_column(value).startswith("\0")


def unless_junk(value: ColumnOrName, *, wiped: bool = False) -> Column:
    """Replace strings that contain no letter, ASCII digit or underscore, such as '---', with null.

    If ``wiped`` is true, strings that start with NUL also become null.
    """
    value = as_column(value)
    has_word_char = value.rlike(f"[{_WORD_CHARACTERS}]")
    return F.when(
        has_word_char & ~starts_with_nul(value) if wiped else has_word_char, value
    )


def split_to_columns(
    value: ColumnOrName, separator: str, **positions: int
) -> dict[str, Column]:
    """Split a string on a regex into named columns by 0-based position. Missing positions are null."""
    parts = F.split(value, separator)
    return {name: F.get(parts, position) for name, position in positions.items()}
