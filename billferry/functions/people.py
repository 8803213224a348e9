"""Normalize logins, passwords, names, contacts and postal addresses for the target schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billferry.functions.text import (
    ColumnOrName,
    as_column,
    extract_or_null,
    default_if_blank,
    or_empty,
    remove_substring,
    null_if_blank,
)

# Column widths in the target schema, in characters.
LOGIN_WIDTH = 20
NAME_WIDTH = 120
TARIFF_NAME_WIDTH = 60
FLAT_WIDTH = 10

# The abbreviation for "street" that separates city from street in single-line addresses.
STREET_MARKER = r"вул\."


def short_login(login: ColumnOrName) -> Column:
    """Truncate a login to the target column width and lowercase it. Return '' for null."""
    return F.lower(F.substring(or_empty(login), 1, LOGIN_WIDTH))


def truncate_name(name: ColumnOrName) -> Column:
    """Truncate a full name to the target column width."""
    return F.substring(name, 1, NAME_WIDTH)


def password_or_default(password: ColumnOrName, default: str) -> Column:
    """Replace a password that is blank or contains only NUL characters with ``default``."""
    password = as_column(password)
    return F.when(~password.rlike(r"\A(?:0|\x00*)\z"), password).otherwise(default)


def concat_if_both_present(
    first: ColumnOrName, separator: str, second: ColumnOrName
) -> Column:
    """Concatenate two required values, such as passport series and number. Return '' if either is null."""
    return or_empty(F.concat(first, F.lit(separator), second))


def mailbox_name(email: ColumnOrName) -> Column:
    """Extract the local part (up to the last '@') of the first email address, or return the input if there is none."""
    return F.coalesce(extract_or_null(email, r"(?<!\S)(\S+)@"), email)


def split_phone(text: ColumnOrName) -> dict[str, Column]:
    """Split 'landline_mobile' into ``phone``, with commas removed, and an optional ``mobile``."""
    return {
        "phone": remove_substring(F.regexp_replace(text, "(?s)_.+", ""), ","),
        "mobile": extract_or_null(text, "(?s)_(.+)"),
    }


def split_address(address: ColumnOrName, first: str, second: str) -> dict[str, Column]:
    """Split 'street<first>building<second>flat' at the last match of each delimiter pattern.

    Returns ``street``, ``building``, ``flat`` and ``matched``. An unmatched address goes entirely into
    ``street``. Splitting on one delimiter at a time keeps matching linear in the length of the string.
    """
    address = as_column(address)
    second_split_pattern = rf"(?s)\A(.+)(?:{second})"
    first_split_pattern = rf"(?s)\A(.+)(?:{first})(?=.)"
    street_and_building = F.regexp_extract(address, second_split_pattern, 1)
    street = F.regexp_extract(street_and_building, first_split_pattern, 1)
    matched = street != ""
    flat = F.substring(
        F.regexp_replace(address, second_split_pattern, ""), 1, FLAT_WIDTH
    )
    return {
        "street": default_if_blank(street, address),
        "building": F.when(
            matched,
            null_if_blank(
                F.regexp_replace(street_and_building, first_split_pattern, "")
            ),
        ),
        "flat": F.when(matched, null_if_blank(flat)),
        "matched": matched,
    }


def split_city(address: ColumnOrName) -> dict[str, Column]:
    """Split 'city вул. street' into ``city`` and ``street``. Without the marker, ``street`` is the full value."""
    city_prefix_pattern = rf"(?s)\A(.+){STREET_MARKER}(?=.) ?"
    return {
        "city": extract_or_null(address, city_prefix_pattern),
        "street": F.regexp_replace(address, city_prefix_pattern, ""),
    }
