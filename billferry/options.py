"""Migration configuration options."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

# The planned cutover time. Jobs take it as an argument and never read the system clock.
CUTOVER_TIME = datetime(2025, 6, 1)

# The time of the trial import before the cutover.
TRIAL_IMPORT_TIME = datetime(2025, 1, 1)

KEY_PHRASE_ENV_VAR = "BILLFERRY_KEY_PHRASE"


def require_key_phrase(key_phrase: str | None) -> str:
    """Return the password decryption phrase from the argument or the environment; raise if neither is set."""
    resolved_phrase = key_phrase or os.environ.get(KEY_PHRASE_ENV_VAR)
    if not resolved_phrase:
        raise ValueError(
            f"Passwords are encrypted: pass key_phrase or set {KEY_PHRASE_ENV_VAR}."
        )
    return resolved_phrase


@dataclass(frozen=True)
class Wave:
    """Filters that select the accounts to migrate together. Only the first one set, in field order, applies.

    The export fails if the layout has no column for the filter, such as ids in a text file.
    """

    uids: tuple[int, int] | None = None
    logins: Sequence[str] = ()
    except_groups: Sequence[int] = ()
    groups: Sequence[int] = ()


@dataclass(frozen=True)
class Options:
    """Source and output settings. A profile ignores options that don't apply to its layout.

    Attributes:
        wave: The accounts to export; all by default.
        login_like: Per-service profiles: a SQL LIKE pattern for the account's login.
        tariffs: Per-service profiles: the tariff codes to export.
        limit: Export only the first N records, for a trial import.
        origin: Status-table profiles: the single table to export; all by default.
        as_of: The time that separates past from future assignments and charges.
        zone: The time zone used to convert epoch seconds to dates.
        key_phrase: Decrypts passwords; see :func:`require_key_phrase`. It is never printed.
        default_password: The fallback used when a layout requires a password and has none.
        file_fields: The field key of each cell of a delimited file; '' skips a cell.
        separator: The regular expression that separates the cells of a delimited file.
        exchange_rate: The rate applied to amounts in a delimited file, if positive.
        attribute_fields: Maps attribute codes to field keys, replacing the profile's own mapping.
        group_priority: The candidates for the main group, highest priority first.
        mail_domain: The target system's domain id for new mailboxes.
        ignore_case: Join on names and logins case-insensitively, as MySQL usually does.
        overrides: Maps field keys to constants that override the value in every record.
        skip_fields: Field keys to exclude, applied after the overrides.
        key_as_uid: Copy the record key into a blank ``1.UID``.
        remap_tariffs: Translate ``4.TP_ID`` through the source's 'tariff_map' feed.
        legacy_charset: Decode the source's columns from CP1251, except login and password.
        keep_carriage_returns: Preserve a bare CR, for input in which only LF ends a line.
        address_delimiters: Two patterns that split ``3.ADDRESS_FULL`` into street, building, flat.
        skip_errors: Append the flags that make the importer skip errors and fees.
        extra_items: Items to append verbatim to every line, such as ``5.STATUS=5``.
        html: Write a human-readable HTML table instead of the import file.
        html_preamble: Text to insert before the HTML table.
        fail_on_empty: Raise if there is nothing to export, instead of only reporting the error.
    """

    wave: Wave = Wave()
    login_like: str | None = None
    tariffs: Sequence[int] = ()
    limit: int | None = None
    origin: str | None = None

    as_of: datetime = CUTOVER_TIME
    zone: str = "UTC"
    key_phrase: str | None = field(default=None, repr=False)
    default_password: str = field(default="xxxx", repr=False)
    file_fields: Sequence[str] = ()
    separator: str = "\t"
    exchange_rate: Decimal = Decimal(0)
    attribute_fields: Mapping[int, str] | None = None
    group_priority: Sequence[int] = (2, 7, 5, 6)
    mail_domain: int = 1
    ignore_case: bool = False

    overrides: Mapping[str, str] = field(default_factory=dict)
    skip_fields: Sequence[str] = ()
    key_as_uid: bool = False
    remap_tariffs: bool = False
    legacy_charset: bool = False
    keep_carriage_returns: bool = False
    address_delimiters: tuple[str, str] | None = None
    skip_errors: bool = False
    extra_items: Sequence[str] = ()
    html: bool = False
    html_preamble: str = ""
    fail_on_empty: bool = False


DEFAULT_OPTIONS = Options()
