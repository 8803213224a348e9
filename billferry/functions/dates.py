"""Parse manually entered dates and epoch seconds. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from billferry.functions.text import ColumnOrName, as_column, remove_substring

ZERO_DATE = "0000-00-00"

# For each date rule, the accepted patterns and the replacements that convert them to yyyy-mm-dd.
# Patterns must match the entire value. They do not check that the date is a valid calendar date.
_DATE_FORMATS = {
    "file": {r"(\d\d)[.-](\d\d)[.-](\d{4})": "$3-$2-$1"},
    "export": {
        r"(\d{4}-\d\d-\d\d).*": "$1",
        r"(\d\d)\.(\d\d)\.(\d{4}).*": "$3-$2-$1",
        r"(\d\d)\.(\d)\.(\d{4}).*": "$3-0$2-$1",
        r"(\d)\.(\d\d)\.(\d{4}).*": "$3-$2-0$1",
        r"(\d)\.(\d)\.(\d{4}).*": "$3-0$2-0$1",
    },
    "passport": {
        r"(\d{4}-\d\d-\d\d)": "$1",
        r"(\d\d)\.(\d\d)\.(\d{4})": "$3-$2-$1",
        r"(\d\d)\.(\d\d)\.([0-2]\d|30)": "20$3-$2-$1",
        r"(\d\d)\.(\d\d)\.(\d\d)": "19$3-$2-$1",
    },
    "card": {r".*?(\d\d)\.(\d\d)\.(\d{4}).*": "$3-$2-$1"},
    "expiry": {r"(\d\d)\.(\d\d)\.(\d{4})": "$3-$2-$1"},
}
_FIXED_FALLBACKS = {"card": ZERO_DATE, "expiry": None}
DATE_RULES = tuple(_DATE_FORMATS)

_DAY = 86_400

# Epoch seconds for the start of year 1 and the end of year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def _anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A(?:{pattern})\z"


def _reformat_date(value: Column, rule: str) -> Column:
    for pattern, replacement in _DATE_FORMATS[rule].items():
        value = F.regexp_replace(value, _anchor_pattern(pattern), replacement)
    return value


def _reformat_date_or_null(value: Column, rule: str) -> Column:
    return F.when(
        value.rlike(_anchor_pattern("|".join(_DATE_FORMATS[rule]))),
        _reformat_date(value, rule),
    )


def expiry_date(value: ColumnOrName) -> Column:
    """Parse dd.mm.yyyy as a date, ignoring spaces. Return null for invalid dates and 01.01.0001."""
    iso_date = _reformat_date_or_null(remove_substring(value, " "), "expiry")
    return F.when(iso_date > "0001-01-01", iso_date).try_cast("date")


def read_date(value: ColumnOrName, rule: str) -> Column:
    """Reformat a date string as yyyy-mm-dd, or return null if it doesn't match the rule."""
    if rule == "expiry":
        return expiry_date(value).cast("string")
    return _reformat_date_or_null(as_column(value), rule)


def fallback(value: ColumnOrName, rule: str) -> Column:
    """Return the rule's fallback for an unparseable date. Most rules return the input unchanged."""
    return (
        F.lit(_FIXED_FALLBACKS[rule]).cast("string")
        if rule in _FIXED_FALLBACKS
        else as_column(value)
    )


def normalize_date(value: ColumnOrName, rule: str) -> Column:
    """Reformat a date like :func:`read_date`, using the rule's :func:`fallback` for unparseable values."""
    if rule in _FIXED_FALLBACKS:
        return F.coalesce(read_date(value, rule), fallback(value, rule))
    return _reformat_date(as_column(value), rule)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _local_seconds(seconds: ColumnOrName, zone: str) -> Column:
    """Shift epoch seconds by the zone's UTC offset. Return null outside local years 1 to 9999."""
    seconds = as_column(seconds)
    if zone != "UTC":
        in_range_seconds = F.when(
            seconds.between(_FIRST_SECOND - _DAY, _LAST_SECOND + _DAY), seconds
        )
        seconds = F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(in_range_seconds), zone)
        )
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)


def epoch_time(seconds: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert epoch seconds to a local timestamp in ``zone``. Return null outside local years 1 to 9999."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + _local_seconds(
        seconds, zone
    ).cast("interval second")


def epoch_date(seconds: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the date part of :func:`epoch_time`."""
    return F.date_from_unix_date(
        F.floor(_local_seconds(seconds, zone) / _DAY).cast("int")
    )


def period_bound(
    seconds: ColumnOrName, zone: str = "UTC", *, keep_zero: bool = False
) -> Column:
    """Format the start or end of a billing period as yyyy-mm-dd, or 0000-00-00 if it is unbounded.

    Null always means unbounded. So does 0, unless ``keep_zero`` is set for sources where it means the Unix epoch.
    """
    seconds = as_column(seconds)
    is_set = seconds.isNotNull() if keep_zero else seconds != 0
    return F.when(is_set, epoch_date(seconds, zone).cast("string")).otherwise(ZERO_DATE)


def format_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-mm-dd for reports, or 'unknown' if it is null."""
    return F.coalesce(F.to_date(timestamp).cast("string"), F.lit("unknown"))


def format_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-mm for reports, or 'unknown' if it is null."""
    return F.substring_index(format_day(timestamp), "-", 2)


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, which is cheaper to group by than a formatted string."""
    return F.trunc(F.to_date(timestamp), "month")
