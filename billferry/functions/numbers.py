"""Parse and convert monetary amounts, speeds and bitmasks. Amounts are always exact decimals, never floats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from billferry.functions.text import ColumnOrName, as_column, remove_substring

MONEY_TYPE = "decimal(20,6)"
MONEY_TOTAL_TYPE = "decimal(38,6)"
CURRENCY_SUFFIX = " Грн."

_PLAIN_DECIMAL = r"\A-?\d{1,14}(?:\.\d{1,6})?\z"
_WIDE_INTEGER = "decimal(20,0)"
_FIXED_POINT_UNIT = Decimal("1e-10")
_MBIT_PER_KBIT = 1 / Decimal(1024)


def parse_plain_amount(text: ColumnOrName) -> Column:
    """Parse an amount with an optional minus, 1-14 digits and up to six decimal places. Return null otherwise."""
    text = as_column(text)
    return F.when(text.rlike(_PLAIN_DECIMAL), text).cast(MONEY_TYPE)


def normalize_decimal_separator(text: ColumnOrName) -> Column:
    """Replace decimal commas with decimal points."""
    return F.replace(text, F.lit(","), F.lit("."))


def localized_amount(text: ColumnOrName, suffix: str = CURRENCY_SUFFIX) -> Column:
    """Parse a localized amount such as '12,50 Грн.'. Return null if it is malformed."""
    return parse_plain_amount(
        normalize_decimal_separator(remove_substring(text, suffix))
    )


def fixed_point_amount(scaled: ColumnOrName) -> Column:
    """Convert a fixed-point amount scaled by 10^10 to two decimal places, rounding half away from zero."""
    unrounded = as_column(scaled).cast("decimal(22,0)") * F.lit(_FIXED_POINT_UNIT)
    return F.round(unrounded, 2).cast("decimal(20,2)")


def fixed_point_balance(
    opening_balance: ColumnOrName, debit: ColumnOrName, credit: ColumnOrName
) -> Column:
    """Compute ``opening_balance + debit - credit`` from fixed-point amounts. The sum may exceed 64 bits."""
    opening_balance, debit, credit = (
        as_column(term).cast(_WIDE_INTEGER) for term in (opening_balance, debit, credit)
    )
    return fixed_point_amount(opening_balance + debit - credit)


def exchange(amount: ColumnOrName, rate: Decimal) -> Column:
    """Apply an exchange rate, rounding to six decimal places. A non-positive rate is ignored."""
    amount = as_column(amount)
    return (amount * F.lit(rate) if rate > 0 else amount).cast(MONEY_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of a group's amounts, or 0 if it has none."""
    return zero_if_null(F.sum(amount))


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0 and cast to ``MONEY_TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_text(amount: ColumnOrName) -> Column:
    """Format an amount with at least two decimal places, trimming any further trailing zeros."""
    return F.regexp_replace(
        as_column(amount).cast(MONEY_TOTAL_TYPE).cast("string"), r"0{1,4}\z", ""
    )


def megabits(kilobits: ColumnOrName) -> Column:
    """Convert kbit/s to Mbit/s with four decimal places. Non-positive rates mean unlimited and become null."""
    kilobits = as_column(kilobits)
    unrounded = F.when(kilobits > 0, kilobits).cast(_WIDE_INTEGER) * F.lit(
        _MBIT_PER_KBIT
    )
    return unrounded.cast("decimal(24,4)")


def typed_speed(text: ColumnOrName) -> Column:
    """Extract the number from a speed such as '2,5 Mb', as a string with a decimal point and no dashes."""
    return F.translate(F.substring_index(text, " ", 1), ",-", ".")


def set_bits(mask: ColumnOrName) -> Column:
    """Return the 1-based positions of set bits in descending order, or null if the mask is not positive."""
    mask = as_column(mask)
    positions = F.sequence(F.length(F.bin(mask)), F.lit(1))
    return F.when(
        mask > 0, F.filter(positions, lambda bit: F.getbit(mask, bit - 1) == 1)
    )


def join_with_commas(numbers: ColumnOrName) -> Column:
    """Format an array of numbers as a comma-separated string such as '4,3,1'."""
    return F.array_join(as_column(numbers).cast("array<string>"), ",")
