"""Parse and format IPv4 addresses, netmasks and MAC addresses. IPs are unsigned 32-bit integers stored as bigint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billferry.functions.text import (
    ColumnOrName,
    as_column,
    extract_or_null,
    remove_substring,
    null_if_blank,
)

ZERO_MAC = "00:00:00:00:00:00"
ZERO_IP = "0.0.0.0"
DOTTED_QUAD = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]"
_ADDRESS_SPACE = 1 << 32


def low_32_bits(number: ColumnOrName) -> Column:
    """Return the IPv4 address in the low 32 bits of a signed or unsigned integer."""
    return as_column(number).cast("bigint").bitwiseAND(_ADDRESS_SPACE - 1)


def dotted(number: ColumnOrName) -> Column:
    """Format the low 32 bits of a signed or unsigned integer in dotted-quad notation."""
    number = as_column(number).cast("bigint")
    base, dot = F.lit(256), F.lit(".")
    a, b, c, d = (F.pmod(F.shiftright(number, shift), base) for shift in (24, 16, 8, 0))
    return F.concat(a, dot, b, dot, c, dot, d)


def ip_from_text(text: ColumnOrName) -> Column:
    """Parse a dotted quad as an integer. Return null unless it is exactly four octets from 0 to 255."""
    valid_ip = F.regexp_substr(text, F.lit(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"))
    octets = F.split(valid_ip, r"\.").cast("array<bigint>")
    return F.aggregate(
        octets, F.lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )


def ip_from_bytes(packed: ColumnOrName) -> Column:
    """Read an IPv4 address from the last four bytes of a 16-byte value. Return null for other lengths."""
    ipv4_bytes = F.when(F.length(packed) == 16, F.substring(packed, 13, 4))
    return F.conv(F.hex(ipv4_bytes), 16, 10).cast("bigint")


def prefix_length_to_netmask(prefix_length: ColumnOrName) -> Column:
    """Convert a CIDR prefix length to a netmask. Return null outside 0 to 32."""
    prefix_length = as_column(prefix_length)
    num_addresses = F.call_function("shiftright", F.lit(_ADDRESS_SPACE), prefix_length)
    return F.when(prefix_length.between(0, 32), _ADDRESS_SPACE - num_addresses)


def netmask_to_prefix_length(netmask: ColumnOrName) -> Column:
    """Convert a netmask to a CIDR prefix length. Return null for a non-contiguous mask."""
    prefix_length = F.bit_count(netmask)
    return F.when(
        prefix_length_to_netmask(prefix_length) == as_column(netmask), prefix_length
    )


def extract_first_ipv4(text: ColumnOrName) -> Column:
    """Extract the first dotted quad in a string, or '' if there is none. Octet ranges are not validated."""
    return F.regexp_extract(text, DOTTED_QUAD, 0)


def extract_cidr_netmask(text: ColumnOrName) -> Column:
    """Return the netmask for the '/n' suffix directly after the first dotted quad, or null if there is none."""
    return prefix_length_to_netmask(
        extract_or_null(text, rf"{DOTTED_QUAD}(?:/(\d+))?").try_cast("int")
    )


def format_mac(text: ColumnOrName) -> Column:
    """Format a MAC address with colon separators, preserving case.

    Tries hhhh.hhhh.hhhh, then exactly ten hex digits (missing the leading zeros), then twelve
    consecutive hex digits. If none matches, dots and dashes are replaced with colons.
    """
    text = as_column(text)
    digits = F.coalesce(
        remove_substring(
            F.regexp_substr(text, F.lit(rf"{_HEX}{{4}}\.{_HEX}{{4}}\.{_HEX}{{4}}")), "."
        ),
        F.when(text.rlike(rf"\A{_HEX}{{10}}\z"), F.lpad(text, 12, "0")),
        F.regexp_substr(text, F.lit(f"{_HEX}{{12}}")),
    )
    return F.coalesce(
        F.regexp_replace(digits, r"(..)(?!\z)", "$1:"), F.translate(text, ".-", "::")
    )


def normalize_mac(text: ColumnOrName) -> Column:
    """Apply :func:`format_mac`, defaulting to the all-zero address for blank values."""
    return F.coalesce(format_mac(null_if_blank(text)), F.lit(ZERO_MAC))


def is_colon_mac(text: ColumnOrName) -> Column:
    """Return true if the value is exactly six colon-separated pairs of hex digits."""
    return as_column(text).rlike(rf"\A{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}\z")


def normalize_mac_digits(text: ColumnOrName) -> Column:
    """Normalize a MAC to twelve lowercase hex digits for comparison. Return null if it is invalid or all zeros."""
    return F.lower(
        extract_or_null(
            F.regexp_replace(text, "[:.-]", ""), rf"\A(?!0{{12}})({_HEX}{{12}})\z"
        )
    )
