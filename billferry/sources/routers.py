"""Parse router text listings of dial-in users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.network import DOTTED_QUAD
from billferry.sources.text import FILE_ORDER

#  7   ;;; flat 12
_HEADER_PATTERN = r"(?s)\A *(\d{1,9}) +;;; +([^ ].*)\z"
#      ann   pppoe   any text or none   home   10.0.0.7
_DETAILS_PATTERN = rf"(?s)\A +(\w+) +(\w+)( (?:.* )?)(\w+) +({DOTTED_QUAD}) *\z"


def _extract_matching_lines(lines: DataFrame, pattern: str, *columns: str) -> DataFrame:
    groups = [
        F.trim(F.regexp_extract("line", pattern, index)).alias(name)
        for index, name in enumerate(columns, 1)
    ]
    return lines.filter(F.col("line").rlike(pattern)).select(*FILE_ORDER, *groups)


def parse_router_entries(lines: DataFrame) -> DataFrame:
    """Return one row per header line followed by a details line. Disabled and incomplete entries are skipped.

    The lines are joined on file name and line number, so a listing of any size can be parsed in parallel.
    """
    headers = _extract_matching_lines(
        lines, _HEADER_PATTERN, "entry_no", "remark"
    ).withColumn("entry_no", F.col("entry_no").cast("bigint"))
    details = _extract_matching_lines(
        lines, _DETAILS_PATTERN, "login", "service", "password", "profile", "ip"
    )
    return headers.join(
        details.withColumn("line_no", F.col("line_no") - 1), list(FILE_ORDER)
    )
