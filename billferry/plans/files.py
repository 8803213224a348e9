"""Parse input files into DataFrames for inspection before export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from billferry.functions.text import unless_empty
from billferry.operators.layouts import derive_from_cells
from billferry.records import unpivot_fields
from billferry.sources import Data, Source
from billferry.sources.delimited import parse_declared_cells
from billferry.sources.routers import parse_router_entries
from billferry.sources.text import FILE_ORDER

DEFAULT_FILE_FIELDS = (
    "LOGIN",
    "PASSWORD",
    "",
    "4.IP",
    "3.COMMENTS",
    "5.SUM",
    "3.COMMENTS",
    "4.NAS_IP",
    "",
    "3._rest",
)

# The multi-value cells of a branch file, and the output column for each field derived from them.
_COMPOUND_FIELDS = (
    "",
    "",
    "",
    "",
    "",
    "",
    "3.CONTRACT_ID",
    "4.NAS_PORT",
    "3.PHONE",
    "F1",
    "F2",
    "F3",
)
_DERIVED_COLUMNS = {
    "3.CONTRACT_ID": "contract",
    "4.NAS_IP": "nas_ip",
    "4.PORT": "nas_port",
    "3.PHONE": "phone",
    "3._cel_phone": "mobile",
    "3.FIO": "fio",
}


def read_declared_cells(
    spark: SparkSession,
    data: Data,
    fields: Sequence[str] = DEFAULT_FILE_FIELDS,
    separator: str = "[\t#]",
    feed_dir: str | None = None,
) -> DataFrame:
    """Parse subscriber files into (file_name, line_no, field, field_value) using the declared field names."""
    lines = (
        Source.of(spark, data).with_feed("subscribers", feed_dir).feed("subscribers")
    )
    df, cells = parse_declared_cells(lines, fields, separator)
    return unpivot_fields(df, FILE_ORDER, cells).filter("field_value IS NOT NULL")


def derive_file_fields(
    spark: SparkSession, data: Data, feed_dir: str | None = None
) -> DataFrame:
    """Extract the contract, switch port, phones and full name from each subscriber line's compound cells."""
    lines = (
        Source.of(spark, data).with_feed("subscribers", feed_dir).feed("subscribers")
    )
    df, cells = parse_declared_cells(lines, _COMPOUND_FIELDS, "\t")
    fields = derive_from_cells(cells)
    return df.select(
        *FILE_ORDER,
        *(
            unless_empty(fields[key]).alias(name)
            for key, name in _DERIVED_COLUMNS.items()
        ),
    )


def parse_router_listings(
    spark: SparkSession, data: Data, feed_dir: str | None = None
) -> DataFrame:
    """Parse subscriber logins from router listings. ``feed_dir`` contains one text file per router."""
    return parse_router_entries(
        Source.of(spark, data).with_feed("routers", feed_dir).feed("routers")
    )
