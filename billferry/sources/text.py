"""Read text files with line numbers. Several jobs depend on ordering by file name, then line number."""

from __future__ import annotations

import re
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billferry.functions.codecs import from_cp1251
from billferry.workspace import Folder, materialize

FILE_ORDER = ("file_name", "line_no")

# Split on LF only: by default, Spark also treats a lone CR as a line separator.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Hidden files that contain no input data: checksums and commit protocol markers.
_MARKER_FILE_PATTERN = re.compile(r"\..*\.crc|_SUCCESS|_(?:started|committed)_\w+")


class HiddenInputError(ValueError):
    """Raised when Spark would skip input files because their names mark them as hidden."""


def check_no_hidden_inputs(spark: SparkSession, path: str) -> None:
    """Raise an error listing any input files or directories under ``path`` that start with ``_`` or ``.``."""
    folder, glob_prefix = Folder(spark, path), ""
    matches = (
        [folder.path]
        if folder.is_file() and PurePosixPath(path).name[0] in "_."
        else []
    )
    while folder.has_match(f"{glob_prefix}*"):
        matches, glob_prefix = (
            matches + folder.matching(f"{glob_prefix}[_.]*"),
            f"{glob_prefix}*/",
        )
    if hidden := [
        entry
        for entry in matches
        if not _MARKER_FILE_PATTERN.fullmatch(PurePosixPath(entry).name)
    ]:
        raise HiddenInputError(
            f"Spark can't read names that start with '_' or '.'; rename these in {path}: {hidden}"
        )


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each line's source file path and block offset to a batch or streaming text scan."""
    return df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS raw_line",
    )


def with_row_order(lines: DataFrame) -> DataFrame:
    """Add an ordering id to the unshuffled output of :func:`with_file_metadata`. Materialize the result before use."""
    return lines.withColumn("place", F.monotonically_increasing_id())


def assign_line_numbers(lines: DataFrame, base_path: str) -> DataFrame:
    """Convert the materialized output of :func:`with_row_order` to (file_name, line_no, raw_line).

    Large files are split into blocks and read in parallel. A line's number is its position within its block
    plus the line count of the file's preceding blocks. File names are relative to ``base_path``.
    """
    line_count = F.count("*")
    preceding_lines = (
        F.sum(line_count).over(Window.partitionBy("path").orderBy("block")) - line_count
    )
    root = Folder(lines.sparkSession, base_path).uri_path()
    relative_path = F.regexp_replace("path", rf"\A(?:.*?\Q{root}/\E|.*/)", "")
    block_offsets = lines.groupBy("path", "block").agg(
        (preceding_lines + 1 - F.min("place")).alias("shift"),
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
    )
    return lines.join(block_offsets, ["path", "block"]).selectExpr(
        "file_name", "place + shift AS line_no", "raw_line"
    )


def read_lines(spark: SparkSession, path: str, *, cp1251: bool = False) -> DataFrame:
    """Read a UTF-8 or CP1251 text file, or all files under a directory, as (file_name, line_no, raw_line)."""
    check_no_hidden_inputs(spark, path)
    lines = with_row_order(
        with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(str(path)))
    )
    return assign_line_numbers(
        materialize(
            lines.withColumn("raw_line", from_cp1251("raw_line")) if cp1251 else lines
        ),
        path,
    )


def strip_carriage_return(lines: DataFrame) -> DataFrame:
    """Convert ``raw_line`` to ``line``, stripping a trailing CR so that LF and CRLF files read the same."""
    line_expr = r"IF(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line) AS line"
    return lines.selectExpr(*FILE_ORDER, line_expr)
