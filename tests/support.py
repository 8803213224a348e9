"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(ddl: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_frame(spark: SparkSession, ddl: str, *rows: tuple | Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def rows_of(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def run_query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, data_dir: str, package: str, name: str) -> None:
    """Assert that a DataFrame matches the result of the job's reference SQL, ignoring row order."""
    reference = run_query(
        data_dir,
        files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8"),
    )
    assert df.columns == [column[0] for column in reference.description]
    expected = Counter(reference.fetchall())
    actual = Counter(rows_of(df))
    missing = sorted(expected - actual, key=repr)
    unexpected = sorted(actual - expected, key=repr)
    assert not (
        missing or unexpected
    ), f"missing {missing[:2]}, surplus {unexpected[:2]}"


def text_of(directory: str | Path) -> str:
    """Return the contents of a directory's part files, concatenated in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(directory).glob("part-*"))
    )


def read_latest_report(out_dir: Path) -> dict:
    return json.loads(
        max((out_dir / "reports").glob("*.json")).read_text(encoding="utf-8")
    )


def write_files(directory: Path, contents: Mapping[str, str | bytes]) -> str:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
