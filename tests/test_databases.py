"""Tests for the JDBC arguments passed to Spark's reader and writer. The credentials are synthetic."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from unittest.mock import MagicMock

import duckdb
import pytest

from billferry import Database, Source
from billferry.plans.staging import advise_table_splits
from billferry.sources.jdbc import DIALECTS
from tests.support import rows_of

DATABASE = Database(
    "jdbc:postgresql://db.invalid/old",
    {"password": "made-up"},
    split_by={"pays": "id"},
    connections=4,
)

# Stubs matching the return type and range of each database's hash function. All propagate nulls, and for one
# login the signed ones return their minimum value, which would overflow ABS.
HASH_FUNCTIONS_SQL = """
    CREATE MACRO CRC32(v) AS CAST(md5_number_lower(CAST(v AS TEXT)) >> 32 AS BIGINT);
    CREATE MACRO HASHTEXT(v) AS CAST(IF(v = 'user1', 0, CRC32(v)) - 2147483648 AS INTEGER);
    CREATE MACRO HASHBYTES(algorithm, v) AS v;
    CREATE MACRO CHECKSUM(v) AS HASHTEXT(v);
    CREATE MACRO HASH(v) AS HASHTEXT(CAST(v AS TEXT)) * 4294967296;
"""

# Skewed data: IDs form two distant clusters with a stride of four, one account has a third of the rows,
# and every key column contains nulls.
CREATE_PAYS_SQL = """
    CREATE TABLE pays AS SELECT
        IF(n % 89 = 0, NULL, 4 * n + IF(n > 5990, 10 ** 15, 0)::BIGINT) AS id,
        IF(n % 97 = 0, NULL, 'user' || n) AS login,
        IF(n % 101 = 0, NULL, IF(n % 3 = 0, 7, n)) AS uid,
        n
    FROM range(6000) AS numbers(n)
"""


def read(database, table="pays", bounds=(5, 900), first_column="id"):
    """Load a table through a mock Spark session and return the mock reader for inspection."""
    mock_spark = MagicMock()
    reader = mock_spark.read.format.return_value.options.return_value
    reader.load.return_value.first.return_value = bounds
    reader.load.return_value.columns = [first_column, "other"]
    loaded_df = Source.database(mock_spark, database)[table]
    assert (
        loaded_df is (reader.jdbc if reader.jdbc.called else reader.load).return_value
    )
    return reader


def predicates(*args, **kwargs):
    return read(*args, **kwargs).jdbc.call_args.kwargs["predicates"]


def test_uniform_ids_use_range_partitioning():
    expected_options = {
        "partitionColumn": "id",
        "lowerBound": "5",
        "upperBound": "900",
        "numPartitions": 4,
    }
    read(DATABASE).load.assert_called_with(dbtable="pays", **expected_options)
    assert "made-up" not in repr(DATABASE)


@pytest.mark.parametrize("columns", ["id", "login", ["uid", "id"], ["login", "login"]])
@pytest.mark.parametrize("dialect", DIALECTS)
def test_hash_predicates_partition_all_rows_evenly(dialect, columns):
    conditions = predicates(
        Database(
            f"jdbc:{dialect}://db.invalid/old",
            hash_by={"pays": columns},
            connections=12,
        )
    )
    conn = duckdb.connect().execute(HASH_FUNCTIONS_SQL + CREATE_PAYS_SQL)
    partitions = [
        conn.execute(f"SELECT n FROM pays WHERE {condition}").fetchall()
        for condition in conditions
    ]
    assert Counter(n for partition in partitions for (n,) in partition) == Counter(
        range(6000)
    )
    assert len(partitions) == 12 and all(
        400 < len(partition) < 650 for partition in partitions
    )


def test_single_partition_read_is_opt_in():
    assert len(predicates(DATABASE, "plans")) == 4
    reader = read(replace(DATABASE, one_task=["plans"]), "plans")
    reader.load.assert_called_once_with(dbtable="plans")
    reader.jdbc.assert_not_called()


@pytest.mark.parametrize(
    ("dialect", "quoted"),
    [("mysql", 'CRC32(`a"``b`)'), ("firebirdsql", 'HASH("a""`b")')],
)
def test_unconfigured_table_is_partitioned_by_first_column(dialect, quoted):
    assert all(
        quoted in condition
        for condition in predicates(
            Database(f"jdbc:{dialect}:old"), first_column='a"`b'
        )
    )


@pytest.mark.parametrize(
    ("bounds", "column"),
    [(("a", "z"), "id"), ((None, None), '"key"'), ((7, 7), '"key"')],
)
def test_unusable_bounds_fall_back_to_hash_partitioning(bounds, column):
    conditions = predicates(DATABASE, bounds=bounds, first_column="key")
    assert len(conditions) == 4 and all(
        f"CAST({column} AS TEXT)" in condition for condition in conditions
    )


def test_unknown_dialect_requires_custom_hash_function():
    oracle_db = Database("jdbc:oracle:thin:reader/made-up@db.invalid")
    with pytest.raises(ValueError, match="value_hash") as exc_info:
        read(oracle_db)
    assert "made-up" not in str(exc_info.value)
    assert (
        'ORA_HASH("id")' in predicates(replace(oracle_db, value_hash="ORA_HASH({})"))[0]
    )


@pytest.mark.parametrize(
    "settings",
    [{"one_task": ["pays"]}, {"hash_by": {"pays": "uid"}}, {"connections": 0}],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        replace(DATABASE, **settings)


def test_partitioning_advice_matches_key_distribution(spark):
    outliers_expr = (
        f"CASE id WHEN 0 THEN {-(2**63)} WHEN 1 THEN {2**63 - 1} ELSE id END"
    )
    cases = {
        "even": ("id - 500", "ranges", 250, 1),
        "clumped": (outliers_expr, "hash", 998, 1),
        "named": ("concat('user', id)", "hash", 1_000, 1),
        "dominated": ("IF(id < 600, NULL, id)", "hash_with_more_columns", 700, 600),
    }
    tables = {
        name: spark.range(1_000).selectExpr(f"{key_expr} AS key")
        for name, (key_expr, *_) in cases.items()
    }
    source = Source.frames(spark, small=spark.range(8), **tables)
    advice_df = advise_table_splits(
        spark, source, ["small", *cases], connections=4, small_rows=8
    )
    expected = [
        ("small", "one_task", 2, 1),
        *((name, *values) for name, (_, *values) in cases.items()),
    ]
    assert sorted(
        rows_of(
            advice_df.select("table_name", "advice", "largest_range", "largest_key")
        )
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("replacing", "mode"), [(False, "append"), (True, "overwrite")]
)
def test_writes_preserve_table_schema(replacing, mode):
    mock_df = MagicMock()
    DATABASE.write(mock_df, "payments", replace=replacing)
    expected_options = {
        "format": "jdbc",
        "mode": mode,
        "dbtable": "payments",
        "truncate": True,
        "numPartitions": 4,
    }
    assert expected_options.items() <= mock_df.write.save.call_args.kwargs.items()
