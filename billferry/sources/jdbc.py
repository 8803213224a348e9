"""JDBC access to MySQL, PostgreSQL, SQL Server, Firebird, or any other database with a JDBC driver."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Hashes are taken modulo a prime to keep their sum small while still using their high-order bits.
_PRIME = 1_000_003


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax for integer hashes, modulo and identifier quoting."""

    value_hash: str | None = None
    remainder: str = "MOD({}, {})"
    quote: str = '"'

    def quoted(self, name: str) -> str:
        """Quote a column name so that reserved words and mixed case are safe to use."""
        return f"{self.quote}{name.replace(self.quote, 2 * self.quote)}{self.quote}"

    def predicates(self, columns: Sequence[str], num_partitions: int) -> list[str]:
        """Build predicates that assign each row to exactly one partition, even with nulls or negative hashes."""
        column_hashes = (
            self.remainder.format(self.value_hash.format(column), _PRIME)
            for column in columns
        )
        combined_hash = " + ".join(
            f"{weight} * COALESCE(ABS({expr}), 0)"
            for weight, expr in enumerate(column_hashes, 1)
        )
        partition_expr = self.remainder.format(
            self.remainder.format(combined_hash, _PRIME), num_partitions
        )
        return [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(num_partitions)
        ]


_MYSQL = Dialect("CRC32({})", quote="`")
_FIREBIRD = Dialect("HASH({})")

# Keyed by subprotocol, the part of the URL that follows 'jdbc:'.
DIALECTS = {
    "firebird": _FIREBIRD,
    "firebirdsql": _FIREBIRD,
    "mariadb": _MYSQL,
    "mysql": _MYSQL,
    "postgresql": Dialect("HASHTEXT(CAST({} AS TEXT))"),
    "sqlserver": Dialect(
        "CHECKSUM(HASHBYTES('MD5', CONCAT('', {})))", remainder="(({}) % {})"
    ),
}


@dataclass(frozen=True)
class Database:
    """A JDBC connection. Its driver must be on Spark's classpath.

    Tables are read in parallel unless listed in ``one_task``. By default, a table is hash-partitioned on its
    first column. Each task runs in its own transaction, so use immutable columns to partition a table that is
    still receiving writes. The ``advise_table_splits`` job recommends these settings.

    Attributes:
        url: The JDBC URL.
        properties: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        split_by: Maps a table name to a numeric or date column for equal-width range partitioning. Suits
            evenly distributed ids and lets the database use an index. String columns are hash-partitioned.
        hash_by: Maps a table name to its hash partitioning columns. Suits string keys and clustered ids;
            if the data is skewed toward one value, add a column that distinguishes those rows.
            Each task causes a full table scan in the database.
        one_task: Tables small enough to be read as a single partition.
        value_hash: SQL template for an integer hash of the value ``{}``, for databases not in :data:`DIALECTS`.
        connections: Maximum number of connections per read or write.
        batch_rows: Number of rows fetched or inserted per database round trip.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    batch_rows: int = 10_000
    hash_by: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    one_task: Collection[str] = ()
    value_hash: str | None = None

    def __post_init__(self) -> None:
        configured_tables = [*self.split_by, *self.hash_by, *set(self.one_task)]
        if duplicates := sorted(
            {table for table in configured_tables if configured_tables.count(table) > 1}
        ):
            raise ValueError(
                f"List each of {duplicates} under only one of split_by, hash_by and one_task."
            )
        if self.connections < 1:
            raise ValueError("A read or write needs one connection at least.")

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "url": self.url,
            "fetchsize": self.batch_rows,
            "preferTimestampNTZ": True,
            **self.properties,
        }
        return spark.read.format("jdbc").options(**options)

    def _read_by_hash(
        self, spark: SparkSession, table: str, columns: str | Sequence[str] = ()
    ) -> DataFrame:
        dialect = DIALECTS.get(
            self.url.removeprefix("jdbc:").partition(":")[0].lower(), Dialect()
        )
        dialect = replace(dialect, value_hash=self.value_hash or dialect.value_hash)
        if dialect.value_hash is None:
            raise ValueError(
                f"Can't split {table}: give value_hash, a numeric split_by, or list it under one_task."
            )
        columns = columns or dialect.quoted(
            self._reader(spark).load(dbtable=table).columns[0]
        )
        predicates = dialect.predicates(
            [columns] if isinstance(columns, str) else columns, self.connections
        )
        return self._reader(spark).jdbc(self.url, table, predicates=predicates)

    def _read_by_ranges(
        self, spark: SparkSession, table: str, column: str
    ) -> DataFrame:
        bounds_query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = self._reader(spark).load(query=bounds_query).first()
        if lower_bound == upper_bound:
            return self._read_by_hash(spark, table)
        if isinstance(lower_bound, str):
            return self._read_by_hash(spark, table, column)
        options = {
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": self.connections,
        }
        return self._reader(spark).load(
            dbtable=table, partitionColumn=column, **options
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table with predicate pushdown and column pruning."""
        if table in self.one_task:
            return self._reader(spark).load(dbtable=table)
        if table in self.split_by:
            return self._read_by_ranges(spark, table, self.split_by[table])
        return self._read_by_hash(spark, table, self.hash_by.get(table, ()))

    def write(self, df: DataFrame, table: str, *, replace: bool = False) -> None:
        """Append rows in batches. With ``replace``, truncate the table first, preserving its definition."""
        options = {
            "url": self.url,
            "batchsize": self.batch_rows,
            "numPartitions": self.connections,
            **self.properties,
        }
        df.write.save(
            format="jdbc",
            mode="overwrite" if replace else "append",
            dbtable=table,
            truncate=True,
            **options,
        )
