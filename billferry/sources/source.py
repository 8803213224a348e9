"""Storage-independent access to a set of named tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.sources.jdbc import Database
from billferry.sources.text import read_lines, strip_carriage_return


class Source:
    """The tables and text feeds of one billing system. Tables are loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = cache(open_table)
        self._feeds: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, data: Source | str) -> Source:
        """Return an existing source unchanged, or create one from a directory of ``<name>.parquet`` tables."""
        if isinstance(data, Source):
            return data
        return cls(spark, lambda name: spark.read.parquet(f"{data}/{name}.parquet"))

    @classmethod
    def database(cls, spark: SparkSession, database: Database) -> Source:
        """Create a source backed by a JDBC database."""
        return cls(spark, lambda name: database.read(spark, name))

    @classmethod
    def frames(cls, spark: SparkSession, /, **tables: DataFrame) -> Source:
        """Create a source from existing DataFrames."""
        return cls(spark, tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def codes(self, kind: str) -> DataFrame:
        """Return one of the snapshot's lookup tables, such as 'tariff' or 'street', unique by ``code``."""
        return self["dictionaries"].filter(F.col("kind") == kind)

    def with_feed(self, feed: str, path: str | None, *, cp1251: bool = False) -> Source:
        """Return a copy that reads ``feed`` from the text files under ``path``, or this source if ``path`` is None."""
        if path is None:
            return self
        source = Source(self.spark, self._open_table)
        source._feeds = {
            **self._feeds,
            feed: read_lines(self.spark, path, cp1251=cp1251),
        }
        return source

    def feed(self, feed: str) -> DataFrame:
        """Return a feed's (file_name, line_no, line) rows from its configured path, falling back to ``file_lines``."""
        lines = (
            self._feeds[feed]
            if feed in self._feeds
            else self["file_lines"].filter(F.col("feed") == feed)
        )
        return strip_carriage_return(lines)
