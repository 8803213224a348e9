"""Data sources: Parquet snapshots, JDBC databases and text files."""

from billferry.sources.jdbc import Database
from billferry.sources.source import Source

# A job's input: a Source or the path to a Parquet snapshot directory.
Data = Source | str

__all__ = ["Data", "Database", "Source"]
