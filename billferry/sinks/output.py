"""Versioned storage for a job's output.

Nothing is ever overwritten or deleted. Each write goes to a new numbered directory and becomes visible only
after Spark writes its success marker, so a failed run leaves the previous result active::

    payments/000001-full/              replaces all earlier versions
    payments/000002-more/              appends to the existing data
    payments/000019-from2/             compacts and replaces the versions from 2 onward
    records/000003-full-run5e1f09ab/   visible only once that run has a commit marker under runs/
"""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billferry.operators.id_ranges import SMALL_PAGE_OPTIONS
from billferry.operators.picking import last_per_key
from billferry.sources import Source
from billferry.sources.text import TEXT_OPTIONS
from billferry.workspace import Folder, new_work_path, run_concurrently

log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(
    r"(?P<number>\d+)-(?:(?P<full>full)|more|from(?P<first>\d+))(?:-run(?P<run>\w+))?"
)
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# An append-only table compacts its latest versions when the number of active versions exceeds this threshold.
_MOST_VERSIONS_TO_MERGE = 16


@dataclass(frozen=True)
class WriteResult:
    """The output path and metrics of a completed write. The metrics always include the ``rows`` count."""

    path: str
    figures: Mapping[str, Any]

    @property
    def rows(self) -> int:
        """The number of rows written."""
        return self.figures["rows"]


class VersionedDirectory:
    """The numbered version directories of a table or text dataset. Supports only one writer at a time."""

    def __init__(self, output: Output, name: str) -> None:
        self._output = output
        self._folder = output.folder(name)

    def _versions(self) -> list[re.Match]:
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, self._folder.names()))
        return sorted(matches, key=lambda version: int(version["number"]))

    def _current(self) -> dict[str, int]:
        """Map each active version's path to the first version number it covers, oldest first."""
        active_versions, replaced_from = [], math.inf
        for version in reversed(self._versions()):
            if int(version["number"]) >= replaced_from:
                continue
            if self._folder.holds(f"{version[0]}/_SUCCESS") and self._output.counts_run(
                version["run"]
            ):
                replaced_from = (
                    0 if version["full"] else int(version["first"] or version["number"])
                )
                active_versions.append(
                    (f"{self._folder.path}/{version[0]}", replaced_from)
                )
        return dict(reversed(active_versions))

    def current_paths(self) -> list[str]:
        """Return the paths of the active versions, oldest first."""
        return list(self._current())

    def _require_paths(self) -> list[str]:
        paths = self.current_paths()
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self._folder.path}.")
        return paths

    def _write(
        self,
        df: DataFrame,
        kind: str,
        metrics: Mapping[str, Column],
        **save_options: Any,
    ) -> WriteResult:
        next_version = (
            max((int(version["number"]) for version in self._versions()), default=0) + 1
        )
        path = f"{self._folder.path}/{next_version:06d}-{kind}" + (
            f"-run{self._output.run}" if self._output.run else ""
        )
        observation = Observation()
        metric_exprs = [
            expr.alias(name) for name, expr in {"rows": F.count("*"), **metrics}.items()
        ]
        df.observe(observation, *metric_exprs).write.save(
            path, **_SUCCESS_MARKER_OPTIONS, **save_options
        )
        return WriteResult(path, observation.get)


class TextFiles(VersionedDirectory):
    """UTF-8 text files with one line per row. Part files are numbered in row order."""

    def replace(self, lines: DataFrame, split_by: str | None = None) -> WriteResult:
        """Replace the contents with a single string column, optionally partitioned by ``split_by``."""
        return self._write(lines, "full", {}, format="text", partitionBy=split_by)

    def read(self) -> DataFrame:
        """Read the current contents into a ``line`` column."""
        return (
            self._folder.spark.read.options(**TEXT_OPTIONS)
            .text(self._require_paths())
            .toDF("line")
        )


class StoredTable(VersionedDirectory):
    """A versioned Parquet table. Write methods accept aggregate metrics to observe as keyword arguments."""

    _FORMAT: Mapping[str, str] = {"format": "parquet"}

    def __init__(self, output: Output, name: str) -> None:
        super().__init__(output, name)
        self._written_schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return bool(self.current_paths())

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._folder.spark.read.load(
            paths, format="parquet", schema=self._written_schema
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._scan(self._require_paths())

    def read_if_exists(self) -> DataFrame | None:
        """Read the current snapshot, or return None if nothing has been written."""
        return self.read() if self.exists() else None

    def rows_of(self, result: WriteResult) -> DataFrame:
        """Read the rows stored by a single write."""
        return self._scan([result.path])

    def replace(self, df: DataFrame, **metrics: Column) -> WriteResult:
        """Replace the table's contents with ``df``."""
        self._written_schema = df.schema
        return self._write(df, "full", metrics, **self._FORMAT)

    def append(self, df: DataFrame, **metrics: Column) -> WriteResult:
        """Append ``df``, which must match the table's schema."""
        self._written_schema = df.schema
        return self._write(df, "more", metrics, **self._FORMAT)


class AppendOnlyTable(StoredTable):
    """A table optimized for frequent small appends. Files are sorted by ``keys`` to enable data skipping.

    When there are too many versions, the latest are compacted, stopping at a version larger than all later
    ones combined. Each row is therefore rewritten only a logarithmic number of times.
    """

    _FORMAT = {"format": "parquet", **SMALL_PAGE_OPTIONS}

    def __init__(self, output: Output, name: str, keys: Sequence[str]) -> None:
        super().__init__(output, name)
        self._keys = keys

    def append(self, df: DataFrame, **metrics: Column) -> WriteResult:
        """Append ``df``, which must match the table's schema, and compact if needed."""
        result = super().append(df.sortWithinPartitions(*self._keys), **metrics)
        active_versions = self._current()
        if len(active_versions) > _MOST_VERSIONS_TO_MERGE:
            paths = list(active_versions)
            sizes = [Folder(self._folder.spark, path).size() for path in paths]
            start = next(
                (
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                ),
                len(paths) - 2,
            )
            compacted = self._in_force(
                self._scan(paths[start:]).repartitionByRange(*self._keys)
            )
            self._write(
                compacted.sortWithinPartitions(*self._keys),
                f"from{active_versions[paths[start]]}",
                {},
                **self._FORMAT,
            )
        return result

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._in_force(super().read())

    def _in_force(self, df: DataFrame) -> DataFrame:
        return df


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table with one row per key, updated by writing only changed rows.

    Reads keep the row with the highest ``newest`` values for each key, so upserts are idempotent
    and can arrive out of order.
    """

    def __init__(
        self, output: Output, name: str, keys: Sequence[str], newest: Sequence[str]
    ) -> None:
        super().__init__(output, name, keys)
        self._newest = newest

    def upsert(self, df: DataFrame) -> WriteResult:
        """Insert or update rows by writing a new version."""
        return self.append(df)

    def _in_force(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self._keys, *self._newest)


class Output:
    """A job's output directory. Defaults to a new directory in the cluster's shared storage."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, *, run: str | None = None
    ) -> None:
        self.spark, self.run = spark, run
        self.path = str(path) if path else new_work_path(spark, "output")
        self._tables: dict[str, StoredTable] = {}

    def folder(self, name: str) -> Folder:
        """Return the named subdirectory."""
        return Folder(self.spark, f"{self.path}/{name}")

    @contextmanager
    def all_or_nothing(self) -> Iterator[Output]:
        """Yield a run-scoped output whose writes are committed atomically if the ``with`` block succeeds."""
        if self.run:
            yield self
            return
        transaction = Output(self.spark, self.path, run=uuid.uuid4().hex[:8])
        yield transaction
        self.folder("runs").write_note(transaction.run, "")
        self._tables.clear()

    def counts_run(self, run: str | None) -> bool:
        """Return whether a run's writes are visible to this output."""
        return run in (None, self.run) or self.folder("runs").holds(run)

    def subfolder(self, name: str) -> Output:
        """Return an independent output rooted at the named subdirectory."""
        return Output(self.spark, f"{self.path}/{name}")

    def table(self, name: str) -> StoredTable:
        """Return the named table."""
        if name not in self._tables:
            self._tables[name] = StoredTable(self, name)
        return self._tables[name]

    def growing_table(self, name: str, keys: Sequence[str]) -> AppendOnlyTable:
        """Return the named append-only table, optimized for frequent small appends."""
        return AppendOnlyTable(self, name, keys)

    def keyed_table(
        self, name: str, keys: Sequence[str], newest: Sequence[str]
    ) -> KeyedTable:
        """Return the named table, deduplicated by key."""
        return KeyedTable(self, name, keys, newest)

    def text(self, name: str) -> TextFiles:
        """Return the named text dataset."""
        return TextFiles(self, name)

    def as_source(self) -> Source:
        """Expose the stored tables as a source for downstream jobs."""
        return Source(self.spark, lambda name: self.table(name).read())

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace several tables concurrently in one atomic commit and return their row counts."""
        with self.all_or_nothing() as transaction:
            writes = {
                name: partial(transaction.table(name).replace, df)
                for name, df in tables.items()
            }
            return {
                name: result.rows
                for name, result in run_concurrently(self.spark, writes).items()
            }

    def report(self, **metrics: Any) -> dict[str, Any]:
        """Log a run's metrics and save them as a JSON file under ``reports``, separate from the data."""
        payload = json.dumps(metrics, default=str, ensure_ascii=False)
        log.log(
            logging.ERROR if "error" in metrics else logging.INFO,
            "%s: %s",
            self.path,
            payload,
        )
        self.folder("reports").write_note(
            f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json", payload
        )
        return metrics
