"""The shared working folder, and helpers for jobs that run several Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.java_collections import JavaArray
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 8


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri_path(self) -> str:
        """Return the absolute, URL-encoded path, as Spark reports it for files in this folder."""
        return self._files.makeQualified(self._root).toUri().getRawPath()

    def uri(self) -> str:
        """Return the fully qualified path, including scheme and authority, without URL encoding."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def holds(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._files.exists(self._root):
            return []
        return sorted(self._relative(self._files.listStatus(self._root)))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        return self._relative(
            self._files.globStatus(self._hadoop_path(self._root, pattern))
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern, without fetching the matches from the JVM."""
        return bool(self._files.globStatus(self._hadoop_path(self._root, pattern)))

    def _relative(self, statuses: JavaArray | None) -> list[str]:
        # Fetch all paths as a single string, because each Py4J call costs a round trip to the JVM.
        if not statuses:
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(
            f",{self._files.makeQualified(self._root).toString()}/"
        )[1:]

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._root).getLength()

    def delete_on_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._root)

    def delete(self) -> None:
        """Recursively delete the folder now. Use only for scratch folders created by this run."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._files.create(self._hadoop_path(self._root, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="billferry-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared folder, which must be configured except in local mode."""
    return f"{_get_shared_folder(spark)}/billferry-{purpose}-{uuid.uuid4().hex}"


def _store(
    df: DataFrame, session: SparkSession | None = None, **options: str
) -> tuple[DataFrame, Folder]:
    folder = Folder(df.sparkSession, new_work_path(df.sparkSession, "scratch"))
    df.write.options(**options).parquet(folder.path)
    # Safe to delete: the write above fails if the path already exists, so it must have created this folder.
    folder.delete_on_exit()
    return (session or df.sparkSession).read.schema(df.schema).parquet(
        folder.path
    ), folder


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to the shared folder with the given Parquet writer options, and read it back.

    This truncates its lineage, freezes non-deterministic results, protects against executor loss
    and gives the optimizer accurate size statistics. The files are kept until the application exits.
    """
    return _store(df, **options)[0]


class IterationStore:
    """Materialized results of an iterative job. Each is deleted as soon as the next one has been written."""

    def __init__(self) -> None:
        self._folder: Folder | None = None

    def store(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        previous_folder = self._folder
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        materialized_df, self._folder = _store(
            df.observe(observation, *metric_columns) if metrics else df
        )
        if previous_folder:
            previous_folder.delete()
        return materialized_df, observation.get if metrics else {}


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a single DataFrame and return it with its metrics. See :meth:`IterationStore.store`."""
    return IterationStore().store(df, **metrics)


@contextmanager
def materialized(
    df: DataFrame, session: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits.

    If ``session`` is given, the result is read back in that session.
    """
    materialized_df, folder = _store(df, session)
    try:
        yield materialized_df
    finally:
        folder.delete()


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inherit_session(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
