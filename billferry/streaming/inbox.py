"""Streaming file sources and a helper for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from billferry.sinks import Output
from billferry.sources.schema import SNAPSHOT_TABLES
from billferry.sources.text import TEXT_OPTIONS, with_file_metadata

_MAX_FILES_PER_BATCH = 1_000

# State in these queries is never evicted, so use RocksDB instead of the default on-heap state store.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = _MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using a snapshot table's declared schema."""
    reader = spark.readStream.schema(SNAPSHOT_TABLES[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder))


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = _MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read the text files under a folder as a stream, ready for :func:`billferry.sources.text.with_row_order`."""
    return with_file_metadata(
        spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **TEXT_OPTIONS
        ).text(str(folder))
    )


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`_STATE_STORE_SETTINGS` to queries started in this context, without overriding session settings."""
    defaults = dict(_STATE_STORE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, and Spark's default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: Output,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch of new or updated rows and its batch id.

    ``process_batch`` must be idempotent, because a micro-batch can be replayed. ``every`` is a trigger interval
    such as '1 minute'. Without it, the query stops once all available input has been processed.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _streaming_defaults(output.spark):
        return writer.start(checkpointLocation=f"{output.path}/progress/{name}")
