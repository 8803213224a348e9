"""Look up each micro-batch's keys in a large static table without a full scan.

A stream-static join reads the whole table for every micro-batch. This module instead loads the table into
the query's state store once, and each micro-batch fetches only the keys it references. The state belongs to
a regular streaming aggregation, which in update mode emits exactly the keys that a micro-batch has updated.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.operators.id_ranges import SMALL_PAGE_OPTIONS, filter_by_id_ranges
from billferry.operators.joins import union_by_name
from billferry.operators.picking import lowest_per_key
from billferry.sinks import Output
from billferry.workspace import materialize, materialized

# Maximum number of rows kept in the state store per key.
_ROWS_IN_STATE = 64


class KeyedLookup:
    """A lookup of ``lookup_df`` rows by ``key``, for the query checkpointed under ``name`` in an output.

    A key may have any number of rows. Rows of a *hot* key, one with more than :data:`_ROWS_IN_STATE` rows, are
    kept in a materialized table that is read by range, so no single state entry or task has to hold them all.
    Null keys never match.

    The table is read when the lookup is created. Only keys whose rows changed since the previous run are
    reloaded into the state, as a new version, so a restarted query sees the table as of the restart.
    """

    def __init__(
        self, output: Output, name: str, lookup_df: DataFrame, key: str
    ) -> None:
        self._spark, self._key = output.spark, key
        self._editions = output.folder(f"progress/{name}-lookup")
        lookup_df = lookup_df.select(key, *lookup_df.drop(key).columns).dropna(
            subset=[key]
        )
        self._feed_changes(lookup_df)
        self._crowded_rows = self._store_crowded_rows(lookup_df)

    def _entries(self, lookup_df: DataFrame) -> DataFrame:
        """Return (key, rows) for each key, with ``rows`` set to null for hot keys."""
        rows = F.sort_array(F.collect_list(F.struct(*lookup_df.columns[1:])))
        by_key = lowest_per_key(lookup_df, self._key, _ROWS_IN_STATE + 1).groupBy(
            self._key
        )
        return by_key.agg(F.when(F.count("*") <= _ROWS_IN_STATE, rows).alias("rows"))

    def _fed(self) -> DataFrame:
        """Read the entries of all versions, including files left by failed writes, which the query also ingests."""
        return self._spark.read.schema(self._schema).parquet(f"{self._editions.path}/*")

    def _feed_changes(self, lookup_df: DataFrame) -> None:
        version = max(map(int, self._editions.names()), default=0) + 1
        entry = F.struct(F.lit(version).alias("edition"), "rows").alias("entry")
        changes = self._entries(lookup_df)
        self._schema = changes.select(self._key, entry).schema
        if version > 1:
            previous_entries = (
                self._fed().groupBy(self._key).agg(F.max("entry").alias("known"))
            )
            joined_df = changes.withColumn("is_present", F.lit(True)).join(
                previous_entries, self._key, "full"
            )
            with_tombstones = joined_df.withColumn(
                "rows", F.expr("IF(is_present, rows, array())")
            )
            changes = with_tombstones.filter(
                "known IS NULL OR rows IS DISTINCT FROM known.rows"
            )
        changes.select(self._key, entry).write.parquet(
            f"{self._editions.path}/{version:06d}"
        )

    def _store_crowded_rows(self, lookup_df: DataFrame) -> DataFrame | None:
        # A replayed micro-batch still sees an earlier version, so include keys that were hot in any version.
        hot_keys = self._fed().filter("entry.rows IS NULL").select(self._key)
        if hot_keys.isEmpty():
            return None
        hot_key_rows = lookup_df.join(hot_keys, self._key, "left_semi").withColumn(
            "_hash", F.xxhash64(self._key)
        )
        return materialize(
            hot_key_rows.orderBy("_hash", *lookup_df.columns), **SMALL_PAGE_OPTIONS
        )

    def attach(self, stream_df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Union the stream with the state entries for each micro-batch's keys, for use with :meth:`opened`.

        If the stream lacks the key column, pass a derived stream that has it as ``keys``.
        The query must run in update mode.
        """
        requested_keys = (
            (stream_df if keys is None else keys)
            .select(self._key, F.lit(True).alias("asked"))
            .dropna()
        )
        updates = self._spark.readStream.schema(self._schema).parquet(
            f"{self._editions.path}/*"
        )
        state = (
            union_by_name([requested_keys, updates])
            .groupBy(self._key)
            .agg(F.max("entry").alias("entry"), F.max("asked").alias("asked"))
        )
        matched_entries = state.filter("asked AND entry IS NOT NULL").select(
            F.struct(self._key, "entry.rows").alias("_found")
        )
        return union_by_name([stream_df, matched_entries])

    @contextmanager
    def opened(self, batch_df: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Split a micro-batch from :meth:`attach` into its stream rows and a superset of their matching lookup rows."""
        # Adaptive query execution is disabled in the query's session, so read the batch back in the caller's session.
        with materialized(batch_df, self._spark) as materialized_df:
            matched_entries = materialized_df.filter("_found IS NOT NULL").select(
                "_found.*"
            )
            matches = matched_entries.select(self._key, F.inline("rows"))
            if self._crowded_rows is not None:
                hot_keys = matched_entries.filter("rows IS NULL").select(
                    self._key, F.xxhash64(self._key).alias("_hash")
                )
                candidates = filter_by_id_ranges(
                    self._crowded_rows, hot_keys, "_hash"
                ).drop("_hash")
                matches = matches.unionByName(
                    candidates.join(hot_keys, self._key, "left_semi")
                )
            yield materialized_df.filter("_found IS NULL").drop("_found"), matches
