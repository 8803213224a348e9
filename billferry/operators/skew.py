"""Detect heavy (skewed) keys and salt joins on them to avoid straggler tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.workspace import materialize

SKEW_THRESHOLD_SETTING = "spark.billferry.heavyKeyRows"
_DEFAULT_SKEW_THRESHOLD = 500_000

# A key below the threshold is still heavy if it exceeds this many average tasks and the minimum size worth splitting.
_HEAVY_TASKS, _LEAST_HEAVY_ROWS = 2, 500

# Wide rows are weighted as one extra row per this many bytes.
_ROW_BYTES = 256

# Expected sample count for a key at the configured threshold, and the number of rows always sampled per partition.
_SIGHTINGS_AT_THRESHOLD = 200
_SIGHTINGS_PER_PARTITION = 2_000

# The sample is about 1% of a large table, so it is aggregated with fewer tasks.
_TASKS_PER_SAMPLE_TASK = 16

# Number of salt buckets for a key at the threshold; larger keys get proportionally more.
_SALTS_AT_THRESHOLD = 4

# Below this row count, a task is dominated by startup and file commit overhead.
_ROWS_PER_TASK = 100_000

# Broadcast limit for heavy keys (about 1 MB). Larger sets are materialized and joined without a broadcast hint.
_BROADCAST_KEYS = 100_000

# monotonically_increasing_id() puts the partition id in the upper bits and the row number in the lower 33.
ROW_BITS = 33


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def narrowed(df: DataFrame, rows: int, wide_bytes: int = 0) -> DataFrame:
    """Coalesce the final stage to a partition count sized for ``rows`` rows, with at least one partition per core.

    Shuffle partitions are sized for the session's largest table, so a small table would be written as many tiny files.
    Pass the total size of wide rows as ``wide_bytes`` to weight them more. Neither estimate affects the result.
    """
    required_partitions = -(-(rows + wide_bytes // _ROW_BYTES) // _ROWS_PER_TASK)
    num_partitions = max(
        required_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    # Coalescing only some of the partitions would double the longest task while saving few files.
    return (
        df.coalesce(num_partitions)
        if 2 * num_partitions <= shuffle_partitions(df)
        else df
    )


def _estimate_key_sizes(
    df: DataFrame, keys: Sequence[str], row_bytes: Column | None, min_fraction: float
) -> DataFrame:
    """Return estimated (_heavy_hash, rows) for each sampled key, plus a grand total row with a null hash.

    The sampling fraction decreases along each partition, so it adapts to any table size without an upfront count.
    """
    row_number = F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1) + 1
    fraction = F.least(
        F.lit(1.0),
        F.greatest(F.lit(min_fraction), _SIGHTINGS_PER_PARTITION / row_number),
    )
    weight = F.lit(1) if row_bytes is None else 1 + row_bytes / _ROW_BYTES
    weighted = df.select(
        F.xxhash64(*keys).alias("_heavy_hash"),
        weight.alias("weight"),
        fraction.alias("share"),
    )
    return (
        weighted.filter(F.rand(0) < F.col("share"))
        .rollup("_heavy_hash")
        .agg(F.expr("sum(weight / share) AS rows"))
    )


def _key_sizes_from_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`_estimate_key_sizes`, for a pre-aggregated DataFrame with one ``count`` per key."""
    key_sizes = df.select(
        F.xxhash64(*keys).alias("_heavy_hash"), F.col("count").alias("rows")
    )
    return key_sizes.unionByName(
        key_sizes.agg(F.sum("rows").alias("rows")), allowMissingColumns=True
    )


def heavy_keys(
    df: DataFrame,
    keys: Sequence[str],
    row_bytes: Column | None = None,
    *,
    counted: bool = False,
) -> DataFrame | None:
    """Return the hash and salt count of each heavy key, for :func:`flag_heavy_keys`; None if there are none.

    A key is heavy if its row count exceeds the configured threshold or twice the average task size. Pass
    ``row_bytes`` to weight wide rows more. Sizes are estimated in one scan of the key columns. The estimate
    only selects between two exact execution strategies, so it never affects results.
    With ``counted``, ``df`` must have one row per key, and its ``count`` column is used as the size.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(df)
    max_rows = int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD)))
    min_fraction = _SIGHTINGS_AT_THRESHOLD / max_rows
    key_sizes = (
        _key_sizes_from_counts(df, keys)
        if counted
        else _estimate_key_sizes(df, keys, row_bytes, min_fraction)
    )
    candidates = key_sizes.filter(
        F.col("rows") > min(max_rows, _LEAST_HEAVY_ROWS)
    ).coalesce(-(-num_partitions // _TASKS_PER_SAMPLE_TASK))
    top_sizes = dict(
        candidates.orderBy(F.desc("rows"), "_heavy_hash")
        .limit(_BROADCAST_KEYS + 1)
        .collect()
    )
    threshold = min(max_rows, _HEAVY_TASKS * top_sizes.pop(None, 0) / num_partitions)
    heavy_sizes = {
        key_hash: size for key_hash, size in top_sizes.items() if size > threshold
    }
    if not heavy_sizes:
        return None
    num_salts = (
        F.least(
            F.lit(num_partitions),
            F.ceil(F.col("rows") * _SALTS_AT_THRESHOLD / threshold),
        )
        .cast("int")
        .alias("_salts")
    )
    if len(heavy_sizes) == _BROADCAST_KEYS:
        return materialize(
            candidates.filter(F.col("rows") > threshold)
            .dropna()
            .select("_heavy_hash", num_salts)
        )
    heavy_sizes_df = spark.createDataFrame(
        pa.table({"_heavy_hash": list(heavy_sizes), "rows": list(heavy_sizes.values())})
    )
    return F.broadcast(heavy_sizes_df.select("_heavy_hash", num_salts))


class KeySizes:
    """Cached :func:`heavy_keys` result that operations on the same keys can share through ``sized_by``."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], row_bytes: Column | None = None
    ) -> None:
        self._measured = df, keys, row_bytes

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], sized_by: DataFrame | KeySizes | None
    ) -> KeySizes:
        """Reuse ``sized_by`` if it is a :class:`KeySizes`; otherwise build one from it, or from ``df`` if it is None."""
        return (
            sized_by
            if isinstance(sized_by, cls)
            else cls(df if sized_by is None else sized_by, keys)
        )

    @cached_property
    def heavy(self) -> DataFrame | None:
        """The heavy keys, computed on first access."""
        return heavy_keys(*self._measured)


def _with_salts(
    df: DataFrame, keys: Sequence[str], heavy_hashes: DataFrame
) -> DataFrame:
    return df.join(
        heavy_hashes, F.xxhash64(*keys) == F.col("_heavy_hash"), "left"
    ).drop("_heavy_hash")


def flag_heavy_keys(
    df: DataFrame, keys: Sequence[str], heavy_hashes: DataFrame
) -> DataFrame:
    """Add ``_is_heavy``, true for rows whose key was detected by :func:`heavy_keys`."""
    return (
        _with_salts(df, keys, heavy_hashes)
        .withColumn("_is_heavy", F.col("_salts").isNotNull())
        .drop("_salts")
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a join, so that neither side is broadcast.

    Spark estimates a stored table's size from its compressed files, even after its arrays are exploded.
    For repetitive data, this greatly underestimates the driver memory that a broadcast would need.
    """
    return df.hint("merge")


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "left",
    sized_by: DataFrame | KeySizes | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Left, inner or anti join ``many`` to ``one``, salting the heavy keys of ``many`` to spread them across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. Use
    this when ``one`` is aggregated or deduplicated on the join key, which prevents that optimization.
    ``spread_by`` is a high-cardinality column of ``many``, usually its id, that is hashed into the salt. Only
    the heavy-key rows of ``one`` are replicated, in proportion to their key's size. ``sized_by``
    is a cheaper-to-scan DataFrame with key sizes similar to those of ``many``, or a shared :class:`KeySizes`.
    With ``shuffle``, only the heavy key lookup can be broadcast (see :func:`hint_shuffle_join`).
    """
    heavy_hashes = KeySizes.of(many, [key], sized_by).heavy
    if heavy_hashes is None:
        return many.join(hint_shuffle_join(one) if shuffle else one, key, how)
    num_salts = F.coalesce("_salts", F.lit(1))
    one = one.withColumn(key, F.col(key).cast(many.schema[key].dataType))
    salted = _with_salts(many, [key], heavy_hashes).withColumn(
        "_salt", F.pmod(F.hash(spread_by), num_salts)
    )
    replicated = _with_salts(one, [key], heavy_hashes).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    replicated = hint_shuffle_join(replicated) if shuffle else replicated
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def partition_with_salt(
    many: DataFrame, one: DataFrame, key: str, *, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add the salted key ``_part`` to both DataFrames, and repartition ``many`` by it.

    Windows, joins and aggregations whose keys include ``_part`` reuse this shuffle. A regular key has one salt
    bucket. A heavy key, flagged ``_is_heavy`` in ``many``, has several, and rows with the same ``spread_by``
    value share a bucket. Rows of ``one`` are replicated to every bucket of their key, so joining on
    ``_part`` is equivalent to joining on ``key``.
    """
    heavy_hashes = heavy_keys(many, [key])
    num_partitions = shuffle_partitions(many)
    if heavy_hashes is None:
        unsalted = many.repartition(num_partitions, key).withColumns(
            {"_part": F.col(key), "_is_heavy": F.lit(False)}
        )
        return unsalted, one.withColumn("_part", F.col(key))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_key = F.struct(key, "_salt").alias("_part")
    # Drop null keys, which would compare equal inside a struct.
    one = one.dropna(subset=[key]).withColumn(
        key, F.col(key).cast(many.schema[key].dataType)
    )
    salted = _with_salts(many, [key], heavy_hashes).withColumn(
        "_salt", F.pmod(F.hash(spread_by), num_salts)
    )
    replicated = _with_salts(one, [key], heavy_hashes).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    keyed = salted.select(
        salted_key, *many.drop(key).columns, F.isnotnull("_salts").alias("_is_heavy")
    )
    return keyed.repartition(num_partitions, "_part").withColumn(
        key, F.col("_part")[key]
    ), replicated.select(*one.columns, salted_key)
