"""Remove long duplicate substrings from a corpus using suffix sorting (Lee et al., 2022).

A single suffix array over the whole corpus would require a shuffle many times its size. Instead, windows are
partitioned by anchor (see :mod:`billferry.llm.segments`), and each task sorts its own suffixes
blockwise. Three exact optimizations are applied before any text is shuffled:

- segments with a unique anchor are skipped, since they cannot contain a repeat;
- identical segments are deduplicated into one row with a count;
- a skewed anchor, with too many distinct segments for one task, is split using wider anchors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.llm import segments
from billferry.llm.documents import text_to_bytes, row_key, unique_column_name
from billferry.llm.segments import ByteLength, Length
from billferry.operators.picking import first_per_key
from billferry.operators.skew import salted_join, hint_shuffle_join
from billferry.workspace import materialize, materialize_with_metrics, materialized


def _find_shared_segments(
    texts: DataFrame, lengths: Sequence[Length], level: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    with materialized(
        texts.mapInArrow(
            partial(segments.list_segments, lengths, level), segments.SEGMENTS_SCHEMA
        )
    ) as segments_df:
        shared_anchors = (
            segments_df.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        return materialize(
            salted_join(
                segments_df,
                shared_anchors,
                "anchor",
                spread_by="key",
                how="inner",
                shuffle=True,
            )
        )


def _select_segments_to_sort(texts: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Extract the bytes of each distinct segment that shares its anchor with a different segment."""
    variant_counts = (
        distinct_df.groupBy("anchor")
        .agg(F.count("*").alias("variants"))
        .filter("variants > 1")
    )
    segments_by_key = (
        salted_join(
            distinct_df,
            variant_counts,
            "anchor",
            spread_by="digest",
            how="inner",
            shuffle=True,
        )
        .groupBy("key")
        .agg(
            F.collect_list(
                F.struct("kind", "start", "size", "anchor", "digest", "variants")
            ).alias("wanted")
        )
    )
    source_df = (
        first_per_key(texts, "key", "key")
        .join(hint_shuffle_join(segments_by_key), "key")
        .select("data", "wanted")
    )
    return source_df.mapInArrow(segments.copy_segments, segments.SEGMENT_BYTES_SCHEMA)


def _find_repeated_windows(
    texts: DataFrame, lengths: Sequence[Length], task_segments: int, level: int = 0
) -> DataFrame:
    """Return a byte span (key, kind, start, size) for each run of repeated windows in (key, data, kind) rows."""
    shared_df = _find_shared_segments(texts, lengths, level)
    grouped_df = shared_df.groupBy("kind", "anchor", "digest", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("place")
    )
    distinct_df = materialize(
        grouped_df.select("kind", "anchor", "digest", "size", "copies", "place.*")
    )

    # At the last level an anchor covers a whole window, so its segments differ only in length or whitespace.
    is_skewed = (
        F.col("variants") > task_segments
        if level < segments.MAX_LEVEL
        else F.lit(False)
    )
    bytes_df, metrics = materialize_with_metrics(
        _select_segments_to_sort(texts, distinct_df), crowded=F.count_if(is_skewed)
    )
    partitioned_df = (
        bytes_df.filter(~is_skewed)
        .repartition("anchor")
        .sortWithinPartitions("kind", "anchor")
    )
    runs = partitioned_df.mapInArrow(
        partial(segments.find_repeats, lengths), segments.RUNS_SCHEMA
    )
    if metrics["crowded"]:
        skewed_df = bytes_df.filter(is_skewed).selectExpr(
            "digest AS key", "data", "kind"
        )
        runs = runs.union(
            _find_repeated_windows(skewed_df, lengths, task_segments, level + 1).drop(
                "kind"
            )
        )

    runs_by_digest = runs.groupBy(F.col("key").alias("digest")).agg(
        F.collect_list(F.struct("start", "size")).alias("runs")
    )
    segment_runs = distinct_df.join(runs_by_digest, "digest", "left").selectExpr(
        "digest", "IF(copies > 1, array(struct(0 AS start, size)), runs) AS runs"
    )
    return (
        salted_join(
            shared_df,
            segment_runs,
            "digest",
            spread_by="key",
            how="inner",
            shuffle=True,
        )
        .select("key", "kind", "start", F.explode("runs").alias("run"))
        .selectExpr("key", "kind", "start + run.start AS start", "run.size")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (start, stop) spans. The input must be sorted and have no nested spans."""
    firsts = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).stop)
    )
    lasts = F.filter(
        spans,
        lambda span, i: F.coalesce(F.get(spans, i + 1).start > span.stop, F.lit(True)),
    )
    return F.zip_with(
        firsts,
        lasts,
        lambda first, last: F.struct(
            first.start.alias("start"), last.stop.alias("stop")
        ),
    )


def with_repeated_spans(
    docs: DataFrame,
    length: int | Length = 400,
    *,
    name: str = "spans",
    also: Mapping[str, int | Length] | None = None,
    task_segments: int = 2_048,
) -> DataFrame:
    """Add column ``name`` with the maximal (start, stop) byte spans covered by repeated substrings.

    A substring of ``length`` bytes is repeated if it also starts at another position in any row's text,
    including its own. Substrings never cross text boundaries, and every occurrence is marked, including the
    first. Null, empty or shorter texts have no spans. All rows are kept, even with null or duplicate ids, and
    duplicate rows count as repeated text. ``task_segments`` limits how many segments of one anchor are sorted
    together; it does not affect the result.

    Pass ``WordLength(n)`` to match passages of ``n`` words instead, regardless of byte length. Their spans are
    still in bytes, from the first word to the last. ``also`` maps additional output columns to their lengths;
    all are computed together, with no extra scans or shuffles of the texts.
    """
    lengths_by_column = {name: length, **(also or {})}
    lengths = [
        spec if isinstance(spec, Length) else ByteLength(spec)
        for spec in lengths_by_column.values()
    ]
    kinds = range(len(lengths))
    texts = docs.select(
        row_key().alias("key"),
        text_to_bytes().alias("data"),
        F.lit(None).cast("int").alias("kind"),
    )
    texts = texts.filter(F.length("data") >= min(spec.count for spec in lengths))
    span = F.expr("struct(start, start + size AS stop)")
    spans_by_kind = [
        F.sort_array(F.collect_set(F.when(F.col("kind") == kind, span)))
        for kind in kinds
    ]
    placeholder_df = docs.withColumns(dict.fromkeys(lengths_by_column, F.lit(None)))
    key_col = unique_column_name(placeholder_df, "key")
    spans_col = unique_column_name(placeholder_df, "found")
    spans_by_text = (
        _find_repeated_windows(texts, lengths, task_segments)
        .groupBy(F.col("key").alias(key_col))
        .agg(F.array(*spans_by_kind).alias(spans_col))
    )
    joined = (
        docs.withColumn(key_col, row_key())
        .join(spans_by_text, key_col, "left")
        .drop(key_col, *lengths_by_column)
    )
    merged_spans = [
        F.coalesce(_merge_spans(F.col(spans_col)[kind]), F.array()) for kind in kinds
    ]
    return joined.withColumns(
        dict(zip(lengths_by_column, merged_spans, strict=True))
    ).drop(spans_col)


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``data`` and concatenate the remaining bytes."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(data))
    # String concatenation copies bytes verbatim, so the parts do not need to be valid UTF-8.
    parts = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(data, start + 1, stop - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _align_to_char_boundary(data: Column, byte_offset: Column, step: int) -> Column:
    """Align a byte offset to a UTF-8 character boundary, moving in the direction of ``step`` (1 or -1)."""

    def skip_continuation_byte(offset: Column, _: Column) -> Column:
        is_continuation = F.substring(data, offset + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        return F.when(is_continuation, offset + step).otherwise(offset)

    return F.aggregate(F.array_repeat(F.lit(0), 3), byte_offset, skip_continuation_byte)


def remove_text_spans(data: Column, spans: Column) -> Column:
    """Like :func:`remove_byte_spans`, but also remove partially covered characters to return valid text."""

    def align_span(span: Column) -> Column:
        start = _align_to_char_boundary(data, span.start, -1)
        stop = _align_to_char_boundary(data, span.stop, 1)
        return F.struct(start.alias("start"), stop.alias("stop"))

    return remove_byte_spans(data, F.transform(spans, align_span)).cast("string")


def remove_repeats(docs: DataFrame, length: int | Length = 400) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from ``text``, including partially covered characters.

    Rows whose text is removed entirely are dropped. Rows without spans, including null texts, are unchanged.
    """
    name = unique_column_name(docs, "spans")
    has_no_spans = F.size(name) == 0
    df = with_repeated_spans(docs, length, name=name)
    df = df.withColumn(
        "text",
        F.when(has_no_spans, F.col("text")).otherwise(
            remove_text_spans(text_to_bytes(), F.col(name))
        ),
    )
    return df.filter(has_no_spans | (F.col("text") != "")).drop(name)
