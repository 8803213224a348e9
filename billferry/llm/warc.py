"""Write pages as web archives (WARC), and read archives of any size in parallel.

Tasks open files through Arrow because they need random access. The folder must therefore be on a file system
supported by both Spark and Arrow: a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from billferry.llm.batches import BATCH_BYTES, iter_batch_slices
from billferry.llm.documents import text_to_bytes, digest, text_of
from billferry.llm.record_chains import exits, is_reachable_from, resolve_split_entries
from billferry.llm.warc_records import (
    BLANK_LINE,
    CorruptArchiveError,
    Split,
    payload_digest,
    serialize_record,
)
from billferry.operators.picking import first_per_key
from billferry.operators.skew import salted_join
from billferry.workspace import Folder, materialize, materialize_with_metrics

# WARC header field that stores the page id.
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + BLANK_LINE
)
_NO_URL, _URL_PUNCTUATION = "about:blank", "%:/?#[]@!$&'()*+,;="

# Broadcast the owners of duplicate payloads up to this size. Above it, fall back to a shuffle join.
_BROADCAST_BYTES, _HOLDER_BYTES = 64 << 20, 96

_OFFSETS_TYPE = pa.list_(pa.int64())
_SPLITS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "offsets": _OFFSETS_TYPE,
        "successors": _OFFSETS_TYPE,
        "exits": _OFFSETS_TYPE,
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_COMMON_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
}


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-formatted URI to an Arrow file system and path."""
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str) -> str:
    return quote(url, _URL_PUNCTUATION) or _NO_URL


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    compress: bool

    def _opening(self, name: str) -> bytes:
        base_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(self.folder, name),
            "WARC-Date": self.date,
        }
        fields = {
            **base_fields,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        return serialize_record(
            fields,
            b"software: billferry\r\nformat: WARC File Format 1.1\r\n",
            self.compress,
        )

    def _record(self, page: dict, payload: bytes, holder: dict | None) -> bytes:
        checksum = payload_digest(payload)
        is_revisit = holder not in (None, page)
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(*page.values(), checksum),
            "WARC-Date": self.date,
            "WARC-Target-URI": _encode_target_uri(page["url"]),
            "WARC-Payload-Digest": f"sha1:{checksum}",
            PAGE_ID_FIELD: page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = _record_id(*holder.values(), checksum)
            fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(holder["url"])
            fields["WARC-Refers-To-Date"] = self.date
        return serialize_record(
            fields,
            _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload),
            self.compress,
        )

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition to a hidden staging file unique to this task attempt. Empty partitions are skipped."""
        rows = (
            row
            for batch in batches
            for span in iter_batch_slices(batch["payload"])
            for row in batch[span].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        (fs, folder), task = _resolve_arrow_path(self.folder), TaskContext.get()
        name = f"part-{task.partitionId():05d}.warc{'.gz' if self.compress else ''}"
        staging_name = f"_{name}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            f"{folder}/{staging_name}", compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            archive.write(self._opening(name))
            archive.writelines(self._record(**row) for row in chain([first_row], rows))
        yield pa.record_batch({"hidden": [staging_name], "name": [name]})

    def reveal(self, hidden: str, name: str) -> None:
        """Commit a staged archive by moving it to its final name.

        The writing task must not do this itself, because it can mistake a lost executor for the end of its input.
        """
        fs, folder = _resolve_arrow_path(self.folder)
        fs.move(f"{folder}/{hidden}", f"{folder}/{name}")


def _with_payload_owners(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``holder``, the page whose record stores the payload, to rows with a duplicate payload."""
    hashed = rows.withColumn("digest", digest(F.col("payload")))
    groups = hashed.where(F.length("payload") >= min_bytes).groupBy("digest")
    duplicates = (
        groups.agg(F.max("page").alias("holder"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    owners, metrics = materialize_with_metrics(
        duplicates, bytes=F.sum(F.octet_length("holder.url") + _HOLDER_BYTES)
    )
    if (metrics["bytes"] or 0) <= _BROADCAST_BYTES:
        return hashed.join(F.broadcast(owners), "digest", "left").drop("digest")
    return salted_join(hashed, owners, "digest", spread_by="page").drop("digest")


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    revisit_from_bytes: int | None = 0,
    captured: datetime = datetime(1970, 1, 1),
    compress: bool = True,
) -> int:
    """Write one record per (page_id, url, html) row to a new or empty folder and return the number of files.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the highest (id, URL) is
    written as a *response*, and the rest as *revisits* that refer to it and have no payload. Pass None to write
    only responses. All records use the ``captured`` timestamp, in UTC. Each task writes one file. Files are
    committed only after all tasks succeed, followed by ``_SUCCESS``, so readers never see output from failed or
    duplicate task attempts.

    A null ``html`` is written as empty and a null URL as 'about:blank'. A null id sorts lowest and is omitted. URLs
    are percent-encoded as needed. Duplicate rows produce duplicate records, and other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} isn't empty.")
    page = F.struct("page_id", text_of("url").alias("url"))
    rows = pages.select(page.alias("page"), text_to_bytes("html").alias("payload"))
    if revisit_from_bytes is None:
        rows = rows.withColumn("holder", F.col("page"))
    else:
        rows = _with_payload_owners(rows, revisit_from_bytes)
    target.create()
    writer = _WarcWriter(target.uri(), f"{captured:%Y-%m-%dT%H:%M:%SZ}", compress)
    archives = rows.mapInArrow(writer.write, "hidden string, name string").collect()
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda archive: writer.reveal(*archive), archives))
    target.write_note("_SUCCESS", "")
    return len(archives)


def _open_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[dict, Split]]:
    for row in (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    ):
        fs, path = _resolve_arrow_path(row["file"])
        with fs.open_input_file(path) as archive:
            yield row, Split(archive, row["start"], row["start"] + split_bytes)


def _list_candidates(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, split in _open_splits(batches, split_bytes):
        offsets, successors = np.array(split.candidates(), np.int64).reshape(-1, 2).T
        split_row = {
            **row,
            "offsets": offsets,
            "successors": successors,
            "exits": exits(offsets, successors),
        }
        yield pa.RecordBatch.from_pylist([split_row], _SPLITS_SCHEMA)


def _iter_reachable_records(row: dict, split: Split, strict: bool) -> Iterator[tuple]:
    """Yield a :data:`_RECORDS_SCHEMA` tuple for each record in the split reachable from its ``entry`` offset."""
    candidates = np.array([row["offsets"], row["successors"]])
    for offset, successor in candidates.T[
        is_reachable_from(row["entry"], *candidates)
    ].tolist():
        try:
            for fields, payload in split.records(offset, successor):
                http_header = None
                if (
                    fields.get("content-type", "")
                    .lower()
                    .startswith("application/http")
                ):
                    http_header, _, payload = payload.partition(BLANK_LINE)
                    http_header = http_header.decode("latin-1")
                yield row[
                    "file"
                ], offset, successor - offset, fields, http_header, payload, payload_digest(
                    payload
                )
        except CorruptArchiveError as error:
            if strict:
                raise CorruptArchiveError(f"{row['file']}: {error}") from error


def _batch_records(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    buffer = []
    buffered_bytes = 0
    payload_index = _RECORDS_SCHEMA.get_field_index("payload")
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record[payload_index]) + 1_024
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), _RECORDS_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), _RECORDS_SCHEMA)


def _validate_archives_complete(files: DataFrame, entries: DataFrame) -> None:
    end_offsets = files.join(
        entries.groupBy("file").agg(F.max("exit").alias("end")), "file", "left"
    ).fillna(0)
    if corrupt := end_offsets.where("end != size").orderBy("file").first():
        raise CorruptArchiveError(
            f"{corrupt.file} has no well-formed record at byte {corrupt.end} of {corrupt.size}."
        )


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = 16 << 20, strict: bool = True
) -> DataFrame:
    """Read the plain or gzipped archives under ``path`` in splits of ``split_bytes``, returning one row per record.

    Each row has the record's ``file``, ``offset`` and ``stored_bytes``; its header ``fields`` keyed by lowercase
    name, with ``record_type``, ``record_id``, ``refers_to`` and ``url`` extracted as columns; its ``http_head``, if
    any; the raw ``payload``; and the ``payload_digest`` of those bytes. Only records reachable by following the
    record chain from the start of a file are returned, so an archive nested in a payload is not expanded. A record
    may span any number of splits.

    A truncated or corrupt file raises :class:`CorruptArchiveError`. With ``strict=False``, its reachable records
    are returned instead. Empty files and folders produce no rows.
    """
    binary_files = spark.read.format("binaryFile").load(
        str(path), recursiveFileLookup=True
    )
    files = binary_files.where("length > 0").selectExpr(
        "path AS file", "length AS size"
    )
    splits = files.selectExpr(
        "file", f"explode(sequence(0L, size - 1, {split_bytes:d}L)) AS start"
    )
    # Split rows are tiny but expensive to process, so derive the partition count from the total archive size.
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(split_bytes, BATCH_BYTES),
    )

    list_candidates = partial(_list_candidates, split_bytes)
    candidates = materialize(
        splits.repartition(partitions).mapInArrow(
            list_candidates, from_arrow_schema(_SPLITS_SCHEMA)
        )
    )
    entries = resolve_split_entries(candidates)
    if strict:
        _validate_archives_complete(files, entries)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, split in _open_splits(batches, split_bytes):
            yield from _batch_records(_iter_reachable_records(row, split, strict))

    split_entries = entries.selectExpr(
        "file", f"entry - entry % {split_bytes:d} AS start", "entry"
    )
    reachable_splits = (
        candidates.drop("exits")
        .join(split_entries, ["file", "start"])
        .repartition(partitions)
    )
    records = reachable_splits.mapInArrow(
        read_records, from_arrow_schema(_RECORDS_SCHEMA)
    )
    return records.withColumns(
        {name: F.col("fields")[field] for name, field in _COMMON_FIELDS.items()}
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of the given columns from the response that each revisit refers to.

    It is null for other record types and when the response is missing from ``records``. If responses share an id,
    the one that sorts first by ``columns`` is used. A response may have any number of revisits. ``records`` is
    scanned more than once, so pass a materialized table.
    """
    records = records.drop("original")
    responses = records.where("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).select(
        "refers_to", "record_id", F.struct("*").alias("row")
    )
    resolved = salted_join(
        revisits,
        first_per_key(originals, "refers_to"),
        "refers_to",
        spread_by="record_id",
    )
    return records.where(~is_revisit).unionByName(
        resolved.select("row.*", "original"), allowMissingColumns=True
    )
