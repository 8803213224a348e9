"""Tests that reading WARC files in splits matches a sequential read. All pages and embedded fake records are synthetic."""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from billferry import Source
from billferry.llm import jobs, warc
from billferry.llm.record_chains import exits, is_reachable_from
from billferry.llm.warc import read_warc, with_originals, write_warc
from billferry.llm.warc_records import CorruptArchiveError
from billferry.operators.skew import SKEW_THRESHOLD_SETTING
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.support import rows_of, write_files

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(block, length=None, fields=b""):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\n%bcontent-length: %d" % (
        fields,
        length or len(block),
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, block)


def read_records_sequentially(path):
    """Yield (fields, block) for each record in file order, using Content-Length to find the next one."""
    data = (
        gzip.decompress(path.read_bytes())
        if path.suffix == ".gz"
        else path.read_bytes()
    )
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, len(fields), data[length : length + 4]) == (
            "WARC/1.1",
            len(lines),
            b"\r\n\r\n",
        )
        yield fields, data[:length]
        data = data[length + 4 :]


def expected_records(pages):
    def sort_key(page):
        return page[0] is not None, page[0], page[1] or ""

    for page in pages:
        payload = (page[2] or "").encode()
        original = max(
            (other for other in pages if (other[2] or "") == (page[2] or "")),
            key=sort_key,
        )
        type_and_ref = (
            ("response", None)
            if sort_key(original) == sort_key(page)
            else ("revisit", original[0])
        )
        yield page[0], len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 200])
def test_pointer_jumping_matches_sequential_traversal(size):
    rng = Random(size)
    next_offset = {
        offset: offset + rng.choice([2] * 20 + [3, 4, 10])
        for offset in range(0, 2 * size, 2)
    }
    offsets = np.array(list(next_offset), int)
    successors = np.array(list(next_offset.values()), int)
    for entry_offset, exit_offset in zip(
        offsets, exits(offsets, successors), strict=True
    ):
        chain = [entry_offset]
        while chain[-1] in next_offset:
            chain.append(next_offset[chain[-1]])
        assert [
            *offsets[is_reachable_from(entry_offset, offsets, successors)],
            exit_offset,
        ] == chain


@pytest.mark.parametrize("split_bytes", [37, 1 << 20])
def test_ignores_fake_records_inside_payloads(spark, tmp_path, split_bytes):
    archive = b"".join(make_warc_record(b"inner %d" % i) for i in range(4))
    blocks = [
        b"",
        b"\r\n\r\n" + archive,
        # This fake record ends at the same offset as its enclosing record, so its successor is a real record.
        b"\r\n\r\n" + make_warc_record(b"rejoins")[:-4],
        b"\r\n\r\n" + make_warc_record(b"points past the end", length=10**17),
        b"\r\n\r\nWARC/1.0\r\nContent-Length: -70\r\n\r\nWARC/" * 3,
        gzip.compress(make_warc_record(b"member")) * 2 + b"\x1f\x8b\x08",
        b"last",
    ]
    records = [make_warc_record(block) for block in blocks]
    files = {
        "plain 100%.warc": records,
        "deeper/stored.warc.gz": [
            gzip.compress(record, compresslevel=0) for record in records
        ],
        "deflated.warc.gz": [gzip.compress(record) for record in records],
    }
    input_dir = write_files(
        tmp_path,
        {"empty.warc": b"", **{name: b"".join(parts) for name, parts in files.items()}},
    )
    actual = read_warc(spark, input_dir, split_bytes=split_bytes).select(
        "file", "offset", "stored_bytes", "payload"
    )
    assert sorted(rows_of(actual)) == sorted(
        (f"file:{input_dir}/{name}", len(b"".join(parts[:i])), len(parts[i]), block)
        for name, parts in files.items()
        for i, block in enumerate(blocks)
    )


def test_reads_long_and_folded_headers_and_multi_record_gzip_members(spark, tmp_path):
    fields = b"X-Long: " + b"x" * 20_000 + b"\r\nX-Folded: one\r\n\t two\r\n"
    files = {
        "a.warc": make_warc_record(b"a", fields=fields),
        "b.warc.gz": gzip.compress(make_warc_record(b"b") + make_warc_record(b"c")),
    }
    actual = read_warc(spark, write_files(tmp_path, files)).selectExpr(
        "payload", "fields['x-folded']"
    )
    assert sorted(rows_of(actual)) == [(b"a", "one two"), (b"b", None), (b"c", None)]


def test_corruption_raises_if_strict_else_skips_rest_of_file(spark, tmp_path):
    files = {
        "a.warc": make_warc_record(b"a")
        + make_warc_record(b"too short", length=3)
        + make_warc_record(b"lost"),
        "b.warc.gz": gzip.compress(make_warc_record(b"b"))
        + gzip.compress(make_warc_record(b"cut"))[:-5],
        "c.warc.gz": gzip.compress(make_warc_record(b"c") + b"WARC/ and no more"),
        "d.txt": b"no archive",
    }
    with pytest.raises(
        CorruptArchiveError,
        match=f"a.warc has no well-formed record at byte {len(make_warc_record(b'a'))} ",
    ):
        read_warc(spark, write_files(tmp_path, files))
    assert sorted(
        rows_of(read_warc(spark, tmp_path, strict=False).select("payload"))
    ) == [(b"a",), (b"b",), (b"c",)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_edge_case_pages_round_trip(
    spark, frame, configure, tmp_path, monkeypatch, broadcast_bytes
):
    configure({SKEW_THRESHOLD_SETTING: "20"})
    monkeypatch.setattr(warc, "_BROADCAST_BYTES", broadcast_bytes)
    pages = [
        *(
            (page_id, f"http://example.org/{page_id}", text)
            for page_id, text in make_edge_case_rows()
        ),
        *((page_id, None, "copied") for page_id in [None, -5, *range(200, 240)]),
        (239, "http://example.org/é \r\nWARC-Type: forged", "copied"),
        (300, "", f"\r\n\r\n{make_warc_record(b'forged').decode()}"),
    ]
    source = Source.frames(
        spark, pages=with_conflicting_columns(frame(PAGES_SCHEMA, *pages))
    )
    assert Counter(rows_of(jobs.archive_pages(spark, source, tmp_path))) == Counter(
        expected_records(pages)
    )

    records = [
        record
        for path in tmp_path.glob("*.warc.gz")
        for record in read_records_sequentially(path)
    ]
    bodies = [
        block.split(b"\r\n\r\n", 1)[1]
        for fields, block in records
        if fields["WARC-Type"] != "warcinfo"
    ]
    assert len(bodies) == len(pages) and bodies.count(b"copied") == 1
    assert set(bodies) == {(html or "").encode() for *_, html in pages}
    assert all(
        re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", fields["WARC-Record-ID"])
        for fields, _ in records
    )


@pytest.mark.parametrize(("least_bytes", "revisits"), [(4, ["3"]), (None, [])])
def test_small_payloads_are_not_deduplicated(frame, tmp_path, least_bytes, revisits):
    pages = frame(
        PAGES_SCHEMA, (1, "a", "abc"), (2, "b", "abc"), (3, "c", "éé"), (4, "d", "éé")
    ).coalesce(1)
    assert (
        write_warc(pages, tmp_path, revisit_from_bytes=least_bytes, compress=False) == 1
    )
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == [
        "_SUCCESS",
        "part-00000.warc",
    ]
    records = read_records_sequentially(tmp_path / "part-00000.warc")
    assert [
        fields["WARC-Page-ID"]
        for fields, _ in records
        if fields["WARC-Type"] == "revisit"
    ] == revisits
    with pytest.raises(FileExistsError):
        write_warc(pages, tmp_path)


def test_failed_task_does_not_commit_archive(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    html = "IF(id < 500, repeat('x', 9000), raise_error('made-up failure')) AS html"
    with pytest.raises(Exception, match="made-up failure"):
        pages = spark.range(0, 501, 1, 1).selectExpr(
            "id AS page_id", "'u' AS url", html
        )
        write_warc(pages, tmp_path, revisit_from_bytes=None)
    assert all(path.name.startswith("_part") for path in tmp_path.iterdir())


def test_unmatched_revisit_has_null_original(frame):
    records = [
        ("response", "a", None, 1),
        ("revisit", "b", "a", 2),
        ("revisit", "c", "gone", 3),
        (None, "d", "a", 4),
    ]
    actual = with_originals(
        frame(
            "record_type string, record_id string, refers_to string, row int", *records
        ),
        "row",
    )
    assert dict(rows_of(actual.select("record_id", "original.row"))) == {
        "a": None,
        "b": 1,
        "c": None,
        "d": None,
    }


def test_empty_input(spark, frame):
    assert (
        rows_of(
            jobs.archive_pages(spark, Source.frames(spark, pages=frame(PAGES_SCHEMA)))
        )
        == []
    )


def test_sample_pages_round_trip(spark, small_data):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{small_data}/pages.parquet").to_pylist()
    ]
    assert sorted(rows_of(jobs.archive_pages(spark, small_data))) == sorted(
        expected_records(pages)
    )
