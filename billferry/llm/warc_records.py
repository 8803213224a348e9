"""Serialize and parse WARC records (ISO 28500), and find candidate record boundaries in a file.

An archive is either uncompressed or a series of gzip members, normally one per record.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from itertools import count

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_VERSION = "WARC/1.1"
_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW, _GZIP_LEVEL = 31, 1
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_READ_BYTES = 4_096


class CorruptArchiveError(ValueError):
    """Raised when part of an archive is not a well-formed record."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest, Base32-encoded by WARC convention."""
    return b32encode(sha1(payload).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize one record, optionally as a gzip member.

    Fields set to None are omitted. Fields must not contain line breaks.
    """
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    record = (
        "\r\n".join([_VERSION, *lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW) if compress else record


def _parse_header_fields(header: bytes) -> dict[str, str] | None:
    """Parse a record header into fields keyed by lowercase name, or return None if it is invalid.

    Duplicate fields keep their last value.
    """
    lines = (
        line.partition(":")
        for line in _FOLDED_LINE_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    return (
        fields
        if header.startswith(_MAGIC)
        and _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
        else None
    )


class Split:
    """The byte range [``start``, ``stop``) of an archive. A record that starts in it may extend past ``stop``."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self._file = file
        self._size = file.size()
        self._start = start
        self._stop = stop
        self._base = max(start - len(BLANK_LINE), 0)
        self._held = b""
        self._held = self._read(self._base, stop - self._base + len(_MAGIC))
        self._is_compressed = self._read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        buffer_offset = offset - self._base
        if size <= 0:
            return b""
        is_buffered = 0 <= buffer_offset <= len(self._held) - size
        return (
            self._held[buffer_offset : buffer_offset + size]
            if is_buffered
            else self._file.read_at(size, offset)
        )

    def _end_of_record(self, offset: int) -> int | None:
        for size in (_READ_BYTES << doublings for doublings in count()):
            header, blank_line, _ = self._read(offset, size).partition(BLANK_LINE)
            if blank_line or len(header) < size:
                break
        if not (fields := _parse_header_fields(header)):
            return None
        end = offset + len(header) + len(BLANK_LINE) + int(fields["content-length"])
        return (
            end + len(BLANK_LINE)
            if self._read(end, len(BLANK_LINE)) == BLANK_LINE
            else None
        )

    def _end_of_member(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        prefix = b""
        while not decompressor.eof:
            chunk = self._read(offset, _READ_BYTES)
            try:
                prefix += decompressor.decompress(chunk)[: len(_MAGIC) - len(prefix)]
            except zlib.error:
                return None
            if not (chunk and _MAGIC.startswith(prefix)):
                return None
            offset += len(chunk)
        return offset - len(decompressor.unused_data)

    def candidates(self) -> list[tuple[int, int]]:
        """Return sorted (offset, successor) pairs for the candidate records that start in this split.

        Candidates may include false positives, such as records nested inside a payload.
        """
        if self._is_compressed:
            magic, prefix_len, find_end = _GZIP_MAGIC, 0, self._end_of_member
        else:
            magic, prefix_len, find_end = (
                BLANK_LINE + _MAGIC,
                len(BLANK_LINE),
                self._end_of_record,
            )
        offsets = {
            0,
            *(
                self._base + match.start() + prefix_len
                for match in re.finditer(re.escape(magic), self._held)
            ),
        }
        split_offsets = (
            offset for offset in sorted(offsets) if self._start <= offset < self._stop
        )
        return [(offset, end) for offset in split_offsets if (end := find_end(offset))]

    def records(
        self, offset: int, successor: int
    ) -> Iterator[tuple[dict[str, str], bytes]]:
        """Yield (fields, block) for each record in a candidate's byte range. A gzip member may contain several."""
        data = self._read(offset, successor - offset)
        start = 0
        data = zlib.decompress(data, _GZIP_WINDOW) if self._is_compressed else data
        while start < len(data):
            header_end = max(data.find(BLANK_LINE, start), start)
            fields = _parse_header_fields(data[start:header_end])
            block_start = header_end + len(BLANK_LINE)
            if not (
                fields
                and data.startswith(
                    BLANK_LINE, end := block_start + int(fields["content-length"])
                )
            ):
                raise CorruptArchiveError(
                    f"The member at byte {offset} holds something other than whole records."
                )
            yield fields, data[block_start:end]
            start = end + len(BLANK_LINE)
