"""Split texts into segments so that identical substrings can be routed to the same partition.

A *window* is a substring of the target length, given as a :class:`ByteLength` or :class:`WordLength`. Its *anchor*
is the minimum hash of its substrings of a shorter width (a minimizer), so equal windows have equal anchors. Adjacent
windows usually share an anchor, and a run of such windows is a *segment*. Every window belongs to exactly one
segment. Several lengths can be searched at once; a segment's *kind* is the index of its length in that list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from billferry.llm.batches import (
    lengths_to_offsets,
    ranges,
    get_string_buffers,
    find_run_starts,
    iter_batch_slices,
)
from billferry.llm.suffix_array import WORD_BYTES, SuffixSorter

SEGMENTS_SCHEMA = (
    "key binary, kind int, start int, size int, anchor bigint, digest binary"
)
SEGMENT_BYTES_SCHEMA = (
    "kind int, anchor bigint, digest binary, variants bigint, data binary"
)
RUNS_SCHEMA = "key binary, start int, size int"

# Anchor width increases with each level; at the last level it equals the window length.
MAX_LEVEL = 2

# Maximum windows per segment, since the anchor may never change in highly repetitive text.
_MAX_WINDOWS = 512

_WINDOWS_PER_BATCH = 1 << 16
_SORT_BATCH_BYTES = 1 << 20

# Size of the dictionary code that represents each word during sorting.
_CODE_BYTES = 4


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 29)) * np.uint64(0x9E3779B97F4A7C15)


def _extend_hashes(hashes: np.ndarray, width: int, target_width: int) -> np.ndarray:
    """Extend substring hashes from ``width`` to ``target_width`` by repeated doubling."""
    while step := min(width, target_width - width):
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        width = width + step
    return hashes.view(np.int64)


def _minimizers(
    hashes: np.ndarray, window_size: int, boundaries: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum hash and the indices where a segment must start, including ``boundaries``.

    In periodic text a run can contain two equal windows, but only if its anchor occurs twice. Such a run is split
    where the first occurrence leaves the window, so a segment with a unique anchor contains no repeats.
    """
    minima, width = hashes, 1
    while step := min(width, window_size - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    run_starts = np.union1d(find_run_starts(minima), boundaries)
    evictions = np.flatnonzero(hashes[: len(minima) - 1] == minima[:-1]) + 1
    first_eviction = np.searchsorted(evictions, run_starts, "right")
    return minima, np.union1d(
        run_starts, evictions[first_eviction[first_eviction < len(evictions)]]
    )


def anchors(
    text: np.ndarray, length: int, width: int, boundaries: Sequence[int] = (0,)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each ``length``-byte window and the indices where a segment must start."""
    hashes = _mix_hashes(np.ndarray(len(text) - WORD_BYTES + 1, "<u8", text, strides=1))
    return _minimizers(
        _extend_hashes(hashes, WORD_BYTES, width), length - width + 1, boundaries
    )


def _find_run_bounds(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last value of each run of consecutive integers."""
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    return (
        positions[run_starts],
        positions[run_starts] + np.diff(run_starts, append=len(positions)) - 1,
    )


@dataclass(frozen=True)
class ByteLength:
    """A window length in bytes. Windows can start at any byte offset."""

    count: int

    def __post_init__(self) -> None:
        if self.count < WORD_BYTES:
            raise ValueError(f"Repeats must be {WORD_BYTES} bytes long at least.")


@dataclass(frozen=True)
class WordLength:
    """A window length in words delimited by ASCII whitespace. Matching ignores differences in spacing."""

    count: int

    def __post_init__(self) -> None:
        if self.count * _CODE_BYTES < WORD_BYTES:
            raise ValueError(
                f"Repeats must be {WORD_BYTES // _CODE_BYTES} words long at least."
            )


Length = ByteLength | WordLength


class _ByteIndexedTexts:
    """Texts concatenated into one byte buffer, with ``offsets`` marking their boundaries."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self.offsets = get_string_buffers(texts)

    def anchors(
        self, region: slice, count: int, width: int, boundaries: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor of each window in ``region`` and the indices where a segment must start."""
        return anchors(self._data[region], count, max(width, WORD_BYTES), boundaries)

    def repeated(self, windows: np.ndarray, count: int) -> np.ndarray:
        """Return the start positions of the windows that have a duplicate."""
        return SuffixSorter(self._data).repeated(windows, count)

    def spans(
        self, text_idx: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive position ranges to byte offsets within their texts and sizes in bytes."""
        return firsts - self.offsets[text_idx], lasts + 1 - firsts


class _WordIndexedTexts:
    """Like :class:`_ByteIndexedTexts`, but with positions and ``offsets`` measured in words."""

    def __init__(self, texts: pa.Array) -> None:
        space = pa.scalar(b" ", texts.type)
        empty = pa.scalar(b"", texts.type)
        data, self._byte_offsets = get_string_buffers(
            pc.binary_join_element_wise(texts, space, empty)
        )
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        word_bounds = np.flatnonzero(np.diff(is_space, prepend=True))
        self._starts = word_bounds[::2]
        self._stops = word_bounds[1::2]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self._stops - self._starts)),
            pa.py_buffer(data[~is_space]),
        ]
        self._words = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts), buffers
        )
        self.offsets = np.searchsorted(self._starts, self._byte_offsets)

    def anchors(
        self, region: slice, count: int, width: int, boundaries: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._words[region].dictionary_encode()
        width = max(width, 1)
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        return _minimizers(
            _extend_hashes(hashes[encoded.indices.to_numpy()], 1, width),
            count - width + 1,
            boundaries,
        )

    def repeated(self, windows: np.ndarray, count: int) -> np.ndarray:
        codes = self._words.dictionary_encode().indices.to_numpy()
        return (
            SuffixSorter(codes.view(np.uint8)).repeated(
                windows * _CODE_BYTES, count * _CODE_BYTES
            )
            // _CODE_BYTES
        )

    def spans(
        self, text_idx: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._starts[firsts] - self._byte_offsets[text_idx],
            self._stops[lasts] - self._starts[firsts],
        )


_UNITS = {ByteLength: _ByteIndexedTexts, WordLength: _WordIndexedTexts}


def _iter_segments(
    rows: pa.RecordBatch, kind: int, length: Length, level: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``SEGMENTS_SCHEMA`` batches for one kind.

    Multi-row input must fit in one batch of windows, so that a text's segment boundaries never depend on other texts.
    """
    texts = _UNITS[type(length)](rows["data"])
    count = length.count
    data, byte_offsets = get_string_buffers(rows["data"])
    view = memoryview(data)
    width = (count // 6, count - count // 12, count)[level]
    # Windows starting at or after these positions would cross into the next text.
    ends = texts.offsets[1:] - count + 1
    text_bounds = np.concatenate((texts.offsets, ends))
    for base in range(0, texts.offsets[-1] - count + 1, _WINDOWS_PER_BATCH):
        n_windows = min(_WINDOWS_PER_BATCH, ends[-1] - base)
        boundaries = (
            text_bounds[(text_bounds >= base) & (text_bounds < base + n_windows)] - base
        )
        window_anchors, run_starts = texts.anchors(
            slice(base, base + n_windows + count - 1), count, width, boundaries
        )
        n_segments = -(-np.diff(run_starts, append=n_windows) // _MAX_WINDOWS)
        firsts = (
            base
            + np.repeat(run_starts, n_segments)
            + _MAX_WINDOWS * ranges(np.zeros_like(n_segments), n_segments)
        )
        lasts = np.append(firsts[1:], base + n_windows) - 1
        text_idx = np.searchsorted(texts.offsets, firsts, "right") - 1
        is_in_bounds = firsts < ends[text_idx]
        text_idx = text_idx[is_in_bounds]
        firsts = firsts[is_in_bounds]
        lasts = lasts[is_in_bounds]
        starts, sizes = texts.spans(text_idx, firsts, lasts + count - 1)
        byte_spans = zip(
            (byte_offsets[text_idx] + starts).tolist(), sizes.tolist(), strict=True
        )
        digests = [
            xxhash.xxh3_128_digest(view[start : start + size], kind)
            for start, size in byte_spans
        ]
        columns = {
            "key": rows["key"].take(text_idx),
            "kind": np.full(len(text_idx), kind, np.int32),
            "start": starts.astype(np.int32),
            "size": sizes.astype(np.int32),
            "anchor": window_anchors[firsts - base],
            "digest": pa.array(digests, pa.binary()),
        }
        yield pa.record_batch(columns)


def list_segments(
    lengths: Sequence[Length], level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map (key, data, kind) rows to ``SEGMENTS_SCHEMA`` batches with each segment's span, anchor and 128-bit digest.

    A row with a null kind yields segments of every kind. Digests differ between kinds, even for identical bytes.
    """
    for chunk in (
        batch[bounds]
        for batch in batches
        for bounds in iter_batch_slices(batch["data"])
    ):
        for kind, length in enumerate(lengths):
            rows = chunk.filter(pc.equal(chunk["kind"].fill_null(kind), kind))
            for bounds in iter_batch_slices(rows["data"], _WINDOWS_PER_BATCH):
                yield from _iter_segments(rows[bounds], kind, length, level)


def copy_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the segments listed in ``wanted`` from each row's ``data`` as ``SEGMENT_BYTES_SCHEMA`` batches."""
    for chunk in (
        batch[bounds]
        for batch in batches
        for bounds in iter_batch_slices(batch["data"], _SORT_BATCH_BYTES)
    ):
        data, offsets = get_string_buffers(chunk["data"])
        segments = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        starts = (
            offsets[chunk["wanted"].value_parent_indices()]
            + segments["start"].to_numpy()
        )
        stops = starts + segments["size"].to_numpy()
        payloads = pa.array(
            [
                data[start:stop].tobytes()
                for start, stop in zip(starts, stops, strict=True)
            ],
            pa.binary(),
        )
        yield segments.select(["kind", "anchor", "digest", "variants"]).append_column(
            "data", payloads
        )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into small batches, keeping each anchor's segments together."""
    pending: list[pa.RecordBatch] = []
    for chunk in (
        batch[bounds]
        for batch in batches
        for bounds in iter_batch_slices(batch["data"], _SORT_BATCH_BYTES)
    ):
        combined = pa.concat_batches([*pending, chunk])
        last_anchor_start = find_run_starts(combined["anchor"].to_numpy())[-1]
        pending = [combined[last_anchor_start:]]
        if last_anchor_start:
            yield combined[:last_anchor_start]
    yield from pending


def find_repeats(
    lengths: Sequence[Length], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find runs of duplicate windows by suffix sorting and yield ``RUNS_SCHEMA`` batches keyed by segment digest."""
    for batch in _rebatch_by_anchor(batches):
        kinds = batch["kind"].to_numpy()
        for kind in np.unique(kinds):
            rows = batch.filter(kinds == kind)
            length = lengths[kind]
            texts = _UNITS[type(length)](rows["data"])
            windows = ranges(
                texts.offsets[:-1], np.diff(texts.offsets) - length.count + 1
            )
            firsts, lasts = _find_run_bounds(texts.repeated(windows, length.count))
            segment_idx = np.searchsorted(texts.offsets, firsts, "right") - 1
            starts, sizes = texts.spans(segment_idx, firsts, lasts + length.count - 1)
            columns = [
                rows["digest"].take(segment_idx),
                starts.astype(np.int32),
                sizes.astype(np.int32),
            ]
            yield pa.record_batch(columns, ["key", "start", "size"])
