"""Pack documents into training sequences with the Harmonic bin packing algorithm (Lee and Lee, 1985).

A chunk longer than 1/(k+1) and at most 1/k of the capacity is in size class k, and a class k sequence holds
exactly k chunks. This requires no sorting or coordination between workers, so there is no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.llm.batches import BATCH_BYTES, iter_batch_slices
from billferry.llm.bpe import BpeTokenizer
from billferry.llm.documents import text_of

ID_BYTES = 4

_INTEGER_COLUMNS = (
    "doc_id",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
    "size_class",
)
_PLACEMENT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)

# Size class for sequences filled with small and leftover chunks.
_MIXED_SIZE_CLASS = 0


class TokenChunk(NamedTuple):
    """A contiguous range of a document's token ids, encoded as little-endian uint32."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def part(self, start: int, length: int) -> TokenChunk:
        """Return a slice of up to ``length`` tokens beginning at ``start``."""
        ids = self.ids[start * ID_BYTES : (start + length) * ID_BYTES]
        return TokenChunk(self.doc_id, self.doc_tokens, self.start + start, ids)


class HarmonicPacker:
    """Per-worker bin packer that keeps one open sequence for each size class."""

    def __init__(
        self, capacity: int, classes: int, most_padding: float, first_id: int
    ) -> None:
        self._capacity, self._classes = capacity, classes
        self._least_fill = (1 - most_padding) * capacity
        self._next_id = first_id
        self._open: dict[int, list[TokenChunk]] = defaultdict(list)
        self._mixed_room = capacity
        self._placed: list[tuple] = []

    def add(self, document: TokenChunk) -> None:
        """Split a document into chunks that fit their size classes, and append each to its class's open sequence."""
        start = 0
        while start < document.length:
            chunk = document.part(start, self._next_length(document.length - start))
            start += chunk.length
            size_class = self._capacity // chunk.length
            if size_class >= self._classes:
                self._mix_in(chunk)
                continue
            self._open[size_class].append(chunk)
            if len(self._open[size_class]) == size_class:
                self._close(size_class)

    def finish(self) -> None:
        """Repack and close all open sequences, so that only the last one is partially filled."""
        for size_class in sorted(self._open.keys() - {_MIXED_SIZE_CLASS}):
            for chunk in self._open.pop(size_class):
                self._mix_in(chunk)
        if self._open[_MIXED_SIZE_CLASS]:
            self._close(_MIXED_SIZE_CLASS)

    def take_closed(self) -> pa.RecordBatch:
        """Return the chunks of all sequences closed since the last call."""
        placements, self._placed = self._placed, []
        return pa.RecordBatch.from_struct_array(
            pa.array(placements, pa.struct(_PLACEMENT_SCHEMA))
        )

    def _next_length(self, remaining: int) -> int:
        """Return ``remaining`` if its size class would meet the minimum fill, else the next class's maximum length."""
        size_class = self._capacity // remaining
        if (
            size_class >= self._classes
            or size_class
            and size_class * remaining >= self._least_fill
        ):
            return remaining
        return self._capacity // (size_class + 1)

    def _mix_in(self, chunk: TokenChunk) -> None:
        while chunk.length:
            head = chunk.part(0, self._mixed_room)
            self._open[_MIXED_SIZE_CLASS].append(head)
            self._mixed_room -= head.length
            if not self._mixed_room:
                self._close(_MIXED_SIZE_CLASS)
                self._mixed_room = self._capacity
            chunk = chunk.part(head.length, chunk.length)

    def _close(self, size_class: int) -> None:
        offset = 0
        for chunk in self._open.pop(size_class):
            placement = (self._next_id, offset, size_class)
            self._placed.append(
                (
                    chunk.doc_id,
                    chunk.doc_tokens,
                    chunk.start,
                    chunk.length,
                    *placement,
                    chunk.ids,
                )
            )
            offset += chunk.length
        self._next_id += 1


def pack_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    *,
    end_id: int,
    capacity: int = 2048,
    classes: int = 24,
    most_padding: float = 0.02,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``doc_tokens``, its ``start`` in the document, ``length``,
    ``sequence_id``, its ``offset`` in the sequence, the sequence's ``size_class`` and the ``ids`` as little-endian
    uint32. A document is split if the unused fraction of its slot in a sequence would exceed ``most_padding``;
    at 1, only documents longer than the capacity are split. Chunks of size class ``classes`` or higher,
    and those left over at the end of a partition, are packed into class 0 sequences filled to capacity.

    A null or empty text produces only the end id. All rows are packed, including those with null or duplicate
    ids, and other columns are ignored. Sequence ids are unique but not consecutive: the upper 32 bits hold the
    input partition id, so a failed task can be retried without affecting other tasks' sequences.
    """
    if capacity < 1 or classes < 1 or not 0 <= most_padding <= 1:
        raise ValueError(
            "capacity and classes must be positive, and most_padding between 0 and 1."
        )
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(
            capacity, classes, most_padding, TaskContext.get().partitionId() << 32
        )
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"], 2 * BATCH_BYTES)
        ):
            for doc_id, ids in zip(
                rows["doc_id"].to_pylist(), tokenizer.encode(rows["text"]), strict=True
            ):
                packer.add(
                    TokenChunk(
                        doc_id,
                        len(ids) + 1,
                        0,
                        ids.values.to_numpy().astype("<u4").tobytes() + end_bytes,
                    )
                )
            yield packer.take_closed()
        packer.finish()
        yield packer.take_closed()

    schema = ", ".join(f"`{name}` bigint" for name in _INTEGER_COLUMNS) + ", ids binary"
    return docs.select("doc_id", text_of().alias("text")).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return (sequence_id, offsets, n_tokens, ids) per sequence, with chunk offsets and ids padded to ``capacity``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.offset").alias("offsets"),
        "n_tokens",
        padded.alias("ids"),
    )
