"""Process text with NumPy and Arrow in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use roughly 30 times as much memory as the input text.
BATCH_BYTES = 2 << 20


def iter_batch_slices(
    values: pa.Array, max_batch_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of at most ``max_batch_size`` string bytes or list items. An oversized value gets its own slice."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(
        np.maximum(length_func(values).fill_null(0).to_numpy(), 1)
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_batch_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_batched(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    max_batch_size: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a string or array column as a batched Arrow UDF. ``return_type`` is a DDL type string."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch, max_batch_size):
                yield func(batch[batch_slice])

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it in every filter that uses its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def max_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int, lower_bound: float
) -> np.ndarray:
    """Return the maximum value of each group, clamped to at least ``lower_bound``."""
    max_values = np.full(num_groups, lower_bound, values.dtype)
    np.maximum.at(max_values, group_ids, values)
    return max_values


def scramble(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, a bijective mixing function."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Flatten lists and dictionary-encode their non-empty strings in order. Return (row indices, codes, dictionary)."""
    values = lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(values), 0)
    encoded = values.filter(is_non_empty).dictionary_encode()
    return (
        pc.list_parent_indices(lists).filter(is_non_empty).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and encode the words with :func:`dictionary_encode_lists`."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))
