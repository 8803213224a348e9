"""Compute exact counts of all frequent phrases in a corpus using bounded memory.

Each task maps words to ids and counts the longest phrase starting at each word in a HAT-trie. The count of a
shorter phrase is the sum over its subtree. When the trie is full, subtrees are spilled as sorted runs,
one per prefix partition. Each partition's runs are then shuffled to a single task and merged.

Nearly all long phrases are rare, so counting takes two passes. The first counts unigrams and bigrams. The second
counts longer phrases only if all their bigrams are frequent, a necessary condition for the phrase to be frequent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.llm.batches import (
    lengths_to_offsets,
    get_string_buffers,
    find_run_starts,
    scramble,
    iter_batch_slices,
)
from billferry.llm.documents import text_of
from billferry.llm.hat_trie import ID, HatTrie
from billferry.operators.skew import shuffle_partitions
from billferry.workspace import materialize, materialize_with_metrics

UNKNOWN_LANGUAGE = "und"

# Lowercase ASCII letters, map word separators to spaces, and map clause delimiters to line feeds.
_CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(
        bytes.maketrans(
            b"\t" + _CLAUSE_DELIMITERS, b" " + b"\n" * len(_CLAUSE_DELIMITERS)
        )
    )
)

# A key is a language followed by words. Keys are partitioned by language and first bigram, then salted by the
# remaining words across _PREFIX_SPREAD partitions to limit skew, since one bigram may start a large share of phrases.
_PAIR, _PREFIX_SPREAD = 2, 64

_RUNS = "partition bigint, keys binary, counts array<bigint>"
_COUNTS = "key string, count bigint"
_BLOOM_BITS_PER_PAIR = 32

# Batch sizes: bytes of text to split into words, and number of keys to decode to strings.
_SLICE_BYTES, _SPELT_KEYS = 1 << 20, 1 << 15


@dataclass(frozen=True)
class CountingLimits:
    """Memory limits for phrase counting. These do not affect results.

    Attributes:
        trie_keys: Maximum keys in a trie before it spills. A task's vocabulary limit is half this value.
        container_keys: Maximum keys in a HAT-trie container before it bursts.
        partition_bytes: Bytes of corpus text per prefix partition.
        sieve_bytes: Maximum size of the broadcast Bloom filter of frequent bigrams. A more saturated filter
            lets more rare phrases through.
    """

    trie_keys: int = 500_000
    container_keys: int = 1 << 15
    partition_bytes: int = 4 << 20
    sieve_bytes: int = 32 << 20


def _split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Split texts into words. Each text must end in a line feed.

    Returns the word count per text, all words, and whether each word is followed by another in the same clause.
    """
    data, offsets = get_string_buffers(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_clause_end = normalized == ord("\n")
    in_word = ~is_clause_end & (normalized != ord(" "))
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(stops - starts)),
        pa.py_buffer(normalized[in_word]),
    ]
    continues_clause = np.ones(len(starts) + 1, bool)
    continues_clause[np.searchsorted(starts, np.flatnonzero(is_clause_end))] = False
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return np.diff(np.searchsorted(starts, offsets)), words, continues_clause[1:]


def _hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def _hash_keys(levels: Iterable[np.ndarray]) -> np.ndarray:
    """Combine word hashes into one hash per key that is consistent across tasks."""
    hashes = np.uint64(0)
    for level in levels:
        hashes = scramble(hashes + level)
    return hashes


def _bloom_positions(
    hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and two-bit mask for each hash."""
    one = np.uint64(1)
    return ((hashes >> 12) % num_cells).view(np.int64), one << (hashes & 63) | one << (
        hashes >> 6 & 63
    )


def _argsort_ranks(ranks: np.ndarray, base: int) -> np.ndarray:
    """Lexicographically argsort columns of ranks below ``base``, packing levels into one int64 while they fit."""
    packed = np.zeros(ranks.shape[1], np.int64)
    for level in ranks:
        if (int(packed.max()) + 1) * base >= 1 << 63:
            packed = np.unique(packed, return_inverse=True)[1]
        packed = packed * base + level
    return np.argsort(packed)


class _Vocabulary:
    """Task-local mapping from words to ids, starting at 1. Id 0 pads keys whose clause ends early."""

    def __init__(self) -> None:
        self._ids = defaultdict(count(1).__next__)

    def __len__(self) -> int:
        return len(self._ids)

    def ids(self, words: list[bytes]) -> np.ndarray:
        """Return the id of each word, assigning new ids to unseen words."""
        return np.fromiter(map(self._ids.__getitem__, words), ID, len(words))

    def by_id(self) -> tuple[pa.Array, np.ndarray]:
        """Return words and their hashes, indexed by id. Words get a trailing space so that keys sort in word order."""
        suffixed = pc.binary_join_element_wise(
            pa.array(self._ids.keys(), pa.binary()), b"", b" "
        )
        return pa.concat_arrays([pa.array([b""]), suffixed]), _hash_words(
            [b"", *self._ids]
        )


@dataclass(frozen=True)
class _CountingPass:
    """A pass that counts phrases whose word count is in ``sizes``.

    If a Bloom filter (``sieve``) is set, a phrase is counted only if all its bigrams pass the filter.
    """

    sizes: range
    partitions: int
    limits: CountingLimits
    sieve: Broadcast | None = None

    def _longest_phrases(
        self, rows: pa.RecordBatch, vocabulary: _Vocabulary
    ) -> np.ndarray:
        """Return the key of the longest eligible phrase starting at each word."""
        word_counts, encoded, has_next = _split_words(rows["text"])
        languages = rows["language"].to_pylist()
        words = encoded.dictionary.to_pylist()
        codes = encoded.indices.to_numpy()
        if self.sieve is not None:
            hashes = _hash_words(words)[codes]
            lang_hashes = np.repeat(_hash_words(languages), word_counts)
            cell, bits = _bloom_positions(
                _hash_keys([lang_hashes, hashes, np.roll(hashes, -1)]),
                len(self.sieve.value),
            )
            has_next &= self.sieve.value[cell] & bits == bits
        ids = vocabulary.ids(words)[codes]
        in_phrase = np.ones(len(codes), bool)
        levels = [np.repeat(vocabulary.ids(languages), word_counts)]
        for offset in range(self.sizes[-1]):
            levels.append(np.roll(ids, -offset) * in_phrase)
            in_phrase &= np.roll(has_next, -offset)
        return np.stack(levels).compress(levels[self.sizes[0]] != 0, 1)

    def _subtree_sums(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate sorted keys by each prefix length in ``sizes``, returning padded, sorted prefixes and counts."""
        is_group_start = np.arange(len(counts)) == 0
        prefix_counts = []
        for size, ids in enumerate(keys):
            is_group_start[1:] |= ids[1:] != ids[:-1]
            if size in self.sizes:
                starts = np.flatnonzero(is_group_start)
                sums = np.stack(
                    [starts * len(keys) + size, np.add.reduceat(counts, starts)]
                )
                prefix_counts.append(sums.compress(ids[starts] != 0, 1))
        positions, sums = np.hstack(prefix_counts)
        order = np.argsort(positions, kind="stable")
        starts, sizes = np.divmod(positions[order], len(keys))
        return (
            keys.take(starts, 1) * (np.arange(len(keys))[:, None] <= sizes),
            sums[order],
        )

    def _partitions(self, keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
        prefix, suffix = (
            _hash_keys(word_hashes[ids] for ids in levels)
            for levels in np.split(keys, [1 + _PAIR])
        )
        return ((prefix + suffix % _PREFIX_SPREAD) % self.partitions).astype(
            np.min_scalar_type(self.partitions)
        )

    def _spill(
        self, trie: HatTrie, vocabulary: _Vocabulary, keep: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Spill trie subtrees as per-partition runs of decoded, newline-delimited keys sorted in byte order."""
        if len(trie) <= keep:
            return
        keys, counts = map(np.hstack, zip(*trie.spill(keep), strict=True))
        words, hashes = vocabulary.by_id()
        order = _argsort_ranks(
            pc.rank(words).to_numpy().astype(ID)[keys], len(words) + 1
        )
        keys, counts = keys.take(order, 1), counts[order]
        keys, counts = self._subtree_sums(keys, counts)
        partition = self._partitions(keys, hashes)
        for chunk in np.array_split(
            np.argsort(partition, kind="stable"), len(counts) // _SPELT_KEYS + 1
        ):
            starts = find_run_starts(partition[chunk])
            decoded = pc.binary_join_element_wise(
                *(words.take(ids[chunk]) for ids in keys), b""
            )
            lines, sums = (
                pa.ListArray.from_arrays([*starts, len(chunk)], values)
                for values in (decoded, counts[chunk])
            )
            partition_ids = partition[chunk[starts]].astype(np.int64)
            yield pa.record_batch(
                {
                    "partition": partition_ids,
                    "keys": pc.binary_join(lines, b"\n"),
                    "counts": sums,
                }
            )
        pa.default_memory_pool().release_unused()

    def spill_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count phrases in one task's (language, text) rows and yield the counts as sorted runs."""
        width, limits = 1 + self.sizes[-1], self.limits
        trie = HatTrie(width, limits.container_keys)
        vocabulary = _Vocabulary()
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"], _SLICE_BYTES)
        ):
            trie.add(self._longest_phrases(rows, vocabulary))
            if len(vocabulary) > limits.trie_keys // 2:
                yield from self._spill(trie, vocabulary)
                trie = HatTrie(width, limits.container_keys)
                vocabulary = _Vocabulary()
            elif len(trie) > limits.trie_keys:
                yield from self._spill(trie, vocabulary, keep=limits.trie_keys // 4)
        yield from self._spill(trie, vocabulary)

    def frequent(self, texts: DataFrame, min_count: int) -> DataFrame:
        """Return (key, count, size) for phrases that occur at least ``min_count`` times."""

        def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            runs, num_pending = [], 0
            for batch in batches:
                for row_slice in iter_batch_slices(
                    batch["counts"], self.limits.trie_keys // 2
                ):
                    keys = (
                        pc.split_pattern(batch["keys"][row_slice], b"\n")
                        .flatten()
                        .cast(pa.string())
                    )
                    runs.append(
                        pa.record_batch(
                            {"key": keys, "count": batch["counts"][row_slice].flatten()}
                        )
                    )
                    num_pending += len(keys)
                    if num_pending > max(self.limits.trie_keys, len(runs[0])):
                        runs, num_pending = [_merged(runs)], 0
            yield _merged(runs, min_count)
            pa.default_memory_pool().release_unused()

        merged = (
            texts.mapInArrow(self.spill_runs, _RUNS)
            .groupBy("partition")
            .applyInArrow(merge_runs, _COUNTS)
        )
        return merged.withColumn("size", F.regexp_count("key", F.lit(" ")) - 1)


def _merged(runs: list[pa.RecordBatch], min_count: int = 1) -> pa.RecordBatch:
    """Merge sorted runs, summing counts by key and dropping keys with a total below ``min_count``."""
    rows = pa.concat_batches(runs)
    rows = rows.take(pc.array_sort_indices(rows["key"]))
    starts = np.flatnonzero(
        np.append(True, pc.not_equal(rows["key"][1:], rows["key"][:-1]))
    )
    counts = np.add.reduceat(rows["count"].to_numpy(), starts)
    is_frequent = counts >= min_count
    return pa.record_batch(
        {"key": rows["key"].take(starts[is_frequent]), "count": counts[is_frequent]}
    )


def _build_bloom_filter(bigrams: DataFrame, num_cells: int) -> np.ndarray:
    """Build a Bloom filter of bigram keys with ``num_cells`` 64-bit cells."""

    def compute_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch["key"].cast(pa.binary()), b" ")
            levels = (
                _hash_words(pc.list_element(words, level).to_pylist())
                for level in range(1 + _PAIR)
            )
            cell, bits = _bloom_positions(_hash_keys(levels), num_cells)
            yield pa.record_batch({"cell": cell, "bits": bits.view(np.int64)})

    positions = bigrams.select("key").mapInArrow(
        compute_positions, "cell bigint, bits bigint"
    )
    cell_masks = positions.groupBy("cell").agg(F.bit_or("bits")).toArrow()
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return bloom_filter.view(np.uint64)


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Return (lang, phrase, size, count) for phrases of up to ``max_words`` words seen at least ``min_count`` times.

    ASCII letters are lowercased. Text is split into clauses on ``.,;:!?`` and line breaks, then into words on spaces
    and tabs. A phrase is ``size`` consecutive words within a clause, joined by spaces. Overlapping occurrences are
    all counted. The empty phrase (size 0) holds the total word count for its language.

    A null ``lang`` becomes 'und', and a null or empty text has no words. Every row is counted in full, including
    duplicates, and other columns are ignored. The input is scanned three times, so pass a materialized table.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("A phrase needs one word and one occurrence at least.")
    # Hex-encode the language so that any value is safe to use as the first word of a key.
    language = F.hex(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    ).cast("binary")
    texts = docs.select(
        language.alias("language"), F.concat(text_of(), F.lit("\n")).alias("text")
    )
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = max(shuffle_partitions(docs), text_bytes // limits.partition_bytes)

    first_pass = _CountingPass(range(min(max_words, _PAIR) + 1), num_partitions, limits)
    is_bigram = F.col("size") == _PAIR
    counts, metrics = materialize_with_metrics(
        first_pass.frequent(texts, min_count), pairs=F.count_if(is_bigram)
    )
    if max_words > _PAIR and metrics["pairs"]:
        num_cells = min(
            -(-metrics["pairs"] * _BLOOM_BITS_PER_PAIR // 64), limits.sieve_bytes // 8
        )
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(counts.filter(is_bigram), num_cells)
        )
        second_pass = replace(
            first_pass, sizes=range(_PAIR + 1, max_words + 1), sieve=bloom_filter
        )
        counts = counts.union(materialize(second_pass.frequent(texts, min_count)))
        bloom_filter.destroy()
    return counts.withColumn("words", F.split("key", " ")).selectExpr(
        "string(unhex(words[0])) AS lang",
        "array_join(slice(words, 2, size), ' ') AS phrase",
        "size",
        "count",
    )
