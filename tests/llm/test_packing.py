"""Tests that harmonic packing preserves every token and keeps padding low."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from billferry.llm.bpe import BpeTokenizer
from billferry.llm.jobs import WORD_TOKENIZER
from billferry.llm.packing import (
    HarmonicPacker,
    TokenChunk,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpus import make_edge_case_rows
from tests.support import get_final_plan


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return BpeTokenizer(tokenizer_dir / WORD_TOKENIZER)


def pack(lengths, capacity, classes, most_padding):
    packer = HarmonicPacker(capacity, classes, most_padding, first_id=0)
    for doc_id, length in enumerate(lengths):
        packer.add(
            TokenChunk(doc_id, length, 0, np.arange(length, dtype="<u4").tobytes())
        )
    packer.finish()
    return packer.take_closed().to_pylist()


def group_by_sequence(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    ):
        sequences[chunk["sequence_id"]].append(chunk)
    for sequence in sequences.values():
        assert [chunk["offset"] for chunk in sequence] == [
            0,
            *accumulate(chunk["length"] for chunk in sequence[:-1]),
        ]
    return list(sequences.values())


def count_packed_tokens(chunks):
    return Counter(
        (chunk["doc_id"], chunk["doc_tokens"], pos, token_id)
        for chunk in chunks
        for pos, token_id in enumerate(
            np.frombuffer(chunk["ids"], "<u4").tolist(), chunk["start"]
        )
    )


def reference_packing(lengths, capacity, classes, most_padding):
    """Chunk all documents, pack by size class, and return (size class, [(doc_id, position), ...]) per sequence."""

    def get_size_class(length):
        return next(k for k in count(1) if capacity / (k + 1) < length <= capacity / k)

    chunks_by_class, leftover, sequences = defaultdict(list), [], []
    for doc_id, size in enumerate(lengths):
        remaining = [(doc_id, pos) for pos in range(size)]
        while remaining:
            length = min(len(remaining), capacity)
            if (
                get_size_class(length) < classes
                and get_size_class(length) * length < (1 - most_padding) * capacity
            ):
                length = max(
                    shorter
                    for shorter in range(1, length)
                    if get_size_class(shorter) > get_size_class(length)
                )
            chunk = remaining[:length]
            remaining = remaining[length:]
            if get_size_class(length) < classes:
                chunks_by_class[get_size_class(length)].append(chunk)
            else:
                leftover += chunk
    for k, chunks in sorted(chunks_by_class.items()):
        n_packed = len(chunks) - len(chunks) % k
        sequences += [
            (k, sum(chunks[start : start + k], [])) for start in range(0, n_packed, k)
        ]
        leftover += sum(chunks[n_packed:], [])
    return sequences + [
        (0, leftover[start : start + capacity])
        for start in range(0, len(leftover), capacity)
    ]


@settings(deadline=None)
@given(
    lengths=st.lists(st.integers(1, 150), max_size=60),
    capacity=st.integers(1, 100),
    classes=st.integers(1, 12),
    most_padding=st.sampled_from([0, 0.02, 0.25, 1]),
)
def test_packing_matches_reference(lengths, capacity, classes, most_padding):
    actual = [
        (
            sequence[0]["size_class"],
            [
                (row["doc_id"], row["start"] + n)
                for row in sequence
                for n in range(row["length"])
            ],
        )
        for sequence in group_by_sequence(
            pack(lengths, capacity, classes, most_padding)
        )
    ]
    assert sorted(actual) == sorted(
        reference_packing(lengths, capacity, classes, most_padding)
    )


def test_unsplit_documents_are_packed_by_size_class():
    sequences = group_by_sequence(
        pack([7, 5, 4, 6, 4, 14, 4, 1], capacity=12, classes=4, most_padding=1)
    )
    assert [[chunk["length"] for chunk in sequence] for sequence in sequences] == [
        [7],
        [5, 6],
        [12],
        [4, 4, 4],
        [2, 1],
    ]


@settings(deadline=None)
@given(lengths=st.lists(st.integers(1, 300), max_size=60), classes=st.integers(1, 12))
def test_each_token_is_packed_once_within_padding_limit(lengths, classes):
    chunks = pack(lengths, capacity=100, classes=classes, most_padding=0.1)
    assert count_packed_tokens(chunks) == {
        (doc_id, size, n, n): 1
        for doc_id, size in enumerate(lengths)
        for n in range(size)
    }
    sequences = group_by_sequence(chunks)
    for sequence in sequences:
        n_tokens = sum(chunk["length"] for chunk in sequence)
        size_class = sequence[0]["size_class"]
        assert n_tokens <= 100 and (n_tokens >= 90 or sequence is sequences[-1])
        assert (
            not size_class
            or [100 // chunk["length"] for chunk in sequence]
            == [size_class] * size_class
        )


def test_pack_documents_preserves_all_tokens_without_shuffle(
    tokenizer, tokenizer_dir, awkward_docs
):
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        ids = [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    packed_df = pack_documents(awkward_docs, tokenizer, end_id=1)
    chunks = packed_df.toArrow().to_pylist()
    assert count_packed_tokens(chunks) == expected
    assert "Exchange" not in get_final_plan(packed_df)

    assembled = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, pad_id=7).collect()
    }
    for sequence in group_by_sequence(chunks):
        ids = b"".join(chunk["ids"] for chunk in sequence)
        assert assembled.pop(sequence[0]["sequence_id"]) == ids + b"\7\0\0\0" * (
            2048 - len(ids) // 4
        )
    assert not assembled


def test_empty_input_returns_no_rows(tokenizer, no_docs):
    assert pack_documents(no_docs, tokenizer, end_id=1).isEmpty()
