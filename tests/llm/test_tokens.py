"""Tests that encoding, decoding and token counts match the tokenizers library."""

from __future__ import annotations

import json
from collections import Counter
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from billferry.llm.bpe import BpeTokenizer, decode_ids, encode_texts
from billferry.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from billferry.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    preserves_conflicting_columns,
    prose,
)
from tests.support import rows_of

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "'s",
        "'",
        "a",
        "aa",
        "1",
        ".",
        "Σ",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join)


@pytest.fixture(scope="module")
def pairs(tokenizer_dir):
    paths = {name: tokenizer_dir / name for name in (BYTE_TOKENIZER, WORD_TOKENIZER)}
    return {
        name: (BpeTokenizer(path), Tokenizer.from_file(str(path)))
        for name, path in paths.items()
    }


def reference_token_ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=100, deadline=None)
@given(texts=st.lists(TEXTS, max_size=8))
def test_encode_matches_reference(pairs, name, texts):
    tokenizer, reference = pairs[name]
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(reference, text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize(
    "letters", [ascii_lowercase, "acgt", "-=_*", "ÃÂ", "日本語のテキスト"]
)
@pytest.mark.parametrize("run_lengths", [(1,), (1, 1, 2, 3), (1, 2, 7, 64, 301, 600)])
def test_long_word_merges_match_reference(pairs, name, letters, run_lengths):
    tokenizer, reference = pairs[name]
    rng = Random(0)
    texts = [
        "".join(
            letter * rng.choice(run_lengths)
            for letter in rng.choices(letters, k=num_runs)
        )
        for num_runs in (3, 150, 1, 1_500)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(reference, text) for text in texts
    ]


@settings(max_examples=100, deadline=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(50_200, 50_300)))
def test_decode_matches_reference(pairs, ids):
    tokenizer, reference = pairs[BYTE_TOKENIZER]
    decoded = tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False)]


def test_dataframe_encode_decode_round_trip(pairs, awkward_docs):
    tokenizer, reference = pairs[BYTE_TOKENIZER]
    result = decode_ids(
        encode_texts(awkward_docs.selectExpr("*", "0 AS ids"), tokenizer), tokenizer
    )
    expected = [
        (doc_id, reference_token_ids(reference, text), text or "")
        for doc_id, text in make_edge_case_rows()
    ]
    assert rows_of(result.select("doc_id", "ids", "decoded")) == expected
    assert preserves_conflicting_columns(result)


def test_text_larger_than_batch_is_not_truncated(pairs, frame):
    tokenizer, _ = pairs[BYTE_TOKENIZER]
    docs = frame("text string", (prose(1_000, 0) * 500,), ("after",))
    assert (
        decode_ids(encode_texts(docs, tokenizer), tokenizer)
        .filter("decoded = text")
        .count()
        == 2
    )


def test_decode_skips_null_and_unknown_ids(pairs, frame):
    decoded = decode_ids(
        frame("ids array<int>", (None,), ([64, None, -5, 99_999, 65],)),
        pairs[BYTE_TOKENIZER][0],
    )
    assert rows_of(decoded.select("decoded")) == [("",), ("ab",)]


@pytest.mark.parametrize("broadcast_rows", [0, 100, 1_000_000])
def test_token_counts_are_independent_of_broadcast_limit(
    pairs, awkward_docs, broadcast_rows
):
    tokenizer, reference = pairs[BYTE_TOKENIZER]
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(reference, text)))
        for doc_id, text in set(make_edge_case_rows())
    ]
    assert Counter(
        rows_of(count_tokens(awkward_docs, tokenizer, broadcast_rows=broadcast_rows))
    ) == Counter(expected)


def test_empty_input(pairs, no_docs):
    tokenizer, _ = pairs[BYTE_TOKENIZER]
    assert (
        rows_of(decode_ids(encode_texts(no_docs, tokenizer), tokenizer))
        == rows_of(count_tokens(no_docs, tokenizer))
        == []
    )


def test_rejects_unsupported_tokenizer(tokenizer_dir, tmp_path):
    definition = json.loads(
        (tokenizer_dir / BYTE_TOKENIZER).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps({**definition, "normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        BpeTokenizer(tmp_path / "other.json")
