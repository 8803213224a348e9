"""Tests for Lempel-Ziv fingerprints, which estimate the Jaccard similarity of phrase dictionaries."""

from __future__ import annotations

import pytest

from billferry.llm.fingerprints import (
    estimate_jaccard,
    parse_lz78_phrases,
    with_fingerprints,
)
from tests.llm.corpus import make_edge_case_rows, preserves_conflicting_columns, prose
from tests.support import rows_of


def dictionary(text):
    """Build the reference LZ78 phrase set by repeatedly consuming the shortest unseen prefix."""
    phrases, start = set(), 0
    while stop := next(
        (
            stop
            for stop in range(start + 1, len(text) + 1)
            if text[start:stop] not in phrases
        ),
        None,
    ):
        phrases.add(text[start:stop])
        start = stop
    return phrases


def reference_signature(text):
    def mix64(value):
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            value = (value ^ value >> shift) * factor % 2**64
        return value ^ value >> 31

    sums = (
        sum(mix64(pos << 32 | ord(char)) for pos, char in enumerate(phrase, 1))
        for phrase in dictionary(text)
    )
    return sorted({mix64(total % 2**64) >> 33 for total in sums})[:128]


def test_lz78_phrases_are_shortest_unseen_prefixes():
    assert parse_lz78_phrases("abababaab") == ["a", "b", "ab", "aba"]
    assert parse_lz78_phrases("") == []


@pytest.mark.parametrize(("size", "tolerance"), [(128, 0.15), (100_000, 1e-9)])
def test_jaccard_estimate_matches_exact_phrase_similarity(frame, size, tolerance):
    text, other = prose(900, 1), prose(900, 2)
    pairs = [(text, text[:pos] + other[pos:]) for pos in (0, 2_000, 4_000)] + [
        (text, text),
        (text, "жук"),
        ("ab", ""),
    ]
    fingerprints_df = with_fingerprints(
        frame("a string, b string", *pairs, (None, "")),
        {"a": "first", "b": "second"},
        size,
    )
    dictionaries = [(dictionary(a), dictionary(b)) for a, b in pairs]
    expected = [*(len(a & b) / len(a | b) for a, b in dictionaries), 1]
    actual = [
        value
        for (value,) in rows_of(
            fingerprints_df.select(estimate_jaccard("first", "second", size))
        )
    ]
    assert actual == pytest.approx(expected, abs=tolerance)


def test_fingerprint_depends_only_on_text(awkward_docs):
    fingerprints_df = with_fingerprints(awkward_docs)
    actual = rows_of(fingerprints_df.select("text", "fingerprint"))
    assert [hashes for _, hashes in actual] == [
        reference_signature(text or "") for _, text in make_edge_case_rows()
    ]
    assert dict(actual) == dict(
        rows_of(
            with_fingerprints(awkward_docs.repartition(3)).select("text", "fingerprint")
        )
    )
    assert preserves_conflicting_columns(fingerprints_df)


def test_empty_input_returns_no_rows(no_docs):
    assert rows_of(with_fingerprints(no_docs)) == []
