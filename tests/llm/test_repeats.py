"""Tests for suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from billferry.llm.documents import text_to_bytes
from billferry.llm.repeats import remove_byte_spans, remove_repeats, with_repeated_spans
from billferry.llm.segments import WordLength, anchors
from billferry.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from billferry.operators.skew import SKEW_THRESHOLD_SETTING
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"\0", b"\xff", b"\0" * 70, b"ab" * 50, b"a" * 130]),
    max_size=12,
)


def reference_span_dedup(texts, length):
    """Yield each text's repeated spans and remaining bytes by counting all byte n-grams."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        covered = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        remaining = bytes(
            value
            for value, is_covered in zip(data, covered, strict=True)
            if not is_covered
        )
        yield tuple(run.span() for run in re.finditer(b"\1+", covered)), remaining


def reference_passage_spans(texts, word_count):
    """Yield each text's repeated passage spans by counting all word n-grams."""
    windows_by_text = []
    for text in texts:
        words = list(re.finditer(rb"\S+", (text or "").encode()))
        ngrams = [words[i : i + word_count] for i in range(len(words) - word_count + 1)]
        windows_by_text.append(
            [
                (
                    b" ".join(word[0] for word in ngram),
                    ngram[0].start(),
                    ngram[-1].end(),
                )
                for ngram in ngrams
            ]
        )
    counts = Counter(
        passage for windows in windows_by_text for passage, _, _ in windows
    )
    for windows in windows_by_text:
        spans = []
        for passage, start, stop in windows:
            if counts[passage] > 1:
                spans.append(
                    (spans.pop()[0] if spans and start <= spans[-1][1] else start, stop)
                )
        yield tuple(spans)


def assert_spans_and_passages_match_reference(
    frame, rows, length, word_count, **options
):
    actual = with_repeated_spans(
        frame(DOCS_SCHEMA, *rows),
        length,
        also={"passages": WordLength(word_count)},
        **options,
    ).collect()
    ids, texts = zip(*rows, strict=True)
    byte_spans = [spans for spans, _ in reference_span_dedup(texts, length)]
    expected = Counter(
        zip(ids, byte_spans, reference_passage_spans(texts, word_count), strict=True)
    )
    assert (
        Counter((row.doc_id, tuple(row.spans), tuple(row.passages)) for row in actual)
        == expected
    )


def assert_span_dedup_matches_reference(docs, rows, length, **options):
    actual = with_repeated_spans(docs, length, **options)
    actual = actual.select(
        "doc_id", "spans", remove_byte_spans(text_to_bytes(), F.col("spans"))
    ).collect()
    ids, texts = zip(*rows, strict=True)
    expected = zip(ids, reference_span_dedup(texts, length), strict=True)
    assert Counter(
        (doc_id, (tuple(map(tuple, spans)), remaining))
        for doc_id, spans, remaining in actual
    ) == Counter(expected)


def test_difference_cover_generates_all_residues():
    assert set(
        (np.subtract.outer(DIFFERENCE_COVER, DIFFERENCE_COVER) % PERIOD).ravel()
    ) == set(range(PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    text=REPETITIVE_CHUNKS.map(b"".join) | st.binary(max_size=200),
    step=st.integers(1, 3),
)
def test_concatenated_buckets_equal_suffix_array(text, step):
    starts = np.arange(0, len(text), step)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        starts, bucket_size=64
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        starts.tolist(), key=lambda start: text[start:]
    )


def test_bucket_size_is_bounded():
    text = np.frombuffer(prose(10_000, 0).encode(), np.uint8)
    assert (
        max(
            map(
                len,
                SuffixSorter(text).sorted_buckets(
                    np.arange(len(text)), bucket_size=2_000
                ),
            )
        )
        < 4_000
    )


@pytest.mark.parametrize("width", [8, 11, 37, 40])
def test_anchor_depends_only_on_its_window(width):
    text = np.frombuffer(prose(30, 0).encode(), np.uint8)
    per_window_anchors = [
        anchors(text[i : i + 40], 40, width)[0][0] for i in range(len(text) - 39)
    ]
    assert anchors(text, 40, width)[0].tolist() == per_window_anchors


@settings(max_examples=300, deadline=None)
@given(
    parts=st.lists(
        st.tuples(st.binary(min_size=1, max_size=30), st.integers(1, 12)), max_size=4
    )
)
def test_segment_with_unique_anchor_has_no_repeats(parts):
    text = b"".join(chunk * repeats for chunk, repeats in parts).ljust(24)
    window_anchors, starts = anchors(np.frombuffer(text, np.uint8), 24, 8)
    segment_counts = Counter(window_anchors[starts])
    window_counts = Counter(text[i : i + 24] for i in range(len(window_anchors)))
    assert all(
        segment_counts[anchor] > 1
        for i, anchor in enumerate(window_anchors)
        if window_counts[text[i : i + 24]] > 1
    )


def test_span_dedup_matches_reference_at_400_byte_threshold(frame):
    a, b, c = (Random(seed).randbytes(400).hex() for seed in range(3))
    texts = [
        *(f"{delimiter}{a[:399]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{a[400:]}{delimiter}" for delimiter in "<>"),
        *(b[:400] + c[:400], b[:400], c[:400] + "-" + b[:400]),
        *(b[400:600], b[600:], b[400:]),
        *("x" * 400, "y" * 401, "жи" * 40_000, c[400:] + "!" + c[400:]),
        prose(30_000, 0)[60_000:62_000],
    ]
    rows = [*enumerate(texts, 200), *make_edge_case_rows()]
    assert_span_dedup_matches_reference(frame(DOCS_SCHEMA, *rows), rows, 400)


def test_splitting_skewed_anchors_preserves_spans(frame, configure):
    configure({SKEW_THRESHOLD_SETTING: "30"})
    rng, passage = Random(0), prose(9, 1)
    texts = [
        prose(4, seed) + passage[rng.randrange(9) :] + prose(4, -seed)
        for seed in range(150)
    ]
    texts += [
        "".join(rng.choices(["ab" * 5, "a" * 7, "b", "é"], k=30)) for _ in range(40)
    ] + [prose(20, 2)] * 100
    assert_span_dedup_matches_reference(
        frame(DOCS_SCHEMA, *enumerate(texts)),
        list(enumerate(texts)),
        48,
        task_segments=3,
    )


def test_passage_length_is_measured_in_whole_words(frame):
    a, b, c = ([f"{letter}{n}" for n in range(51)] for letter in "aбc")
    texts = [
        *(
            f"< {' '.join(a)} >",
            "\r\n\t".join(a),
            " ".join(a[1:]),
            f"x{' '.join(a)}",
            f"{' '.join(a)}\x1c",
        ),
        *(" ".join([*b, "and", *b]), " ".join(c[:25]), " ".join(c[25:]), " ".join(c)),
        *(
            "x " * 51,
            "y " * 52,
            "ж и " * 40_000,
            "z" * 500,
            prose(30_000, 0)[60_000:62_000],
        ),
    ]
    assert_spans_and_passages_match_reference(
        frame, [*enumerate(texts, 200), *make_edge_case_rows()], 400, 51
    )


def test_splitting_skewed_anchors_preserves_passages(frame, configure):
    configure({SKEW_THRESHOLD_SETTING: "30"})
    rng, passage = Random(0), prose(16, 1)
    texts = [
        prose(4, seed) + passage[rng.randrange(40) :] + prose(4, seed + 500)
        for seed in range(150)
    ]
    texts += [
        "".join(word + rng.choice([" ", "\n", "  "]) for word in prose(12, 3).split())
        for _ in range(40)
    ]
    texts += [
        " ".join(rng.choices(["a b a b", "a a a", "b", "é"], k=15)) for _ in range(40)
    ] + [prose(20, 2)] * 50
    assert_spans_and_passages_match_reference(
        frame, list(enumerate(texts)), 48, 12, task_segments=3
    )


def test_remove_repeats_with_word_length(frame):
    rows = [
        (1, "so to be or not, then"),
        (2, "to be\nor not,"),
        (3, "to be or nothing"),
        (4, None),
    ]
    deduplicated = remove_repeats(frame(DOCS_SCHEMA, *rows), WordLength(4))
    assert dict(rows_of(deduplicated)) == {
        1: "so  then",
        3: "to be or nothing",
        4: None,
    }


def test_remove_repeats_preserves_utf8_boundaries_and_unique_rows(frame):
    # The characters around the passage share their adjacent UTF-8 bytes: д and Ѵ the last byte, é and è the first.
    passage = prose(100, 0)
    rows = [
        (1, f"one д{passage}é end"),
        (2, f"two Ѵ{passage}è"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, "clean"),
    ]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *rows)).selectExpr(
        "*", "'mine' AS spans"
    )
    deduplicated = remove_repeats(docs)
    assert dict(rows_of(deduplicated.select("doc_id", "text"))) == {
        1: "one  end",
        2: "two ",
        4: None,
        5: "",
        None: "clean",
    }
    assert deduplicated.columns == docs.columns and preserves_conflicting_columns(
        deduplicated
    )


def test_empty_input(no_docs):
    assert rows_of(remove_repeats(no_docs)) == []
