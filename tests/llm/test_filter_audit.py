"""Tests for the byte transducer against a regex reference, and the filter audit against sequential filtering."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billferry.llm import byte_transducer, jobs
from billferry.llm.byte_transducer import (
    COUNT_COLUMNS,
    ByteTransducer,
    with_byte_counts,
)
from billferry.llm.filter_audit import audit_filter_orders, audit_filters
from billferry.operators.skew import SKEW_THRESHOLD_SETTING
from tests.llm.corpus import (
    make_edge_case_rows,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, rows_of

DOCS = "doc_id bigint, text string, source string"
LABELS = "doc_id bigint, quality int, toxic int"
TRANSDUCER = ByteTransducer()


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (
        len(words),
        len(set(words)),
        len(text),
        len(re.findall("[A-Z]", text)),
        len(re.findall("[#$%&*|]", text)),
    )


def counted(*texts):
    return [
        tuple(row.values())
        for row in TRANSDUCER.count(
            pa.array([text + b" " for text in texts])
        ).to_pylist()
    ]


@settings(deadline=None)
@given(st.lists(st.text("aA#\0é€😀 \n\x0b\x1c\x85") | st.text(), min_size=1))
def test_transducer_counts_match_reference(texts):
    assert counted(*(text.encode() for text in texts)) == [
        reference_counts(text) for text in texts
    ]


def test_multibyte_characters_can_span_lane_boundaries():
    texts = ["x" * offset + "😀€ é" * 200 for offset in range(10)]
    assert counted(*(text.encode() for text in texts)) == [
        reference_counts(text) for text in texts
    ]


def test_invalid_utf8_sequences_count_once_and_do_not_span_texts():
    # Synthetic data: unexpected continuation bytes and truncated multibyte sequences.
    texts = [b"\x80\x80a", b"a\xf0\x9f\x98", b"\x80 \xe2\x82 \xc3\xa9\xa9"]
    assert [row[2] for row in counted(*texts)] == [
        len(text.decode(errors="replace")) for text in texts
    ]


def test_distinct_word_count_is_exact_under_hash_collisions(monkeypatch):
    monkeypatch.setattr(byte_transducer, "scramble", np.zeros_like)
    words = [
        "a",
        "a\0",
        "a\0\0",
        *("x" * pos + "y" + "x" * (25 - pos) for pos in range(26)),
    ]
    text = " ".join(words * 2)
    assert counted(text.encode(), text.encode()) == [reference_counts(text)] * 2


def test_byte_counts_handle_edge_case_rows(awkward_docs):
    result_df = with_byte_counts(awkward_docs.selectExpr("*", "'old' AS n_words"))
    assert rows_of(result_df.select(*COUNT_COLUMNS)) == [
        reference_counts(text or "") for _, text in make_edge_case_rows()
    ]
    assert preserves_conflicting_columns(result_df)


def reference_audit(docs, labels):
    evaluated = []
    for doc_id, text, source in docs:
        n_words, n_distinct, n_code_points, n_upper, n_symbols = reference_counts(
            text or ""
        )
        same_text_ids = [
            other_id
            for other_id, other_text, _ in docs
            if (other_text or "") == (text or "")
        ]
        is_duplicate = any(
            None not in (doc_id, other_id) and other_id < doc_id
            for other_id in same_text_ids
        )
        failures = (
            n_words < 200,
            2 * n_distinct < n_words,
            50 * n_upper > n_code_points,
            n_symbols,
            is_duplicate,
        )
        label_flags = [
            doc_id is not None
            and any(row[0] == doc_id and row[i] == 1 for row in labels)
            for i in (1, 2)
        ]
        evaluated.append(
            (
                source or "",
                {
                    name
                    for name, failed in zip("ABCDE", failures, strict=True)
                    if failed
                },
                *label_flags,
            )
        )
    steps, shapley = [], Counter()
    for group in {row[0] for row in evaluated}:
        group_rows = [row[1:] for row in evaluated if row[0] == group]
        for order in permutations("ABCDE"):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed, remaining = (
                    [row for row in remaining if (name in row[0]) == failed]
                    for failed in (True, False)
                )
                n_failed = sum(name in row[0] for row in group_rows)
                n_unique = sum(row[0] == {name} for row in group_rows)
                removed_by_label = (sum(row[i] for row in removed) for i in (1, 2))
                counts = (
                    len(remaining),
                    len(removed),
                    n_failed - len(removed),
                    n_unique,
                    *removed_by_label,
                )
                steps.append((group, "".join(order), step, *counts))
                shapley[group, name] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def test_audit_matches_sequential_filtering_in_every_order(frame, configure):
    configure({SKEW_THRESHOLD_SETTING: "20"})
    rng = Random(0)
    valid = " ".join(f"w{i}" for i in range(200))
    boundary_texts = [
        valid,
        valid[3:],
        "a " * 198 + "A " * 3 + valid,
        "a " * 202 + valid,
        "A" * 18 + "é" * 882,
        "A" * 19,
    ]
    texts = [
        *boundary_texts,
        valid.upper(),
        f"{valid} 5%",
        *(prose(rng.choice([9, 300]), seed) for seed in range(30)),
    ]
    pairs = [
        *make_edge_case_rows(),
        (None, valid),
        *enumerate([*texts, *rng.choices(texts, k=40), *[valid] * 40], 200),
    ]
    docs = [
        (doc_id, text, rng.choice([None, "", "web", "Web"])) for doc_id, text in pairs
    ]
    labels = [
        (rng.choice(docs)[0], *rng.choices([None, 0, 1], k=2)) for _ in range(150)
    ] + [(None, 1, 1)]
    audit_df = audit_filters(
        with_conflicting_columns(frame(DOCS, *docs)),
        frame(LABELS, *labels),
        jobs.STANDARD_FILTERS,
    )
    assert sorted(rows_of(audit_df)) == reference_audit(docs, labels)


def test_custom_filters_share_attribution_for_overlapping_removals(frame):
    df = frame("part string, n int", *(("all", n) for n in (1, 2, 3, 4, None)))
    assert sorted(
        rows_of(
            audit_filter_orders(
                df, {"x": "n > 1", "y": "n = 4"}, {"own": "n = 2"}
            ).drop("part")
        )
    ) == [
        ("xy", 1, 2, 3, 0, 2, 1, 5),
        ("xy", 2, 2, 0, 1, 0, 0, 1),
        ("yx", 1, 4, 1, 0, 0, 0, 1),
        ("yx", 2, 2, 2, 1, 2, 1, 5),
    ]
    with pytest.raises(ValueError, match="one letter"):
        audit_filter_orders(df, {"short": "n < 2"})


def test_empty_input_returns_no_rows(frame):
    assert (
        rows_of(audit_filters(frame(DOCS), frame(LABELS), jobs.STANDARD_FILTERS)) == []
    )


def test_audit_job_matches_reference_sql(spark, small_data):
    audit_df = jobs.audit_standard_filters(spark, small_data)
    assert_matches_sql(audit_df, small_data, "billferry.llm", "audit_standard_filters")
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
