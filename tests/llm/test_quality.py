"""Tests for text statistics and rule learning against pure Python references and held-out documents.

The low-quality documents are synthetic.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise, product
from math import log2
from random import Random
from statistics import fmean, pstdev

import numpy as np
import pytest

from billferry.llm.decision_list import Condition, Rule, learn_rules
from billferry.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from billferry.llm.text_statistics import with_statistics
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    preserves_conflicting_columns,
    prose,
    words,
)
from tests.support import rows_of

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_statistics(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        ),
        "n_distinct_words": len(set(tokens)),
        "n_upper_words": sum(map(str.isupper, tokens)),
        "n_digits": sum(map(str.isdecimal, text)),
        "n_lines": len(lines),
    }


def filter_covered_rows(conditions, rows):
    return [
        row
        for row in rows
        if all(
            (row[cond.feature] > cond.threshold) == cond.above for cond in conditions
        )
    ]


def reference_best_condition(rows, features):
    """Return the highest-gain condition, trying both sides of every midpoint between adjacent feature values."""
    scores = {}
    prior = fmean(row["positive"] for row in rows)
    for feature in features:
        stddev = pstdev(row[feature] for row in rows)
        for (low, high), above in product(
            pairwise(sorted({row[feature] for row in rows})), (False, True)
        ):
            condition = Condition(feature, above, (low + high) / 2)
            labels = [row["positive"] for row in filter_covered_rows([condition], rows)]
            if fmean(labels) > prior:
                scores[condition] = (
                    sum(labels) * log2(fmean(labels) / prior),
                    (high - low) / stddev,
                )
    return max(scores, key=scores.get, default=None)


def reference_rules(rows, features, min_support):
    """Learn rules by row-wise sequential covering. Only the random one-third holdout split mirrors the learner."""
    rules, rng = [], np.random.default_rng(0)
    while rows:
        random_keys = rng.random(len(rows))
        order = sorted(
            range(len(rows)), key=lambda i: (rows[i]["positive"], random_keys[i])
        )
        holdout_rows = [rows[i] for i in order[2::3]]
        train_rows = [rows[i] for i in order[0::3] + order[1::3]]
        conditions, precisions = (), {}
        while condition := reference_best_condition(
            filter_covered_rows(conditions, train_rows), features
        ):
            conditions += (condition,)
            labels = [
                row["positive"] for row in filter_covered_rows(conditions, holdout_rows)
            ]
            precisions[conditions] = (sum(labels) + 1) / (len(labels) + 2)
        best = max(precisions, key=precisions.get, default=())
        covered = filter_covered_rows(best, rows)
        if (
            not best
            or precisions[best] < 0.5
            or sum(row["positive"] for row in covered) < min_support
        ):
            break
        rules.append(Rule(best))
        rows = [row for row in rows if row not in covered]
    return rules


def test_statistics_match_reference(frame):
    rng = Random(0)
    fragments = ["a ", "a ", "B\n", "é#\n", "\n", " \r", "\x0b", "\xa0", "7"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(500)]
    texts += ["a b"] * 6 + [text for _, text in make_edge_case_rows()]
    stats_df = with_statistics(frame("text string", *zip(texts))).select(
        *reference_statistics("")
    )
    assert stats_df.toArrow().to_pylist() == [
        reference_statistics(text or "") for text in texts
    ]


def test_statistics_handle_batches_with_no_words(frame):
    assert (
        rows_of(
            with_statistics(frame("text string", (None,), (" ",))).select(
                "n_words", "n_lines"
            )
        )
        == [(0, 0)] * 2
    )


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)
    train, holdout = ({name: rng.random(3_000) for name in "abcd"} for _ in range(2))

    def get_true_labels(examples):
        return (examples["a"] > 0.7) & (examples["b"] <= 0.4) | (examples["c"] > 0.9)

    rules = learn_rules(train, get_true_labels(train) ^ (rng.random(3_000) < 0.03))
    assert (
        np.mean(
            np.any([rule.holds(holdout) for rule in rules], axis=0)
            == get_true_labels(holdout)
        )
        > 0.98
    )
    assert len(rules) <= 8


@pytest.mark.parametrize("least_support", [3, 12])
@pytest.mark.parametrize("seed", range(6))
def test_rules_match_exhaustive_search(seed, least_support):
    rng = np.random.default_rng(seed)
    examples = {
        "a": rng.random(150),
        "b": rng.random(150),
        "tied": rng.choice(rng.random(6), 150),
    }
    examples["constant"] = np.ones(150)
    true_labels = (examples["a"] > 0.6) & (examples["b"] <= 0.5) | (
        examples["tied"] == examples["tied"].max()
    )
    noisy_labels = true_labels ^ (rng.random(150) < 0.05)
    columns = {**examples, "positive": noisy_labels}
    rows = [
        {name: values[i].item() for name, values in columns.items()} for i in range(150)
    ]
    rules = learn_rules(examples, noisy_labels, least_support=least_support)
    assert rules and rules == reference_rules(rows, list(examples), least_support)


def test_single_class_labels_produce_no_rules():
    examples = {"a": np.arange(30.0)}
    assert (
        learn_rules(examples, np.zeros(30, bool))
        == learn_rules(examples, np.ones(30, bool))
        == []
    )


def test_learned_rules_reject_unseen_low_quality_text_and_keep_prose(frame):
    generators = [prose] * 3 + [
        lambda *args: " | ".join(words(*args)),
        lambda *args: "!! ".join(words(*args)).upper(),
    ]
    docs_df = frame(
        DOCS_SCHEMA,
        *(
            (doc_id, generators[doc_id % 5](60 + doc_id, doc_id))
            for doc_id in range(200)
        ),
    )
    labels_df = frame(
        LABELS_SCHEMA,
        *((doc_id, int(doc_id % 5 < 3)) for doc_id in range(100)),
        (None, 0),
        (150, None),
        (151, 7),
    )
    retained_df = drop_low_quality(docs_df, learn_quality_rules(docs_df, labels_df))
    assert [row.doc_id for row in retained_df.collect()] == [
        doc_id for doc_id in range(200) if doc_id % 5 < 3
    ]


def test_base_rule_boundaries_and_learned_rule_precedence(frame):
    vocab = [f"w{i}" for i in range(60)]
    token_lists = [
        vocab[:49],
        vocab[:50],
        vocab[:45] + vocab[:15],
        vocab[:44] + vocab[:15],
        ["#"] * 2,
    ]
    rules = [
        Rule((Condition("symbols_per_word", True, 0.5),)),
        Rule((Condition("word_length", False, 1.0),)),
    ]
    evaluated_df = evaluate_quality(
        frame("text string", *((" ".join(tokens),) for tokens in token_lists)), rules
    )
    assert rows_of(evaluated_df.select("base_failed", "rejected_by", "kept")) == [
        (True, None, False),
        (False, None, True),
        (False, None, True),
        (True, None, False),
        (True, "symbols_per_word > 0.5", False),
    ]


def test_retained_edge_case_rows_are_unchanged(awkward_docs):
    retained_df = drop_low_quality(awkward_docs.selectExpr("*", "'mine' AS kept"), [])
    assert rows_of(retained_df.select("doc_id", "kept")) == [
        (doc_id, "mine") for doc_id in (100, None, 101, 102, 102)
    ]
    assert preserves_conflicting_columns(retained_df) and preserves_conflicting_columns(
        evaluate_quality(awkward_docs, [])
    )


def test_empty_input_returns_no_rules_or_rows(frame, no_docs):
    assert (
        learn_quality_rules(no_docs, frame(LABELS_SCHEMA))
        == rows_of(evaluate_quality(no_docs, []))
        == []
    )
