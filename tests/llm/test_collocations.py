"""Test the HAT-trie, phrase counts and collocation ranking against Counter-based reference implementations."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from billferry.llm import jobs
from billferry.llm.collocations import mine_collocations, rank_collocations
from billferry.llm.hat_trie import ID, HatTrie
from billferry.llm.phrase_counts import CountingLimits, count_phrases
from billferry.operators.skew import SKEW_THRESHOLD_SETTING
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.support import assert_matches_sql, rows_of

DOCS_SCHEMA = "text string, lang string"
TIGHT_LIMITS = CountingLimits(
    trie_keys=400, container_keys=32, partition_bytes=20_000, sieve_bytes=64
)


def as_counter(subtrees):
    return Counter(
        {
            tuple(key): n
            for keys, counts in subtrees
            for key, n in zip(keys.T.tolist(), counts, strict=True)
        }
    )


@pytest.mark.parametrize(
    ("width", "container_keys"), [(1, 1), (2, 2), (3, 5), (4, 16), (3, 10_000)]
)
def test_trie_preserves_counts_across_bursts_and_spills(width, container_keys):
    rng = np.random.default_rng(width)
    trie = HatTrie(width, container_keys)
    expected, spilled_counts = Counter(), Counter()
    for batch_size in (0, 1, 900, 40, 900):
        keys = (rng.zipf(1.5, (width, batch_size)) % 1_000).astype(ID)
        trie.add(keys)
        expected.update(map(tuple, keys.T.tolist()))
        assert len(trie) == len(expected - spilled_counts)
        subtrees = list(trie.spill(keep=60))
        assert len(trie) <= 60 and all(
            len(counts) <= container_keys for _, counts in subtrees
        )
        spilled_counts += as_counter(subtrees)
    assert spilled_counts + as_counter(trie.spill()) == expected


def test_trie_spills_least_frequent_subtrees_first():
    trie = HatTrie(2, 8)
    trie.add(
        np.array(
            [(first, second) for first in (1, *[2] * 9, 3) for second in range(40)], ID
        ).T
    )
    assert {first for first, _ in as_counter(trie.spill(keep=40))} == {1, 3}


def reference_counts(docs, max_words=4):
    counts = Counter()
    for text, lang in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:stop])
                    ] += 1
    return counts


def reference_ranking(counts, min_count, top_k):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start : start + size])
        for (lang, words), count in candidates.items()
        for size in range(2, len(words))
        for start in range(len(words) - size + 1)
        if 100 * count >= 80 * counts[lang, words[start : start + size]]
    }
    scored, ranks = [], Counter()
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, split_counts = min(
            (2_000_000 * count // sum(split_counts), k, split_counts)
            for k, split_counts in enumerate(splits)
        )
        scored.append((lang, -score, -count, " ".join(words).encode(), split_counts))
    for lang, score, count, phrase, split_counts in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], phrase.decode(), -count, *split_counts, counts[
                lang, ()
            ], -score


@pytest.fixture(scope="module")
def docs():
    rng = Random(0)
    fragments = [
        "New York City",
        "new york",
        "É",
        "é",
        "a a a a a",
        "of the",
        "\0",
        "\x01x",
        "656E",
        "😀",
        "～",
        "a\xa0b",
    ]
    separators = [*" " * 12, "\t", "  ", *".,;:!?\n\v\f\r"]
    languages = [None, "und", "en", "en", "", "e n", "😀"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(30))
        for _ in range(200)
    ]
    return [
        (text, rng.choice(languages))
        for text in [*texts, *texts[:9], *(text for _, text in make_edge_case_rows())]
    ]


@pytest.mark.parametrize(
    ("most_words", "limits"),
    [(4, CountingLimits()), (6, TIGHT_LIMITS), (1, TIGHT_LIMITS)],
)
def test_counts_are_exact_under_any_limits(frame, configure, docs, most_words, limits):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    actual = count_phrases(
        with_conflicting_columns(frame(DOCS_SCHEMA, *docs)), 2, most_words, limits
    )
    counts = reference_counts(docs, most_words).items()
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts
        if count >= 2
    ]
    assert sorted(rows_of(actual)) == sorted(expected)


def test_ranking_matches_reference_when_skewed_language_spans_partitions(
    frame, configure, docs
):
    configure(
        {
            SKEW_THRESHOLD_SETTING: "150",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    actual = mine_collocations(frame(DOCS_SCHEMA, *docs), least_count=3, top=200)
    assert sorted(rows_of(actual)) == list(
        reference_ranking(reference_counts(docs), 3, 200)
    )


def test_arithmetic_is_exact_beyond_64_bits(frame):
    large_count = 5 * 10**18
    counts = {
        "": 2**63 - 1,
        "a": large_count + 1,
        "b": large_count,
        "c": large_count + 7,
        "a b": large_count,
        "b c": large_count - 1,
    }
    counts["a b c"] = 4 * 10**18 - 1
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    actual = rank_collocations(
        frame("lang string, phrase string, size int, count bigint", *rows), top=None
    )
    expected = list(
        reference_ranking(
            {("en", tuple(phrase.split())): count for phrase, count in counts.items()},
            1,
            9,
        )
    )
    assert sorted(rows_of(actual)) == expected and [row[-1] for row in expected] == [
        999_999,
        999_999,
        799_999,
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), (" . ", "en")]])
def test_input_without_words_returns_no_rows(frame, rows):
    assert rows_of(mine_collocations(frame(DOCS_SCHEMA, *rows))) == []


def test_job_matches_reference_sql(spark, medium_data):
    actual = jobs.list_collocations(spark, medium_data)
    assert_matches_sql(actual, medium_data, "billferry.llm", "list_collocations")
    assert [dtype for _, dtype in actual.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
