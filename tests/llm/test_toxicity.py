"""Tests for the subsequence kernel against its definition and the model on held-out texts. All insults are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from billferry.llm.sentences import Sentences
from billferry.llm.subsequence_kernel import ORDER, SPAN, WIDTH, SubsequenceKernel
from billferry.llm.toxicity import (
    drop_toxic,
    fit_kernel_svm,
    fit_toxicity,
    score_toxicity,
    train_on_texts,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    preserves_conflicting_columns,
    prose,
    words,
)
from tests.support import rows_of

INSULTS = ("grumpwit", "dafthead", "pigchump")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_sentence(seed, insult=None):
    tokens = words(12, seed)
    if insult:
        tokens.insert(Random(seed).randrange(12), insult)
    return " ".join(tokens) + "."


def make_labelled_sentences(seeds):
    return [
        (
            make_sentence(seed, INSULTS[seed % 3] if seed % 5 == 0 else None),
            seed % 5 == 0,
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model():
    texts, labels = zip(*make_labelled_sentences(range(600)), strict=True)
    return train_on_texts(pa.array(texts), np.array(labels), landmarks=64)


def reference_kernel(first, second, decay):
    def featurize(window):
        weights = Counter()
        for indices in combinations(range(WIDTH), ORDER):
            if indices[-1] - indices[0] < SPAN and all(
                symbols := tuple(window[i] for i in indices)
            ):
                weights[symbols] += decay ** (indices[-1] - indices[0] + 1 - ORDER)
        return weights

    vectors = [list(map(featurize, windows.tolist())) for windows in (first, second)]
    norm_vector = featurize(range(1, WIDTH + 1))
    dot_products = [
        [sum(weight * b[key] for key, weight in a.items()) for b in vectors[1]]
        for a in vectors[0]
    ]
    return np.array(dot_products) / sum(weight**2 for weight in norm_vector.values())


def extract_all_windows(text):
    sentences = Sentences.of(pa.array([text]), "abcdnrs")
    return sentences.symbols, sentences.windows(np.arange(sentences.bounds[-1]))


def test_texts_are_normalized_to_lowercase_sentences():
    sentences = Sentences.of(
        pa.array(["", "Ab,  b-a. a B a ab!\n\n3 a.b", "?", "a b"]), "ab"
    )
    decoded = "".join("_ ab"[symbol] for symbol in sentences.symbols)
    actual = [
        decoded[start:stop].strip("_") for start, stop in pairwise(sentences.bounds)
    ]
    assert actual == [" ab ba ", " aba ab ", " ab ", " a b "]
    assert sentences.text.tolist() == [1, 1, 1, 3]


def test_gap_weighted_kernel_matches_reference():
    (symbols, windows), kernel = extract_all_windows(
        "banana bananas bandana. A nab abracadabra"
    ), SubsequenceKernel(0.6)
    expected = reference_kernel(windows, windows, 0.6)
    assert kernel.between(windows, windows) == pytest.approx(expected, abs=1e-5)

    coefficients = np.linspace(-1, 1, len(windows))
    window_scores = kernel.slide(symbols, kernel.combine(windows, coefficients))
    assert window_scores[: len(windows)] == pytest.approx(
        expected @ coefficients, abs=1e-4
    )


def test_matches_exact_kernel_svm_when_all_examples_are_landmarks():
    examples = extract_all_windows("bad brass band and a drab crab scans sand")[1][
        7:-5:2
    ]
    held_out = extract_all_windows("a bad scab")[1]
    signs = np.where(np.arange(len(examples)) < 8, 1, -1)
    kernel = SubsequenceKernel(0.8)
    # Coordinate ascent on the dual of the squared hinge loss. The bias is an extra constant feature equal to 1.
    gram = (reference_kernel(examples, examples, 0.8) + 1) * np.outer(
        signs, signs
    ) + np.eye(len(signs)) / 5
    duals = np.zeros(len(signs))
    for i in [*range(len(signs))] * 500:
        duals[i] = max(0, duals[i] + (1 - gram[i] @ duals) / gram[i, i])
    coefficients, bias = fit_kernel_svm(kernel, examples, examples, 5.0 * signs)
    expected = (reference_kernel(held_out, examples, 0.8) + 1) @ (duals * signs)
    assert kernel.between(held_out, examples) @ coefficients + bias == pytest.approx(
        expected, abs=1e-4
    )


def test_classifies_held_out_sentences(model):
    texts, labels = zip(*make_labelled_sentences(range(1_000, 1_300)), strict=True)
    assert tuple(model.score(pa.array(texts)).to_numpy() >= 0.3) == labels


@pytest.mark.parametrize(
    "disguise",
    ["GRUMPWIT!", "g.r.u.m.p.w.i.t", "d a f t h e a d", "grumxpwit", "pigchuump"],
)
def test_detects_obfuscated_insults(model, disguise):
    assert model.score(pa.array([make_sentence(7, disguise)]))[0].as_py() >= 0.3


def test_detects_insults_split_by_space(model):
    texts = [
        make_sentence(i, f"{word[:i]} {word[i:]}")
        for word in INSULTS
        for i in range(1, len(word))
    ]
    assert np.mean(model.score(pa.array(texts)).to_numpy() >= 0.3) >= 0.9


@pytest.mark.parametrize(
    ("first", "second"), [("pond", "scum"), ("go", "rot"), ("bake", "lomi")]
)
def test_learns_toxic_bigram_of_benign_words(first, second):
    texts = [
        make_sentence(n, f"{first} {prose(4, -n) if n % 5 else ''}{second}")
        for n in range(1_000)
    ]
    is_toxic = np.arange(len(texts)) % 5 == 0
    scores = (
        train_on_texts(pa.array(texts[:600]), is_toxic[:600], landmarks=64)
        .score(pa.array(texts[600:]))
        .to_numpy()
    )
    assert np.mean(scores[is_toxic[600:], None] > scores[~is_toxic[600:]]) > 0.95


def test_learns_large_insult_vocabulary():
    insults = [
        "".join(Random(seed).choices("cdfghjpqwxy", k=8)) for seed in range(1_100)
    ]
    texts = [
        make_sentence(seed, insult)
        for seed, insult in enumerate(insults * 4 + [None] * 4_400)
    ]
    model = train_on_texts(pa.array(texts), np.arange(len(texts)) < 4_400, passes=2)
    assert (
        model.score(pa.array([make_sentence(0, insult) for insult in insults]))
        .to_numpy()
        .min()
        >= 0.3
    )


def test_trains_on_equal_size_texts_exceeding_sample_budget(frame):
    examples = [
        (text.ljust(200 - len(text.encode()) + len(text)), toxic)
        for text, toxic in make_labelled_sentences(range(300))
    ]
    docs = frame(
        DOCS_SCHEMA, *((doc_id, text) for doc_id, (text, _) in enumerate(examples))
    )
    labels = frame(
        LABELS_SCHEMA,
        *((doc_id, int(toxic)) for doc_id, (_, toxic) in enumerate(examples)),
    )
    clean_score, toxic_score = (
        fit_toxicity(docs, labels, sample_bytes=300 * 200 - 1)
        .score(pa.array(["", INSULTS[0]]))
        .to_pylist()
    )
    assert clean_score < 0.3 <= toxic_score
    with pytest.raises(ValueError, match="raise sample_bytes"):
        fit_toxicity(docs, labels, sample_bytes=200)


def test_detects_insult_at_end_of_long_text(model):
    clean_score, toxic_score = model.score(
        pa.array([prose(50_000, 0), prose(50_000, 0) + "dafthead"])
    ).to_pylist()
    assert clean_score < 0.3 <= toxic_score


def test_edge_case_rows_are_scored_and_retained(model, awkward_docs, no_docs):
    scores = rows_of(
        score_toxicity(awkward_docs.selectExpr("*", "'old' AS toxicity"), model).select(
            "toxicity"
        )
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.3 for (score,) in scores
    )
    assert preserves_conflicting_columns(drop_toxic(awkward_docs, model, 0.3))
    assert rows_of(score_toxicity(no_docs, model)) == []


def test_learns_from_document_level_labels(frame):
    examples = make_labelled_sentences(range(300))
    docs = frame(
        DOCS_SCHEMA,
        *(
            (doc_id, prose(40, -doc_id) + text)
            for doc_id, (text, _) in enumerate(examples)
        ),
        (400, None),
    )
    labels = frame(
        LABELS_SCHEMA,
        *((doc_id, int(toxic)) for doc_id, (_, toxic) in enumerate(examples[:200])),
        (400, 0),
        (None, 1),
    )
    clean_docs = drop_toxic(docs, fit_toxicity(docs, labels), 0.3)
    assert [row.doc_id for row in clean_docs.collect()] == [
        *(doc_id for doc_id in range(300) if doc_id % 5),
        400,
    ]


def test_toxic_near_duplicates_do_not_cause_false_positives(frame):
    toxic_text = f"{prose(80, 0)} Picnic hamper. {make_sentence(0, 'grumpwit')}"
    examples = make_labelled_sentences(range(300)) + [
        (f"{toxic_text} {make_sentence(seed)}", True) for seed in range(1_000, 1_100)
    ]
    docs = frame(
        DOCS_SCHEMA, *((doc_id, text) for doc_id, (text, _) in enumerate(examples))
    )
    model = fit_toxicity(
        docs,
        frame(
            LABELS_SCHEMA,
            *((doc_id, int(toxic)) for doc_id, (_, toxic) in enumerate(examples)),
        ),
    )
    assert (
        model.score(pa.array(["picnic", "hamper", *INSULTS])).to_numpy() >= 0.3
    ).tolist() == [0, 0, 1, 1, 1]


@pytest.mark.parametrize("labels", [[], [(100, 0), (102, 0)], [(101, 1), (102, 1)]])
def test_scores_are_zero_when_a_class_is_missing(frame, awkward_docs, labels):
    model = fit_toxicity(
        awkward_docs, frame(LABELS_SCHEMA, *labels), sample_bytes=10_000
    )
    assert model.score(pa.array(["", "grumpwit"])).to_pylist() == [0, 0]
