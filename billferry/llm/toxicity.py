"""Score toxicity with a support vector machine (SVM) on a subsequence string kernel.

The SVM is trained on labelled sentences. Each sentence is scanned with a sliding window that spans word boundaries
and takes its maximum window score (the multiple-instance SVM of Andrews et al., 2002), so surrounding text does not
dilute an insult. The kernel uses a Nystroem approximation: training is linear, and the model stores only a few
hundred landmark windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.llm.batches import apply_batched, max_by_group
from billferry.llm.documents import sample_labelled_docs, text_of
from billferry.llm.sentences import (
    SPACE,
    Sentences,
    find_common_letters,
    is_original,
    extract_toxic_windows,
)
from billferry.llm.subsequence_kernel import SYMBOLS, WIDTH, SubsequenceKernel
from billferry.workspace import materialized

# Data augmentation: toxic windows with an inserted letter or space are added at a fraction of a sentence's weight.
_DISGUISES, _DISGUISE_WEIGHT = 1_000, 0.05

_NEWTON_STEPS = 30
_MIN_EIGENVALUE = 1e-4

# Decision values at or below this threshold are outside the margin and treated as clean.
_CLEAN = -1.0


def _summarize_scores(sentences: Sentences, scores: np.ndarray) -> np.ndarray:
    """Build calibration features per text: max sentence score, sum and density of positive scores, and intercept."""
    text_ids = sentences.text
    scores = sentences.highest(scores)
    num_texts = sentences.texts
    positive_sum = np.bincount(text_ids, np.maximum(scores, 0), num_texts)
    density = (
        100
        * positive_sum
        / np.maximum(np.bincount(text_ids, np.diff(sentences.bounds), num_texts), 1)
    )
    max_scores = max_by_group(text_ids, scores, num_texts, _CLEAN)
    return np.column_stack(
        [max_scores, np.log1p(positive_sum), np.sqrt(density), np.ones(num_texts)]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM that scores a window as ``kernel(window, landmarks) @ factors + bias``."""

    letters: str
    kernel: SubsequenceKernel
    landmarks: np.ndarray
    factors: np.ndarray
    bias: float = 0.0
    calibration: Sequence[float] = (0, 0, 0, -np.inf)

    @cached_property
    def _vector(self) -> np.ndarray:
        return self.kernel.combine(self.landmarks, self.factors)

    def decide(self, sentences: Sentences) -> np.ndarray:
        """Return the decision value at each window position."""
        return self.kernel.slide(sentences.symbols, self._vector) + self.bias

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each non-null text is toxic."""
        features = [
            _summarize_scores(batch, self.decide(batch))
            for batch in Sentences.in_slices(texts, self.letters)
        ]
        return pa.array(
            _logistic(
                np.vstack([np.empty((0, len(self.calibration))), *features])
                @ self.calibration
            )
        )


def fit_kernel_svm(
    kernel: SubsequenceKernel,
    landmarks: np.ndarray,
    examples: np.ndarray,
    signed_costs: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on Nystroem features and return (kernel coefficient per landmark, bias).

    The squared hinge loss is minimised by Newton's method (Chapelle, 2007). The features are never materialized:
    each step sums over the kernel values of its support vectors, then projects the sums.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.between(landmarks, landmarks).astype(float)
    )
    is_significant = eigenvalues > _MIN_EIGENVALUE
    # Model the bias as an extra feature with a constant value of 1.
    projection = np.pad(
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]), (0, 1)
    )
    projection[-1, -1] = 1
    kernel_matrix = kernel.between(examples, landmarks)
    signs = np.sign(signed_costs)
    support = np.arange(len(examples))
    for _ in range(_NEWTON_STEPS):
        hessian = np.zeros((len(projection),) * 2)
        rhs = np.zeros(len(projection))
        for rows in np.array_split(support, len(support) // len(projection) + 1):
            values = np.column_stack([kernel_matrix[rows], np.ones(len(rows))])
            hessian += (values.T * np.abs(signed_costs[rows])) @ values
            rhs += signed_costs[rows] @ values
        system = projection.T @ hessian @ projection + np.eye(projection.shape[1])
        coefficients = projection @ np.linalg.solve(system, rhs @ projection)
        margins = signs * (
            kernel_matrix @ coefficients[:-1].astype(kernel_matrix.dtype)
            + coefficients[-1]
        )
        previous_support = support
        support = np.flatnonzero(margins < 1)
        if np.array_equal(previous_support, support):
            break
    return coefficients[:-1], float(coefficients[-1])


def _fit_platt_scaling(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit logistic weights that map calibration features to probabilities, using smoothed targets (Platt, 1999)."""
    num_toxic = is_toxic.sum()
    num_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-2 * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, features.T @ (probs - targets))
    return weights


def _obfuscate_windows(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Insert a space or a random letter between two adjacent letters of each window."""
    is_within_word = (windows[:, :-1] > SPACE) & (windows[:, 1:] > SPACE)
    index = (rng.random(is_within_word.shape) * is_within_word).argmax(
        1, keepdims=True
    ) + 1
    symbol = np.where(
        rng.random(index.shape) < 0.5,
        SPACE,
        rng.integers(SPACE + 1, SYMBOLS, index.shape),
    )
    columns = np.arange(WIDTH)
    return np.where(
        columns == index,
        symbol,
        np.take_along_axis(windows, columns - (columns > index), 1),
    ).astype("u1")


def _deduplicate_windows(
    windows: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct windows and their counts or summed weights, sorted by descending total."""
    distinct, inverse = np.unique(windows, axis=0, return_inverse=True)
    sums = np.bincount(inverse.ravel(), weights)
    order = np.argsort(-sums, kind="stable")
    return distinct[order], sums[order]


def _score_and_mine_windows(
    model: ToxicityModel, batches: Sequence[Sentences], top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return calibration features for all texts and the peak windows of the ``top_k`` highest-scoring sentences."""
    features, windows, peak_scores = [], [], []
    for batch in batches:
        scores = model.decide(batch)
        peaks = batch.peaks(scores, _CLEAN)
        features.append(_summarize_scores(batch, scores))
        windows.append(batch.windows(peaks))
        peak_scores.append(scores[peaks])
    windows, first_indices = np.unique(
        np.concatenate(windows), axis=0, return_index=True
    )
    return (
        np.vstack(features),
        windows[
            np.argsort(-np.concatenate(peak_scores)[first_indices], kind="stable")[
                :top_k
            ]
        ],
    )


def train_on_texts(
    texts: pa.Array,
    is_toxic: np.ndarray,
    *,
    landmarks: int = 512,
    decay: float = 0.8,
    cost: float = 10.0,
    passes: int = 3,
    clean_per_pass: int = 1_000,
) -> ToxicityModel:
    """Train on labelled sentences, or on longer texts whose labels are first propagated to their sentences.

    Every toxic sentence is a training example. Clean sentences only matter near the margin, so each of the
    ``passes`` mines hard negatives: it scores all clean sentences with the latest model and adds the top
    ``clean_per_pass``. Up to half of the ``landmarks`` are the most frequent insults; increase ``landmarks`` if
    there are many unrelated insults. If nothing distinguishes the two classes, for example when one is missing,
    the model scores every text as 0.
    """
    model = ToxicityModel(
        find_common_letters(texts),
        SubsequenceKernel(decay),
        np.empty((0, WIDTH), "u1"),
        np.empty(0),
    )
    toxic, clean = (
        list(Sentences.in_slices(texts.filter(mask), model.letters))
        for mask in (is_toxic, ~is_toxic)
    )
    pa.default_memory_pool().release_unused()
    if not (toxic and clean):
        return model
    in_context, isolated, evidence = extract_toxic_windows(toxic, clean)
    if not len(evidence):
        return model

    rng = np.random.default_rng(0)
    obfuscated = _obfuscate_windows(
        rng.choice(np.concatenate([in_context, isolated]), _DISGUISES), rng
    )
    weights = np.append(
        np.full(2 * len(isolated), 0.5), np.full(_DISGUISES, _DISGUISE_WEIGHT)
    )
    positives, positive_weights = _deduplicate_windows(
        np.concatenate([in_context, isolated, obfuscated]), weights
    )
    pools = (
        evidence,
        isolated,
        _obfuscate_windows(rng.choice(isolated, landmarks), rng),
    )
    toxic_landmarks = np.unique(
        np.concatenate([_deduplicate_windows(pool)[0] for pool in pools])[
            : landmarks // 2
        ],
        axis=0,
    )
    model = replace(
        model, landmarks=toxic_landmarks, factors=np.ones(len(toxic_landmarks))
    )

    # Sample the initial negatives at random, since there is no trained model to mine them with yet.
    sampled = (
        batch.windows(
            rng.integers(batch.bounds[-1], size=-(-clean_per_pass // len(clean)))
        )
        for batch in clean
    )
    negatives = np.unique(np.concatenate(list(sampled)), axis=0)
    for _ in range(passes):
        hardest = np.argsort(
            -model.kernel.between(negatives, model.landmarks) @ model.factors,
            kind="stable",
        )
        basis = np.concatenate(
            [toxic_landmarks, negatives[hardest[: landmarks - len(toxic_landmarks)]]]
        )
        signed_costs = cost * np.append(positive_weights, -np.ones(len(negatives)))
        coefficients, bias = fit_kernel_svm(
            model.kernel, basis, np.concatenate([positives, negatives]), signed_costs
        )
        model = replace(model, landmarks=basis, factors=coefficients, bias=bias)
        clean_features, hard_negatives = _score_and_mine_windows(
            model, clean, clean_per_pass
        )
        negatives = np.unique(np.concatenate([negatives, hard_negatives]), axis=0)

    features = np.vstack([clean_features, _score_and_mine_windows(model, toxic, 0)[0]])
    return replace(
        model,
        calibration=_fit_platt_scaling(
            features, np.arange(len(texts)) >= len(clean_features)
        ),
    )


def _limit_to_byte_budget(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the shortest texts whose total size fits in ``max_bytes``, breaking ties by hash."""
    size = F.octet_length("text")
    tie_break = F.xxhash64("text", "label")
    rows = sorted(sample.select(size, tie_break, "label").collect())
    cutoff = int(
        np.searchsorted(np.cumsum([row[0] for row in rows]), max_bytes, "right")
    )
    if cutoff == len(rows):
        return sample
    if missing_labels := {row.label for row in rows} - {
        row.label for row in rows[:cutoff]
    }:
        raise ValueError(
            f"No text with label {min(missing_labels)} fits into {max_bytes} bytes; raise sample_bytes."
        )
    last_size, last_hash, _ = rows[cutoff - 1]
    return sample.filter(
        (size < last_size) | (size == last_size) & (tie_break <= last_hash)
    )


def _collect_examples(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Collect the sample to the driver as (texts, is_toxic), in a deterministic order."""
    clean, toxic = (
        sample.filter(F.col("label") == label).toArrow()["text"].sort()
        for label in (0, 1)
    )
    toxic = toxic.filter(is_original(toxic.combine_chunks()))
    texts = pa.chunked_array(clean.chunks + toxic.chunks, clean.type).combine_chunks()
    return texts, np.arange(len(texts)) >= len(clean)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 8_000,
    sample_bytes: int = 32 << 20,
    **train_kwargs: float,
) -> ToxicityModel:
    """Train on documents labelled 0 or 1 in ``labels`` (doc_id, toxic), using only their text as input.

    At most ``sample_rows`` documents are sampled, and the longest are dropped to fit ``sample_bytes``. Raises
    ValueError if that removes every text with a given label. Exact duplicates count once, as do near-duplicates of
    a toxic document. Null labels and ids are ignored, duplicate labels count once, and a text with both labels is
    an example of each class. Extra keyword arguments are passed to :func:`train_on_texts`.
    """
    with materialized(
        sample_labelled_docs(docs, labels, "toxic", sample_rows)
    ) as sample:
        model = train_on_texts(
            *_collect_examples(_limit_to_byte_budget(sample, sample_bytes)),
            **train_kwargs,
        )
    pa.default_memory_pool().release_unused()
    return model


def _toxicity_column(model: ToxicityModel) -> Column:
    return apply_batched(model.score, text_of(), "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, computed over all windows of ``text``.

    Null or empty text gets the same score as text with no suspicious sentences. Rows, including duplicates,
    are scored independently and without a shuffle.
    """
    return docs.withColumn("toxicity", _toxicity_column(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` score is below ``threshold``, without adding a column."""
    return docs.filter(_toxicity_column(model) < threshold)
