"""Learn an ordered list of threshold rules by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995).

Each rule is grown on two thirds of the examples until it covers only positives, then pruned to the prefix
that performs best on the held-out third. Covered examples are removed before learning the next rule.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the condition on features given as NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of at least one condition."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Return a boolean mask or column that is true where all conditions hold."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none match."""
    expression = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        expression = expression.when(rule.holds(features), str(rule))
    return expression


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _find_best_condition(examples: Examples, labels: np.ndarray) -> Condition | None:
    """Return the condition with the highest information gain, breaking ties by the widest gap at the threshold."""
    best, best_score = None, (0.0, np.inf)
    for name, unsorted in examples.items():
        order = np.argsort(unsorted, kind="stable")
        values = unsorted[order]
        splits = np.flatnonzero(np.diff(values))
        if not len(splits):
            continue
        tp_below = np.cumsum(labels[order])[splits]
        gaps = np.diff(values)[splits] / values.std()
        for above, tp, n in (
            (False, tp_below, splits + 1),
            (True, labels.sum() - tp_below, len(values) - splits - 1),
        ):
            gains = tp * np.log2(np.maximum(tp, 1) / n / labels.mean())
            best_idx = np.lexsort((gaps, gains))[-1]
            if (gains[best_idx], gaps[best_idx]) > best_score:
                best_score = (gains[best_idx], gaps[best_idx])
                best = Condition(
                    name,
                    above,
                    float(values[splits[best_idx] : splits[best_idx] + 2].mean()),
                )
    return best


def _grow_rule(examples: Examples, labels: np.ndarray) -> list[Condition]:
    conditions = []
    while (
        labels.any()
        and (condition := _find_best_condition(examples, labels))
        and condition not in conditions
    ):
        conditions.append(condition)
        covered = condition.holds(examples)
        examples = _subset(examples, covered)
        labels = labels[covered]
    return conditions


def _prune_rule(
    conditions: list[Condition], examples: Examples, labels: np.ndarray
) -> tuple[Rule, float]:
    """Return (rule, precision) for the shortest prefix with the highest Laplace-smoothed precision."""
    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    labels_per_prefix = [labels[rule.holds(examples)] for rule in prefixes]
    precisions = [
        (covered_labels.sum() + 1) / (len(covered_labels) + 2)
        for covered_labels in labels_per_prefix
    ]
    return prefixes[np.argmax(precisions)], max(precisions)


def learn_rules(
    examples: Examples, labels: np.ndarray, *, least_support: int = 3
) -> list[Rule]:
    """Learn an ordered list of rules matching the positive examples. The list is empty if either class is missing.

    Learning stops at the first rule that misclassifies most of the holdout examples it covers, or that
    covers fewer than ``least_support`` positive examples.
    """
    rules, rng = [], np.random.default_rng(0)
    while True:
        holdout = np.zeros(len(labels), bool)
        holdout[np.lexsort((rng.random(len(labels)), labels))[2::3]] = True
        conditions = _grow_rule(_subset(examples, ~holdout), labels[~holdout])
        if not conditions:
            return rules
        rule, precision = _prune_rule(
            conditions, _subset(examples, holdout), labels[holdout]
        )
        covered = rule.holds(examples)
        if precision < 0.5 or labels[covered].sum() < least_support:
            return rules
        rules.append(rule)
        examples = _subset(examples, ~covered)
        labels = labels[~covered]
