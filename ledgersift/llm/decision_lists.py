"""Learn a decision list of threshold rules by sequential covering, and express it as a ``CASE``.

Each rule is grown greedily by FOIL gain on two thirds of the examples and pruned on the remaining
third (incremental reduced-error pruning; Fürnkranz and Widmer 1994, Cohen 1995). The examples it
covers are removed before the next rule is grown.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, features):
        """Evaluate the condition on either NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features):
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Return the first matching rule as a string, or null if no rule matches."""
    if not rules:
        return lit(None).cast("string")
    case = when(rules[0].holds(features), str(rules[0]))
    for rule in rules[1:]:
        case = case.when(rule.holds(features), str(rule))
    return case


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_cover: int = 3,
) -> list[Rule]:
    """Learn rules that cover the positive examples, where ``labels`` is true.

    Stop at the first rule that covers fewer than ``min_cover`` positives, or whose precision is
    below ``min_precision`` on either the pruning set or all remaining examples.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(labels), bool)
    while True:
        prune_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            prune_mask[np.flatnonzero(remaining & class_mask)[2::3]] = True
        thresholds = _grow_rule(examples, labels, remaining & ~prune_mask)
        if not thresholds:
            return rules
        prefixes = [
            Rule(thresholds[:length]) for length in range(1, len(thresholds) + 1)
        ]
        rule = max(
            prefixes,
            key=lambda rule: _laplace_precision(
                labels[prune_mask & rule.holds(examples)]
            ),
        )
        covered = remaining & rule.holds(examples)
        label_sets = labels[covered], labels[covered & prune_mask]
        if label_sets[0].sum() < min_cover or any(
            y.sum() < min_precision * len(y) for y in label_sets
        ):
            return rules
        rules.append(rule)
        remaining &= ~covered


def _laplace_precision(covered_labels: np.ndarray) -> float:
    """Return Laplace-corrected precision, which favors higher coverage among error-free rules."""
    return (covered_labels.sum() + 1) / (len(covered_labels) + 2)


def _grow_rule(
    examples: Examples, labels: np.ndarray, covered: np.ndarray
) -> tuple[Threshold, ...]:
    thresholds: list[Threshold] = []
    while labels[covered].any() and not labels[covered].all():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _find_best_splits(
                feature, values[covered], labels[covered]
            )
        ]
        if not candidates:
            break
        thresholds.append(max(candidates, key=lambda candidate: candidate[0])[1])
        covered = covered & thresholds[-1].holds(examples)
    return tuple(thresholds)


def _find_best_splits(feature: str, values: np.ndarray, labels: np.ndarray):
    """Yield the best upper and lower bound on a feature, each scored by gain and then margin."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(np.diff(values))
    if not len(splits):
        return
    counts_below = cum_positives[splits], splits + 1
    counts_above = cum_positives[-1] - cum_positives[splits], len(values) - splits - 1
    for above, (n_positive, n_covered) in ((False, counts_below), (True, counts_above)):
        gains = n_positive * np.log2(
            np.maximum(n_positive, 1) / n_covered * len(values) / cum_positives[-1]
        )
        low, high = values[splits[gains.argmax()] :][:2]
        if gains.max() > 1e-9:
            score = gains.max(), (high - low) / (abs(high) + abs(low))
            yield score, Threshold(feature, above, float(low + high) / 2)
