"""Learn a decision list of threshold rules by sequential covering.

Each rule is grown one condition at a time on two thirds of the remaining examples and pruned on
the other third. The examples it covers are then removed (Cohen, "Fast effective rule induction", 1995).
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
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"

    def holds(self, features):
        """Evaluate the condition on features given as NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self, features):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none match."""
    empty_case = when(lit(False), lit(""))
    return reduce(
        lambda case, rule: case.when(rule.holds(features), str(rule)), rules, empty_case
    )


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that match the examples whose label is true. The examples must be in random order.

    Learning stops at the first rule that covers fewer than `min_support` new positives, or whose
    precision is below `min_precision` on either the remaining examples or the pruning set.
    """
    rules, remaining = [], np.ones(len(labels), bool)
    while (labels & remaining).any():
        rank_in_class = np.where(
            labels, np.cumsum(labels & remaining), np.cumsum(~labels & remaining)
        )
        prune_mask = remaining & (rank_in_class % 3 == 0)
        conditions = _grow_rule(
            examples, labels, remaining & ~prune_mask, max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, examples, labels, prune_mask)
        covered = rule.holds(examples) & remaining
        imprecise = any(
            (mask & labels).sum() < min_precision * mask.sum()
            for mask in (covered, covered & prune_mask)
        )
        if imprecise or (covered & labels).sum() < min_support:
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    examples: Examples, labels: np.ndarray, mask: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while len(conditions) < max_conditions and (mask & ~labels).any():
        splits = [
            split
            for feature, values in examples.items()
            for above in (True, False)
            if (split := _best_split(feature, above, values[mask], labels[mask]))
        ]
        if not splits:
            break
        conditions.append(max(splits, key=lambda split: split[0])[1])
        mask = mask & conditions[-1].holds(examples)
    return conditions


def _best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple, Condition] | None:
    """Find the threshold with the highest FOIL gain. Its score is (gain, normalized gap between adjacent values)."""
    levels, level_indices = np.unique(values, return_inverse=True)
    covered, true_positives = (
        np.cumsum(np.bincount(level_indices, weights))[:-1]
        for weights in (None, labels)
    )
    if above:
        covered = len(values) - covered
        true_positives = labels.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / covered / labels.mean()
    )
    if not len(gains) or gains.max() <= 0:
        return None
    low, high = levels[gains.argmax() :][:2]
    return (gains.max(), (high - low) / values.std()), Condition(
        feature, above, _round_number_between(low, high)
    )


def _round_number_between(low: float, high: float) -> float:
    """Return a number near the midpoint with as few significant digits as possible, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        number for number in candidates if abs(number - midpoint) <= (high - low) / 8
    )


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    labels: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Keep the shortest prefix of conditions that scores best on the pruning set, or all if it has no positives."""

    def score_rule(rule: Rule) -> int:
        covered = rule.holds(examples) & mask
        return 2 * (covered & labels).sum() - covered.sum()

    rules = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return max(rules, key=score_rule) if (mask & labels).any() else rules[-1]
