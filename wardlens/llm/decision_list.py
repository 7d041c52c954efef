"""Decision list learning by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

Each rule is grown one threshold at a time on two thirds of the examples, then pruned on the remaining third.
The examples it covers are removed before the next rule is learnt.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]

_N_FOLDS = 3


class Condition(NamedTuple):
    """A threshold test (`>` or `<=`) on a single statistic."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, statistics: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the condition, returning a boolean mask for arrays or a Spark expression for columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the rule, returning a boolean mask for arrays or a Spark expression for columns."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    examples: Examples, is_positive: np.ndarray, min_precision: float, min_support: int
) -> list[Rule]:
    """Learn an ordered list of rules that match the positive examples. The examples must be in random order.

    On the examples not covered by earlier rules, each rule covers at least `min_support` positives with a
    precision of at least `min_precision`.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(is_positive), bool)
    folds = np.arange(len(is_positive)) % _N_FOLDS
    failures = 0
    while failures < _N_FOLDS:
        held_out = folds == failures
        rule = _grow_rule(examples, is_positive, remaining & ~held_out)
        failures += 1
        if rule.conditions:
            rule = _prune_rule(rule, examples, is_positive, remaining & held_out)
            covered = remaining & rule.holds(examples)
            if (covered & is_positive).sum() >= max(
                min_support, min_precision * covered.sum()
            ):
                rules.append(rule)
                remaining, failures = remaining & ~covered, 0
    return rules


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, covered: np.ndarray
) -> Rule:
    """Greedily add conditions by information gain until only positives are covered or no split has positive gain."""
    conditions = []
    while is_positive[covered].any() and not is_positive[covered].all():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(
                name, examples[name][covered], is_positive[covered]
            )
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return Rule(tuple(conditions))


def _find_best_splits(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (information gain, margin, condition) for the best split in each direction. The margin breaks ties."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(is_positive[order])
    split_idx = np.flatnonzero(np.diff(values))
    if not len(split_idx):
        return []
    counts_by_direction = {
        False: (cum_positives[split_idx], split_idx + 1),
        True: (
            cum_positives[-1] - cum_positives[split_idx],
            len(values) - split_idx - 1,
        ),
    }
    splits = []
    for is_above, (true_positives, n_covered) in counts_by_direction.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1)
            * len(values)
            / (n_covered * cum_positives[-1])
        )
        low, high = values[split_idx[gains.argmax()] :][:2]
        margin = (high - low) / (abs(high) + abs(low))
        splits.append(
            (gains.max(), margin, Condition(name, is_above, float(low + high) / 2))
        )
    return splits


def _prune_rule(
    rule: Rule, examples: Examples, is_positive: np.ndarray, held_out: np.ndarray
) -> Rule:
    """Drop trailing conditions to maximise true positives minus false positives on the held-out examples."""

    def score_rule(candidate: Rule) -> int:
        covered_labels = is_positive[held_out & candidate.holds(examples)]
        return int(covered_labels.sum() - (~covered_labels).sum())

    return max(
        (
            Rule(rule.conditions[:length])
            for length in range(len(rule.conditions), 0, -1)
        ),
        key=score_rule,
    )
