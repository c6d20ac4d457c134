"""Decision lists: ordered rules, each a conjunction of thresholds, learned by sequential covering.

Training uses incremental reduced-error pruning (Fuernkranz and Widmer, 1994; Cohen, 1995). Each rule is grown on two
thirds of the examples and pruned on the rest. The examples it covers are removed before the next rule is learned.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """``statistic > value`` if ``above``, otherwise ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the target class. The first matching rule applies."""

    rules: Sequence[Sequence[Threshold]]

    def first_match(self) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
        if not self.rules:
            return F.lit(None).cast("string")
        case_expr = F
        for rule in self.rules:
            predicate = reduce(
                operator.and_,
                (condition.holds(F.col(condition.statistic)) for condition in rule),
            )
            case_expr = case_expr.when(predicate, _format_rule(rule))
        return case_expr

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))


def _format_rule(rule: Sequence[Threshold]) -> str:
    return " AND ".join(map(str, rule))


def learn_decision_list(
    examples: Examples, target: np.ndarray, min_precision: float = 0.75
) -> DecisionList:
    """Learn rules for the examples whose ``target`` is true. The examples must be in random order.

    Training stops at the first rule that misclassifies most of the pruning examples it covers, or whose
    Laplace-smoothed precision is below ``min_precision``.
    """
    rules = []
    uncovered = np.ones(len(target), bool)
    while target[uncovered].any():
        prune_mask = _every_third(uncovered & target) | _every_third(
            uncovered & ~target
        )
        unpruned_rule = _grow_rule(examples, target, uncovered & ~prune_mask)
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, examples, target, prune_mask)
        covered = _covers(rule, examples) & uncovered
        if (
            _precision(target[covered & prune_mask]) < 0.5
            or _precision(target[covered]) < min_precision
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _every_third(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % 3 == 0)


def _precision(labels: np.ndarray) -> float:
    return (labels.sum() + 1) / (len(labels) + 2)


def _covers(rule: Sequence[Threshold], examples: Examples) -> np.ndarray:
    return reduce(
        operator.and_,
        (condition.holds(examples[condition.statistic]) for condition in rule),
    )


def _grow_rule(
    examples: Examples, target: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add the highest-gain threshold until the rule has no false positives or no split improves it."""
    rule = []
    while target[covered].any() and not target[covered].all():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(
                name, examples[name][covered], target[covered]
            )
        ]
        if not splits:
            break
        _, condition = max(splits, key=operator.itemgetter(0))
        rule.append(condition)
        covered = covered & condition.holds(examples[condition.statistic])
    return rule


def _find_best_splits(
    statistic: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[tuple[float, float], Threshold]]:
    """Return the best threshold in each direction with its score: FOIL information gain, then normalized margin."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return []
    n_below = np.cumsum(np.bincount(inverse))[:-1]
    n_positive_below = np.cumsum(np.bincount(inverse, target))[:-1]
    side_counts = {
        False: (n_positive_below, n_below),
        True: (target.sum() - n_positive_below, len(target) - n_below),
    }
    splits = []
    for above, (n_positive, n_covered) in side_counts.items():
        gains = n_positive * np.log2(
            np.maximum(n_positive, 1) / n_covered / target.mean()
        )
        best = gains.argmax()
        if gains[best] > 0:
            low, high = uniques[best : best + 2].tolist()
            score = gains[best], (high - low) / values.std()
            splits.append(
                (score, Threshold(statistic, above, _rounded_midpoint(low, high)))
            )
    return splits


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint with few significant digits, to keep the rules readable."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) < (high - low) / 8 and value < high
        ),
        low,
    )


def _prune_rule(
    rule: list[Threshold],
    examples: Examples,
    target: np.ndarray,
    prune_mask: np.ndarray,
) -> tuple[Threshold, ...]:
    """Return the shortest prefix of the rule with the best score on the pruning set."""

    def score_prefix(prefix: Sequence[Threshold]) -> int:
        labels = target[_covers(prefix, examples) & prune_mask]
        return 2 * labels.sum() - len(labels)

    return max(
        (tuple(rule[: length + 1]) for length in range(len(rule))), key=score_prefix
    )
