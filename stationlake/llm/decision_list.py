"""Learn an ordered list of threshold rules by sequential covering.

Rules are grown by information gain and pruned on a holdout set, as in Cohen, "Fast effective
rule induction" (1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Table = Mapping[str, np.ndarray]

MIN_PRECISION = 0.7


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds[T: (np.ndarray, Column)](self, features: Mapping[str, T]) -> T:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order, each a conjunction of conditions."""

    rules: tuple[tuple[Condition, ...], ...]

    def describe(self) -> list[str]:
        return [" and ".join(map(str, rule)) for rule in self.rules]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression returning the first matching rule's description, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule, description in zip(self.rules, self.describe()):
            case_expr = case_expr.when(_matches_rule(rule, features), description)
        return case_expr


def learn_decision_list(
    features: Table, is_positive: np.ndarray, weights: np.ndarray
) -> DecisionList:
    """Learn rules that cover the positive rows. The input rows should be shuffled.

    Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third.
    Training stops when a rule's smoothed, weighted precision falls below ``MIN_PRECISION``, or
    when only one class remains.
    """
    rules = []
    remaining = np.ones(len(is_positive), bool)
    while (remaining & is_positive).any():
        holdout = np.zeros(len(is_positive), bool)
        for class_mask in (is_positive, ~is_positive):
            holdout[np.flatnonzero(remaining & class_mask)[2::3]] = True
        unpruned_rule = _grow_rule(
            features, is_positive, weights * (remaining & ~holdout)
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, features, is_positive, weights * holdout)
        covered = remaining & _matches_rule(rule, features)
        if _precision(is_positive, weights * covered) < MIN_PRECISION:
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _matches_rule[T: (np.ndarray, Column)](
    rule: Sequence[Condition], features: Mapping[str, T]
) -> T:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _precision(is_positive: np.ndarray, weights: np.ndarray) -> float:
    return (weights[is_positive].sum() + 1) / (weights.sum() + 2)


def _grow_rule(
    features: Table, is_positive: np.ndarray, weights: np.ndarray
) -> tuple[Condition, ...]:
    """Add the highest-gain condition until the rule is pure, ignoring zero-weight rows."""
    rule: tuple[Condition, ...] = ()
    while weights[~is_positive].any():
        active = weights > 0
        candidates = (
            _find_best_split(
                name, above, values[active], is_positive[active], weights[active]
            )
            for name, values in features.items()
            for above in (True, False)
        )
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        rule += (condition,)
        weights = weights * condition.holds(features)
    return rule


def _find_best_split(
    feature: str,
    above: bool,
    values: np.ndarray,
    is_positive: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, float, Condition | None]:
    """Return the gain, relative margin and condition of the best split between adjacent values."""
    order = np.argsort(-values if above else values, kind="stable")
    values, weights = values[order], weights[order]
    cum_total = np.cumsum(weights)
    cum_pos = np.cumsum(weights * is_positive[order])
    splits = np.flatnonzero((values[1:] != values[:-1]) & (cum_pos[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, None
    gains = np.round(
        cum_pos[splits]
        * np.log2(cum_pos[splits] / cum_total[splits] * cum_total[-1] / cum_pos[-1]),
        9,
    )
    last_included = values[splits[gains.argmax()]]
    first_excluded = values[splits[gains.argmax()] + 1]
    margin = abs(last_included - first_excluded) / (
        abs(last_included) + abs(first_excluded)
    )
    return (
        gains.max(),
        margin,
        Condition(feature, above, float(last_included + first_excluded) / 2),
    )


def _prune_rule(
    rule: tuple[Condition, ...],
    features: Table,
    is_positive: np.ndarray,
    weights: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix maximizing weighted true minus false positives on the holdout."""
    signed_weights = np.where(is_positive, weights, -weights)
    prefixes = (rule[:length] for length in range(1, len(rule) + 1))
    return max(
        prefixes,
        key=lambda prefix: signed_weights[_matches_rule(prefix, features)].sum(),
    )
