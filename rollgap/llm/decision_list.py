"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Table = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``statistic > threshold`` if ``above`` is set, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def _find_best_condition(
    features: Table, labels: np.ndarray, row_indices: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain on the given rows, breaking ties by widest threshold margin."""
    best_condition, best_score = None, (0.0, np.inf)
    n_positives = labels[row_indices].sum()
    for name, column in features.items():
        sorted_indices = row_indices[np.argsort(column[row_indices], kind="stable")]
        values = column[sorted_indices]
        splits = np.flatnonzero(np.diff(values))
        if not len(splits):
            continue
        margins = (values[splits + 1] - values[splits]) / (values[-1] - values[0])
        positives_below = np.cumsum(labels[sorted_indices])[splits]
        for above, true_positives, n_covered in (
            (False, positives_below, splits + 1),
            (True, n_positives - positives_below, len(row_indices) - splits - 1),
        ):
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1)
                / n_covered
                * len(row_indices)
                / n_positives
            )
            best_idx = np.argmax(np.where(gains == gains.max(), margins, -1))
            if (gains[best_idx], margins[best_idx]) > best_score:
                best_condition = Condition(
                    name,
                    above,
                    float(values[splits[best_idx] : splits[best_idx] + 2].mean()),
                )
                best_score = gains[best_idx], margins[best_idx]
    return best_condition


def _grow_rule(
    features: Table, labels: np.ndarray, row_indices: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add up to ``max_conditions`` conditions until only positive rows are covered or no split helps."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and 0 < labels[row_indices].sum() < len(
        row_indices
    ):
        if (condition := _find_best_condition(features, labels, row_indices)) is None:
            break
        conditions.append(condition)
        row_indices = row_indices[condition.holds(features)[row_indices]]
    return conditions


def _prune_rule(
    conditions: list[Condition],
    features: Table,
    labels: np.ndarray,
    row_indices: np.ndarray,
) -> Rule:
    """Drop trailing conditions that do not reduce the error on the holdout rows."""
    candidates = [Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))]
    return max(
        candidates,
        key=lambda rule: np.where(labels[row_indices], 1, -1)[
            rule.holds(features)[row_indices]
        ].sum(),
    )


def learn_rules(
    features: Table,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn an ordered list of rules that match the positive rows.

    Each rule is grown on two thirds of the rows not covered by earlier rules and pruned on the held-out third. Learning
    stops at the first rule that covers fewer than ``min_support`` positives, has precision below ``min_precision``, or
    has more false positives than true positives on the holdout set. Returns no rules if all labels are the same.
    """
    rules: list[Rule] = []
    row_indices = np.arange(len(labels))
    while conditions := _grow_rule(
        features, labels, row_indices[row_indices % 3 > 0], max_conditions
    ):
        holdout_indices = row_indices[row_indices % 3 == 0]
        rule = _prune_rule(conditions, features, labels, holdout_indices)
        is_covered = rule.holds(features)
        covered_labels = labels[row_indices[is_covered[row_indices]]]
        holdout_labels = labels[holdout_indices[is_covered[holdout_indices]]]
        if (
            covered_labels.sum() < min_support
            or covered_labels.mean() < min_precision
            or 2 * holdout_labels.sum() < len(holdout_labels)
        ):
            break
        rules.append(rule)
        row_indices = row_indices[~is_covered[row_indices]]
    return rules
