"""A sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees are fitted to the examples, and every root-to-node path becomes a rule: a conjunction of
threshold conditions. The leaf values are then discarded. A lasso logistic regression refits the rule weights and
shrinks most to zero, leaving a model small enough to read and to evaluate as a single column expression.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.llm.labelled import fit_logistic
from tonemill.models.activations import sigmoid

_BINS = 128
_SHRINKAGE = 0.3
_MIN_LEAF_EXAMPLES = 2
_MIN_SPLIT_GAIN = 0.5
_RIDGE = 0.05


class Condition(NamedTuple):
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a struct column or a dictionary of arrays."""
        return (operator.gt if self.above else operator.le)(
            statistics[self.statistic], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        statistics: dict[str, np.ndarray],
        labels: np.ndarray,
        n_trees: int = 40,
        max_depth: int = 3,
        seed: int = 0,
    ) -> "RuleEnsemble":
        """Generate candidate rules from boosted trees and fit their weights.

        The L1 penalty scales with the square root of the sample size, like the gradient noise of an uninformative rule.
        """
        rules = list(
            dict.fromkeys(
                map(
                    _simplify_path,
                    _generate_boosted_paths(
                        statistics, labels, n_trees, max_depth, seed
                    ),
                )
            )
        )
        matrix = np.column_stack(
            [labels == 1, *(_evaluate_rule(rule, statistics) for rule in rules)]
        )
        unique_rows, counts = np.unique(
            np.packbits(matrix, axis=1), axis=0, return_counts=True
        )
        matrix = np.unpackbits(unique_rows, axis=1, count=matrix.shape[1])
        l1_penalty = 0.02 * np.sqrt(len(labels))
        intercept, *weights = fit_logistic(
            matrix[:, 1:], matrix[:, 0], l1_penalty, _RIDGE, repeats=counts
        ).tolist()
        return cls(
            intercept,
            {
                rule: weight
                for rule, weight in zip(rules, weights)
                if abs(weight) > 1e-6
            },
        )

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of statistics."""
        terms = [
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _evaluate_rule(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _simplify_path(path: Rule) -> Rule:
    """Keep only the last condition per statistic and direction, since later bounds on a path are tighter."""
    return tuple(sorted({condition[:2]: condition for condition in path}.values()))


def _generate_boosted_paths(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    if not len(labels):
        return
    rng = np.random.default_rng(seed)
    quantiles = np.linspace(0, 1, _BINS + 1)[1:-1]
    bins = {
        name: np.quantile(values, quantiles).searchsorted(values)
        for name, values in statistics.items()
    }
    logits = np.full(len(labels), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    for _ in range(n_trees):
        # Subsample half of the features per tree so that the rules do not all depend on the same few.
        sampled_bins = {
            name: bins[name]
            for name in rng.choice(
                list(bins), -(-len(bins) // 2), replace=False
            ).tolist()
        }
        probs = sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        stack = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            split = (
                _find_best_split(sampled_bins, rows, residuals, hessians)
                if len(path) < max_depth
                else None
            )
            if split is None:
                logits[rows] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            name, above_mask = split
            values = statistics[name][rows]
            threshold = float(values[~above_mask].max() + values[above_mask].min()) / 2
            for above in (False, True):
                stack.append(
                    (
                        (*path, Condition(name, above, threshold)),
                        rows[above_mask == above],
                    )
                )
                yield stack[-1][0]


def _find_best_split(
    bins: dict[str, np.ndarray],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[str, np.ndarray] | None:
    """Return the statistic with the best split gain and a mask of the rows above the split, or None if no split qualifies."""
    best_split, best_gain = None, _MIN_SPLIT_GAIN
    histogram_weights = None, residuals[rows], hessians[rows]
    for name, all_bins in bins.items():
        row_bins = all_bins[rows]
        below = np.cumsum(
            [np.bincount(row_bins, weights, _BINS) for weights in histogram_weights],
            axis=1,
        )
        above = below[:, -1:] - below
        scores = below[1] ** 2 / (below[2] + 1) + above[1] ** 2 / (above[2] + 1)
        gains = np.where(
            np.minimum(below[0], above[0]) >= _MIN_LEAF_EXAMPLES, scores - scores[-1], 0
        )
        if gains.max() > best_gain:
            best_split = (name, row_bins > gains.argmax())
            best_gain = gains.max()
    return best_split
