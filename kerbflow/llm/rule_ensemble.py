"""A quality classifier based on a sparse, weighted ensemble of interpretable rules (RuleFit).

Follows Friedman and Popescu, "Predictive learning via rule ensembles" (2008): candidate rules are
extracted from the paths of boosted trees, and lasso logistic regression selects a small subset. The
model compiles to one Spark expression, so scoring a corpus takes a single scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from kerbflow.llm.arrays import factorize_rows, sigmoid
from kerbflow.llm.statistics import (
    FEATURES,
    ThresholdCondition,
    Rule,
    candidate_splits,
    labelled_features,
    text_statistics,
)

_LEARNING_RATE = 0.3
_MIN_LEAF_SIZE = 2
_MAX_SWEEPS = 200


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Build an expression for the probability of label 1 from a `text_statistics` struct."""
        terms = (
            when(rule.column(statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `score` of every row, treating null text as empty.

        Identical texts get the same score, including in duplicate rows, and empty input gives empty
        output. Each text is processed whole, using about 17 bytes of memory per input byte.
        """
        stats_df = docs.select("doc_id", text_statistics("text").alias("counts"))
        return stats_df.select("doc_id", self.probability(col("counts")).alias("score"))

    def __str__(self) -> str:
        lines = (f"{weight:+.2f} if {rule}" for rule, weight in self.weights.items())
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.01,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model of the binary `label_col` on the statistics of up to `max_rows` labelled texts.

    Each rule's L1 penalty is `penalty * sqrt(row count * rule length)`. Null ids, null labels and
    other columns are ignored, and duplicate ids count once. With no labelled rows every score is
    0.5; with a single class, the score is a constant close to that class.
    """
    features, targets = labelled_features(docs, labels, label_col, max_rows)
    prior = float(np.log((targets.sum() + 1) / ((~targets).sum() + 1)))
    candidates = _generate_boosted_rules(
        features, targets, prior, n_trees, max_depth, np.random.default_rng(seed)
    )
    # Deduplicate rules that cover the same rows, keeping the shortest.
    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(candidates, key=lambda rule: len(rule.conditions)):
        unique_rules.setdefault(np.packbits(rule.covers(features)).tobytes(), rule)
    if not unique_rules:
        return RuleEnsemble(prior, {})
    rules = [Rule(), *unique_rules.values()]
    penalties = penalty * np.sqrt(
        [len(targets) * len(rule.conditions) for rule in rules]
    )
    design = np.column_stack([rule.covers(features) for rule in rules])
    intercept, *weights = fit_lasso_logistic(design, targets, penalties).tolist()
    selected = {
        rule: weight for rule, weight in zip(rules[1:], weights, strict=True) if weight
    }
    return RuleEnsemble(intercept, selected)


def _generate_boosted_rules(
    features: np.ndarray,
    targets: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Grow gradient-boosted trees on row and feature subsamples, yielding each node's path."""
    margin = np.full(len(targets), prior)
    for tree in range(n_trees):
        prob = sigmoid(margin)
        residual = targets - prob
        hessian = prob * (1 - prob)
        columns = np.sort(rng.permutation(len(FEATURES))[: 2 * len(FEATURES) // 3])
        nodes = [(Rule(), np.flatnonzero(rng.random(len(targets)) < 0.7))]
        while nodes:
            path, rows = nodes.pop()
            split = None
            if len(path.conditions) <= tree % max_depth:
                split = _find_best_split(
                    features[rows], residual[rows], hessian[rows], columns
                )
            if split is None:
                leaf_value = residual[rows].sum() / (hessian[rows].sum() + 1)
                margin[path.covers(features)] += _LEARNING_RATE * leaf_value
                continue
            for above in (False, True):
                child = path.extended(ThresholdCondition(split[0], above, split[1]))
                nodes.append((child, rows[child.covers(features[rows])]))
                yield child


def _find_best_split(
    features: np.ndarray, residual: np.ndarray, hessian: np.ndarray, columns: np.ndarray
) -> tuple[str, float] | None:
    """Return the feature and threshold with the highest second-order gain, or None if no gain."""
    total, total_hess = residual.sum(), hessian.sum()
    best = None
    best_gain = total**2 / (total_hess + 1) + 1e-6
    for column in columns:
        row_stats = (residual, hessian, np.ones(len(features)))
        thresholds, (left, left_hess, n_left) = candidate_splits(
            features[:, column], row_stats
        )
        gains = left**2 / (left_hess + 1) + (total - left) ** 2 / (
            total_hess - left_hess + 1
        )
        gains[np.minimum(n_left, len(features) - n_left) < _MIN_LEAF_SIZE] = 0
        if gains.max(initial=0) > best_gain + 1e-9:
            best = list(FEATURES)[column], float(thresholds[gains.argmax()])
            best_gain = gains.max()
    return best


def fit_lasso_logistic(
    design: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with per-weight L1 penalties on a binary design matrix.

    Aggregate duplicate rows, then run coordinate descent with soft-thresholded Newton steps.
    """
    group_ids = factorize_rows(np.packbits(design, axis=1))
    counts = np.bincount(group_ids)
    positives = np.bincount(group_ids, targets)
    first_idx = np.unique(group_ids, return_index=True)[1]
    covered = [np.flatnonzero(column) for column in design[first_idx].T]
    weights = np.zeros(len(covered))
    margin = np.zeros(len(counts))
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % 10 == 0
        prev_weights = weights.copy()
        for column in range(len(weights)) if is_full_sweep else np.flatnonzero(weights):
            rows = covered[column]
            prob = sigmoid(margin[rows])
            expected = counts[rows] * prob
            hessian = expected @ (1 - prob) + 1e-3
            unpenalised = weights[column] + (positives[rows] - expected).sum() / hessian
            shrunk = np.sign(unpenalised) * max(
                abs(unpenalised) - penalties[column] / hessian, 0
            )
            step = min(max(shrunk - weights[column], -1), 1)
            weights[column] += step
            margin[rows] += step
        if is_full_sweep and np.abs(weights - prev_weights).max() < 1e-3:
            break
    return weights
