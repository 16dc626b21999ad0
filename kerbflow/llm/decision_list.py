"""Quality filtering with two fixed rules, then a decision list learned from labelled documents.

The list is learned by sequential covering, as in Cohen, "Fast effective rule induction" (1995).
Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from kerbflow.llm.statistics import (
    FEATURES,
    ThresholdCondition,
    Rule,
    candidate_splits,
    labelled_features,
    text_statistics,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Cost of rejecting a good document relative to keeping a bad one, which later rules may catch.
_GOOD_WEIGHT = 10


def base_failure_reason(statistics: Column) -> Column:
    """Return the first fixed rule that the text statistics violate, or null if both pass."""
    n_words = statistics["n_words"]
    n_repeat_words = statistics["n_repeat_words"]
    return when(n_words < MIN_WORDS, f"under {MIN_WORDS} words").when(
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words,
        f"over {MAX_REPEAT_PERCENT}% repeated words",
    )


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A document is rejected by the first matching rule, or kept if none match."""

    rules: tuple[Rule, ...] = ()

    def rejection(self, statistics: Column) -> Column:
        """Build a single CASE WHEN that returns the first matching fixed or learned rule."""
        reason = base_failure_reason(statistics)
        for rule in self.rules:
            reason = reason.when(rule.column(statistics), str(rule))
        return reason

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, text statistics, `base_failed`, `kept` and `rejected_by` for each row.

        Null and empty texts fail the minimum word count. Duplicate rows and null ids are evaluated
        normally, other columns are ignored, and empty input returns no rows. Each text is processed
        whole, using about 17 bytes of memory per input byte.
        """
        counts = col("counts")
        return docs.select("doc_id", text_statistics("text").alias("counts")).select(
            "doc_id",
            "counts.*",
            base_failure_reason(counts).isNotNull().alias("base_failed"),
            self.rejection(counts).isNull().alias("kept"),
            self.rejection(counts).alias("rejected_by"),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that no rule rejects, with all their columns."""
        return docs.filter(self.rejection(text_statistics("text")).isNull())


def fit_decision_list(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that reject documents whose `label` is 0, from at most `max_rows` labelled rows.

    Null ids and labels are ignored, and ids are deduplicated. Unless both classes are present,
    no rules are learned and only the fixed rules apply.
    """
    features, is_good = labelled_features(docs, labels, label, max_rows)
    return DecisionList(
        tuple(learn_covering_rules(features, ~is_good, min_support, min_precision))
    )


def learn_covering_rules(
    features: np.ndarray, is_bad: np.ndarray, min_support: int, min_precision: float
) -> list[Rule]:
    """Learn rules sequentially, each targeting the bad rows not covered by earlier rules.

    Stops when none of the three pruning folds yields a rule that covers at least `min_support` bad
    rows and meets `min_precision`. Ties between conditions are broken by feature order.
    """
    rules, failures = [], 0
    while failures < 3:
        prune_mask = np.arange(len(is_bad)) % 3 == failures
        rule = _prune_rule(
            _grow_rule(features[~prune_mask], is_bad[~prune_mask]),
            features[prune_mask],
            is_bad[prune_mask],
        )
        covered = rule.covers(features)
        required_support = max(min_support, min_precision * covered.sum())
        if rule.conditions and is_bad[covered].sum() >= required_support:
            rules.append(rule)
            features = features[~covered]
            is_bad = is_bad[~covered]
            failures = 0
        else:
            failures += 1
    return rules


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Greedily add the condition with the highest information gain until no good row is covered."""
    rule = Rule()
    while (
        is_bad.any()
        and not is_bad.all()
        and (condition := _find_best_condition(features, is_bad))
    ):
        rule = rule.extended(condition)
        covered = rule.covers(features)
        features = features[covered]
        is_bad = is_bad[covered]
    return rule


def _find_best_condition(
    features: np.ndarray, is_bad: np.ndarray
) -> ThresholdCondition | None:
    best_condition = None
    best_gain = 0.0
    weights = np.where(is_bad, 1, _GOOD_WEIGHT)
    total_bad = is_bad.sum()
    total_weight = weights.sum()
    for feature, values in zip(FEATURES, features.T, strict=True):
        thresholds, (bad_below, weight_below) = candidate_splits(
            values, (is_bad, weights)
        )
        sides = (
            (True, total_bad - bad_below, total_weight - weight_below),
            (False, bad_below, weight_below),
        )
        for above, covered_bad, covered_weight in sides:
            gains = covered_bad * np.log(
                np.maximum(covered_bad, 1) / covered_weight * total_weight / total_bad
            )
            if gains.max(initial=0) > best_gain + 1e-9:
                best_condition = ThresholdCondition(
                    feature, above, float(thresholds[gains.argmax()])
                )
                best_gain = gains.max()
    return best_condition


def _prune_rule(rule: Rule, features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the best weighted accuracy on held-out rows."""

    def score_rule(candidate: Rule) -> int:
        return np.where(is_bad, 1, -_GOOD_WEIGHT)[candidate.covers(features)].sum()

    prefixes = [
        Rule(rule.conditions[: last + 1]) for last in range(len(rule.conditions))
    ]
    return max(prefixes, key=score_rule, default=rule)
