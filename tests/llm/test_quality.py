"""Tests for text statistics, the learned decision list and the rule ensemble."""

import random
from collections import Counter

import numpy as np
import pytest

from kerbflow.llm import queries
from kerbflow.llm.arrays import sigmoid
from kerbflow.llm.decision_list import (
    DecisionList,
    learn_covering_rules,
    fit_decision_list,
)
from kerbflow.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic
from kerbflow.llm.statistics import FEATURES
from kerbflow.llm.tables import labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    make_labels_df,
    ordered,
    prose,
    split_words,
)
from tests.support import physical_plan, collect_sorted

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


@pytest.fixture(scope="module")
def graded(spark):
    """Return 600 documents, every fourth one junk, and labels for the first half.

    The labels also include a duplicate, nulls and an unmatched id.
    """
    rng = random.Random(1)
    texts = [(prose if n % 4 else junk)(rng, rng.randint(30, 300)) for n in range(600)]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (301, None),
        (None, 0),
        (999, 0),
    ]
    return documents(spark, enumerate(texts)), make_labels_df(spark, labels, "quality")


def test_base_metrics_match_reference(spark):
    rng = random.Random(2)
    eight_gram = "a b c d e f g h "
    texts = [
        *EDGE_CASE_TEXTS,
        eight_gram,
        eight_gram,
        eight_gram * 2,
        "a " * 9,
        "<a>\n<a>\n \n \n<a>\r\n#|",
    ]
    texts += ["b " * 10**5]
    texts += [prose(rng, n, ["a", "b\n"]) for n in range(1, 200, 7)]
    # Boundary cases: exactly 30% repeated words, just over 30%, and lengths of 20 and 19 words.
    repeated_phrase = prose(rng, 15)
    texts += [f"{repeated_phrase} {prose(rng, n)} {repeated_phrase}" for n in (70, 69)]
    texts += [prose(rng, 20), prose(rng, 19)]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    verdicts_df = DecisionList().verdicts(documents(spark, rows))
    assert collect_sorted(verdicts_df, "doc_id", *BASE_METRIC_COLUMNS) == ordered(
        (n, *reference_base_metrics(t)) for n, t in rows
    )
    assert [reference_base_metrics(text)[-1] for text in texts[-4:]] == [
        False,
        True,
        False,
        True,
    ]
    assert verdicts_df.filter("kept = base_failed").count() == 0


def test_covering_finds_a_conjunction_and_ignores_noise():
    rng = np.random.default_rng(3)
    features = rng.random((3000, len(FEATURES)))
    labels = (features[:, 0] > 0.8) | (features[:, 3] > 0.6) & (features[:, 5] <= 0.3)
    rules = learn_covering_rules(
        features, labels ^ (rng.random(3000) < 0.01), min_support=10, min_precision=0.8
    )
    assert len(rules) <= 3 and max(len(rule.conditions) for rule in rules) >= 2
    assert (
        np.any([rule.covers(features) for rule in rules], axis=0) == labels
    ).mean() > 0.99


def test_decision_list_rejects_unlabelled_junk_and_preserves_columns(graded):
    docs, labels = graded
    decision_list = fit_decision_list(docs, labels)
    filtered_df = decision_list.keep(docs)
    assert (
        filtered_df.columns == docs.columns
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert collect_sorted(filtered_df, "doc_id") == [(n,) for n in range(600) if n % 4]
    reasons = {
        reason
        for (reason,) in collect_sorted(decision_list.verdicts(docs), "rejected_by")
    }
    assert reasons == {None, *map(str, decision_list.rules)}


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(4)
    design = np.column_stack([np.ones(4000, bool), rng.random((4000, 12)) < 0.3])
    labels = rng.random(4000) < sigmoid(design[:, :3] @ [-1.0, 2.5, -2.0])
    weights = fit_lasso_logistic(design, labels, np.append(0, np.full(12, 40.0)))
    gradient = (labels - sigmoid(design @ weights)) @ design
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, 40, -40], abs=1)
        and abs(gradient[3:]).max() <= 40
    )


def test_ensemble_is_sparse_and_separates_unlabelled_junk(spark, graded):
    docs, labels = graded
    model = fit_rule_ensemble(docs, labels)
    assert 0 < len(model.weights) <= 10
    assert all(
        (score > 0.5) == (n % 4 > 0) for n, score in collect_sorted(model.score(docs))
    )
    edge_case_scores = collect_sorted(
        model.score(
            documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (3, "one")])
        )
    )
    assert len(edge_case_scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for _, score in edge_case_scores
    )
    assert dict(edge_case_scores)[0] == dict(edge_case_scores)[1]


def test_labelled_sample_is_bounded_and_deduplicated(graded):
    docs, labels = graded
    ids = collect_sorted(
        labelled_sample(docs.union(docs), labels, "quality", 50), "doc_id"
    )
    assert len(set(ids)) == len(ids) == 50


def test_empty_training_data_yields_no_rules(spark, graded):
    docs, labels = graded
    assert fit_decision_list(docs, labels.limit(0)).rules == ()
    assert fit_decision_list(docs.limit(0), labels).verdicts(docs.limit(0)).count() == 0
    model = fit_rule_ensemble(docs.limit(0), labels)
    assert set(collect_sorted(model.score(docs), "score")) == {(0.5,)}


def test_held_out_accuracy_meets_threshold(spark, city_dir):
    labels = queries.read_table(spark, city_dir, "labels")
    scores_df = (
        queries.quality_scores(spark, city_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        np.mean([a == b for a, b in collect_sorted(scores_df, "predicted", "quality")])
        >= 0.97
    )
    verdicts_df = (
        queries.quality_verdicts(spark, city_dir)
        .join(labels, "doc_id")
        .filter("!base_failed")
    )
    assert (
        np.mean([a == b for a, b in collect_sorted(verdicts_df, "kept", "quality")])
        >= 0.99
    )
