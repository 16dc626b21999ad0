"""Tests for the language and toxicity classifiers, evaluated on held-out documents."""

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbflow.llm import queries
from kerbflow.llm.language import fit_language_model
from kerbflow.llm.toxicity import FtrlProximal, fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_labels_df,
    ordered,
    prose,
)
from tests.support import collect_sorted

# Synthetic languages. The second uses two scripts, which a single centroid would fit poorly.
LANGUAGE_SYLLABLES = [
    ("aa", SYLLABLES),
    ("bb", "sch ung eit ör be".split()),
    ("bb", "жа ли мо ну".split()),
]


def test_identifies_known_languages_and_rejects_unknown(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            prose(rng, rng.randint(5, 200), LANGUAGE_SYLLABLES[n % 3][1]),
            LANGUAGE_SYLLABLES[n % 3][0],
        )
        for n in range(300)
    ]
    dirty_rows = [
        rows[0],
        (900, "12", "cc"),
        (901, None, "dd"),
        (902, "ka", None),
        (None, "a", "ee"),
    ]
    train_df = documents(spark, rows[:200] + dirty_rows).withColumn(
        "lang", col("source")
    )
    model = fit_language_model(train_df, rows_per_language=100)
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("bb") > 1

    # This long text's dominant language only appears after a prefix in the other language.
    mixed_row = (
        300,
        prose(rng, 300) + "\n" + prose(rng, 60_000, LANGUAGE_SYLLABLES[1][1]).upper(),
        "bb",
    )
    predictions_df = model.predict(
        documents(spark, [*rows[200:], mixed_row, mixed_row])
    )
    assert collect_sorted(predictions_df, "doc_id", "language") == [
        (r[0], r[2]) for r in [*rows[200:], mixed_row, mixed_row]
    ]

    edge_case_results = model.predict(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, "12 !?", "αβγ δεζ ηθι"]))
    )
    edge_case_results = collect_sorted(
        edge_case_results, "doc_id", "nearest", "score", "language"
    )
    assert [row[0] for row in edge_case_results if row[1] == "und"] == [
        0,
        1,
        2,
        len(EDGE_CASE_TEXTS),
    ]
    assert (
        all(0 <= row[2] <= 1 for row in edge_case_results)
        and edge_case_results[-1][3] == "und"
    )


def test_identifies_hundreds_of_languages_and_picks_first_on_ties(spark):
    rng = random.Random(4)
    alphabets = [
        [chr(0x4E00 + 5 * n + offset) for offset in range(5)] for n in range(200)
    ]
    rows = [
        (n, prose(rng, 30, alphabets[n % 200]), f"{n % 200:03d}") for n in range(800)
    ]
    tied_rows = [
        (1000 + n, text, "twin") for n, text, lang in rows[:600] if lang == "007"
    ]
    train_df = documents(spark, rows[:600] + tied_rows).withColumn(
        "lang", col("source")
    )
    test_rows = [*rows[600:], rows[607], (None, None, "und")]
    predictions_df = fit_language_model(train_df).predict(
        documents(spark, test_rows), per_scan=250
    )
    assert collect_sorted(predictions_df, "doc_id", "nearest") == ordered(
        (n, lang) for n, _, lang in test_rows
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_df = documents(spark, []).withColumn("lang", col("source"))
    model = fit_language_model(empty_df)
    predictions_df = model.predict(documents(spark, [(None, "a")]))
    assert collect_sorted(predictions_df) == [(None, "und", 0, True, "und")]
    assert model.predict(empty_df).count() == 0


def test_language_accuracy_on_held_out_documents(spark, city_dir):
    truth_df = queries.read_table(spark, city_dir, "documents")
    predictions_df = (
        queries.languages(spark, city_dir).filter("held_out").join(truth_df, "doc_id")
    )
    rows = collect_sorted(predictions_df, "lang_pred", "lang", "rejected")
    assert (
        np.mean([a == b for a, b, _ in rows]) >= 0.99
        and np.mean([r[2] for r in rows]) < 0.05
    )


def test_ftrl_weights_match_update_rule():
    learner = FtrlProximal(l1=np.array([0.2, 0.2, 0.2]), l2=1, alpha=0.5, beta=1)
    learner.learn(np.array([0, 1]), np.array([2.0, 0.2]), 1)
    # The gradients are -1 and -0.1; only the first exceeds the L1 penalty in magnitude.
    assert learner.weights() == pytest.approx([(1 - 0.2) / ((1 + 1) / 0.5 + 1), 0, 0])


def test_learns_toxic_words_phrases_and_skip_grams(spark):
    rng = random.Random(2)
    # Synthetic insults, and the same words in a non-toxic order.
    toxic_phrases = ["Grobnak!", "zarf blun", "quib {} drell"]
    benign_phrases = ["blun zarf", "drell {} quib"]

    def make_text(phrases: list[str]) -> str:
        phrase = rng.choice(phrases)
        return " ".join(
            f"{prose(rng, 25)} {phrase.format(prose(rng, 1))}" for _ in range(4)
        )

    rows = [
        (n, make_text(benign_phrases if n % 4 else toxic_phrases)) for n in range(1000)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(800)] + [
        (0, 1),
        (801, None),
        (None, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, rows + rows[:5]), make_labels_df(spark, labels, "toxic")
    )
    assert len(model.weights) < 400
    scores = collect_sorted(model.score(documents(spark, rows[800:])))
    assert np.mean([(score >= 0.7) == (n % 4 == 0) for n, score in scores]) >= 0.98

    toxic_suffix_text = prose(rng, 5_000) + " grobnak" * 100
    edge_case_scores = collect_sorted(
        model.score(
            documents(
                spark,
                [*enumerate(EDGE_CASE_TEXTS), (None, toxic_suffix_text), (3, "one")],
            )
        )
    )
    assert (
        all(0 <= score < 0.5 for _, score in edge_case_scores[1:])
        and edge_case_scores[0][1] > edge_case_scores[1][1]
    )


def test_detects_unseen_variants_of_short_toxic_stem(spark):
    rng = random.Random(3)

    def make_text(is_toxic: bool) -> str:
        # A synthetic three-letter toxic stem, with a random suffix that rarely repeats.
        suffixes = ["".join(rng.choices(string.ascii_lowercase, k=4)) for _ in range(3)]
        return " ".join(
            f"{prose(rng, 20)} {'grb' * is_toxic}{suffix}" for suffix in suffixes
        )

    rows = [(n, make_text(n % 4 == 0)) for n in range(300)]
    labels_df = make_labels_df(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], "toxic"
    )
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    scores = collect_sorted(model.score(documents(spark, rows[200:])))
    assert all((score >= 0.7) == (n % 4 == 0) for n, score in scores)


def test_flags_toxic_passages_in_long_texts_and_accounts_for_benign_context(spark):
    rng = random.Random(5)

    def make_text(variant: int) -> str:
        # A synthetic insult that is non-toxic when next to a synthetic quotation marker.
        markers = ["grobnak", "grobnak quoth", "quoth", ""][variant].split()
        return " ".join(f"{prose(rng, 15)} {marker}" for marker in markers * 3 or [""])

    rows = [(n, make_text(n % 4)) for n in range(600)]
    labels_df = make_labels_df(
        spark, [(n, int(n % 4 == 0)) for n in range(600)], "toxic"
    )
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    benign = prose(rng, 19_000)
    toxic_texts = [
        f"{benign[: -7 * n - 1]} {make_text(0)} {benign[: 900 * n]}" for n in range(10)
    ]
    texts = [*toxic_texts, f"{benign} " * 90 + make_text(0), benign, make_text(1)]
    scores = collect_sorted(model.score(documents(spark, enumerate(texts))))
    assert len(texts[10]) > 10**7 and [s >= 0.7 for _, s in scores] == [
        *[True] * 11,
        False,
        False,
    ]


def test_toxicity_score_is_neutral_without_labels(spark):
    model = fit_toxicity_model(documents(spark, []), make_labels_df(spark, [], "toxic"))
    assert collect_sorted(model.score(documents(spark, [(1, "a b c")]))) == [(1, 0.5)]
    assert model.score(documents(spark, [])).count() == 0


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = collect_sorted(
        scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    predicted, actual = (
        np.array([row[column] for row in rows]) == 1 for column in (3, 5)
    )
    assert actual[predicted].mean() >= 0.95 and predicted[actual].mean() >= 0.9
