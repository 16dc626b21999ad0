"""Tests that classifier scores match reference formulas and that 10 MB texts are not truncated."""

import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, max_by

from kerbflow.llm import queries
from kerbflow.llm.arrays import mix64, sigmoid
from kerbflow.llm.decision_list import fit_decision_list
from kerbflow.llm.language import FEATURE_BITS, fit_language_model
from kerbflow.llm.rule_ensemble import fit_rule_ensemble
from kerbflow.llm.simhash import near_duplicate_groups
from kerbflow.llm.statistics import labelled_features
from kerbflow.llm.text import Texts
from kerbflow.llm.toxicity import FEATURE_HASH_BITS, fit_toxicity_model
from tests.llm.corpus import documents, prose, split_words
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def corpus(spark, city_dir):
    return tuple(
        queries.read_table(spark, city_dir, name) for name in ("documents", "labels")
    )


def test_compiled_rules_match_direct_evaluation(corpus):
    docs, labels = corpus
    unlabelled_df = docs.join(labels, "doc_id", "anti")
    ensemble = fit_rule_ensemble(docs, labels)
    decision_list = fit_decision_list(docs, labels)
    verdicts_df = decision_list.verdicts(unlabelled_df)
    passes_df = verdicts_df.select("doc_id", (~col("base_failed")).alias("passes"))
    features, passes = labelled_features(unlabelled_df, passes_df, "passes", 10_000)
    margins = sum(
        weight * rule.covers(features) for rule, weight in ensemble.weights.items()
    )
    scores = [
        score for (score,) in collect_sorted(ensemble.score(unlabelled_df), "score")
    ]
    assert scores == pytest.approx(sorted(sigmoid(ensemble.intercept + margins)))
    first_matches = [
        next(
            (str(rule) for rule in decision_list.rules if rule.covers(row[None])[0]),
            None,
        )
        for row in features[passes]
    ]
    actual = collect_sorted(
        verdicts_df.filter("NOT base_failed"), "rejected_by", "kept"
    )
    assert decision_list.rules and Counter(actual) == Counter(
        (rule, rule is None) for rule in first_matches
    )


def test_language_score_is_max_tf_idf_cosine_similarity(corpus):
    docs = corpus[0]
    model = fit_language_model(docs, rows_per_language=40)
    profiles = model._load(model.table.rows)

    def hash_ngram(ngram: str) -> int:
        state = 1
        for char in ngram:
            state = (state ^ ord(char)) * 0x9E3779B1 % 2**32
            state ^= state >> 15
        return state >> 32 - FEATURE_BITS

    sample_df = docs.filter("doc_id % 25 = 0 AND n_chars < 5000")
    predictions_df = model.predict(sample_df).join(sample_df, "doc_id")
    for text, nearest, score in collect_sorted(
        predictions_df, "text", "nearest", "score"
    ):
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        padded = [f"\0{word}\0" for word in words]
        ngrams = (
            w[i : i + n]
            for w in padded
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        )
        counts = Counter(hash_ngram(ngram) for ngram in ngrams if ngram != "\0")
        vector = np.array(
            [(1 + math.log(count)) * model.idf[idx] for idx, count in counts.items()]
        )
        cosines = profiles.centroids[:, list(counts)] @ vector / np.linalg.norm(vector)
        assert nearest == profiles.languages[cosines.argmax()]
        assert score == pytest.approx(cosines.max(), abs=1e-4)


def test_toxicity_score_is_max_over_full_text_and_windows(corpus):
    docs, labels = corpus
    model = fit_toxicity_model(docs, labels)
    weights = dict(zip(model.coordinates.tolist(), model.weights, strict=True))

    @cache
    def hash_words(*words: bytes, multiplier: int = 0) -> np.ndarray:
        if len(words) > 1:
            return mix64(
                hash_words(*words[:-1], multiplier=multiplier) * multiplier
                + hash_words(words[-1])
            )
        return Texts.of(pa.array(words)).words().hashes()

    def extract_features(context: list[bytes]) -> list[int]:
        hashes = [
            hash_words(context[0]),
            *(hash_words(context[0][:n]) for n in range(3, min(len(context[0]), 7))),
        ]
        hashes += [
            hash_words(*context[:n], multiplier=2 * n - 1)
            for n in (2, 3)
            if n <= len(context)
        ]
        hashes += [hash_words(context[0], word, multiplier=7) for word in context[2:]]
        return [int(h[0]) >> 64 - FEATURE_HASH_BITS for h in hashes]

    def compute_margin(passage: list[list[int]], length: int) -> float:
        counts = Counter(
            idx for features in passage for idx in features if idx in weights
        )
        total = sum(
            weights[idx] * (1 + math.log(count)) for idx, count in counts.items()
        )
        return model.bias + total * math.sqrt(300 / (length + 60))

    sample_df = docs.join(
        labels.filter("toxic = 1 OR doc_id % 20 = 0"), "doc_id"
    ).filter("n_chars < 6000")
    for text, score in collect_sorted(
        model.score(sample_df).join(sample_df, "doc_id"), "text", "score"
    ):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.lower().encode())
        word_features = [extract_features(words[i : i + 4]) for i in range(len(words))]
        margins = [compute_margin(word_features, len(words))] + [
            compute_margin(word_features[max(start, 0) : start + length], length)
            for length in model.window_words
            for start in range(-length // 2, len(words) + 1, length // 2)
            if len(words) > length
        ]
        assert score == pytest.approx(sigmoid(max(margins)))


def test_ten_megabyte_text_is_scored_without_truncation(spark, corpus):
    docs, labels = corpus
    french_text = docs.filter("lang = 'fr'").agg(max_by("text", "n_chars")).first()[0]
    body = " ".join([french_text] * (10**7 // len(french_text) + 1))
    prefix = prose(random.Random(1), 300)
    long_docs = documents(spark, [(1, f"{prefix} {body}"), (2, body), (3, prefix)])
    assert collect_sorted(near_duplicate_groups(long_docs), "component_id") == [
        (1,),
        (1,),
        (3,),
    ]
    assert collect_sorted(
        fit_language_model(docs, 40).predict(long_docs), "doc_id", "nearest"
    )[0] == (1, "fr")
    verdicts = collect_sorted(
        fit_decision_list(docs, labels).verdicts(long_docs), "doc_id", "n_words", "kept"
    )
    assert verdicts[0] == (1, 300 + len(split_words(body)), False)
    (_, full_score), (_, body_score), _ = collect_sorted(
        fit_rule_ensemble(docs, labels).score(long_docs)
    )
    assert full_score == body_score
