"""Tests for frequent phrase mining and collocation scoring against a brute-force reference."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from kerbflow.llm import collocations, queries
from kerbflow.llm import frequent_phrases as mining
from kerbflow.llm.collocations import mine_collocations, score_phrases
from kerbflow.llm.frequent_phrases import (
    ShardingConfig,
    frequent_phrases,
    local_supports,
)
from kerbflow.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    run_sql_on_documents,
)
from tests.support import assert_same_rows, make_df, physical_plan, collect_sorted

COLLOCATION_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left",
    "right",
    "total",
    "score",
)


def make_documents_with_lang(spark, rows):
    return documents(spark, rows).withColumn("lang", col("source"))


def count_phrases(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang, words[start : start + size]
                    ] += 1
    return counts


def reference_top_phrases(
    rows: list[tuple], min_count: int, max_words: int, top_k: int
) -> list[tuple]:
    counts = count_phrases(rows, max_words)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    nested_phrases = {
        (lang, words[i:j])
        for (lang, words), freq in candidates.items()
        for i in range(len(words))
        for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and 100 * freq >= 50 * counts[lang, words[i:j]]
    }
    scored = []
    for lang, words in candidates.keys() - nested_phrases:
        freq, splits = counts[lang, words], [
            (words[:k], words[k:]) for k in range(1, len(words))
        ]
        split_counts = [
            (counts[lang, prefix], counts[lang, suffix]) for prefix, suffix in splits
        ]
        left, right = min(
            split_counts, key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1])
        )
        score = 10**6 * freq * freq // (left * right)
        scored.append(
            (lang, " ".join(words), freq, left, right, counts[lang, ()], score)
        )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *rest))
    return sorted(row for row in ranked if row[1] <= top_k)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    tokens = (
        "ka lo Mi mi nu É é 漢 🙂 ￮ , . \n \t ; new york city".split(" ")
        + ["new york"] * 2
    )
    texts = [" ".join(rng.choices(tokens, k=rng.randint(0, 150))) for _ in range(150)]
    texts += [
        "la la la la la la",
        "san jose. san\x0bjose! san\tjose",
        *EDGE_CASE_TEXTS,
    ] * 12
    rng.shuffle(texts)
    docs = [
        (n, text, ["aa", "bb", None, "und", ""][n % 5]) for n, text in enumerate(texts)
    ]
    return [
        *docs,
        docs[0],
        (None, texts[1], "aa"),
        (999, "lonely words", "cc"),
        (998, ".", "dd"),
    ]


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(),
        ShardingConfig(1),
        ShardingConfig(40, bucket_bytes=300),
        ShardingConfig(filter_bytes=8),
    ],
)
def test_frequent_phrases_are_exact_for_any_sharding(spark, rows, sharding):
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in count_phrases(rows, 3).items()
        if count >= 7 or not words
    ]
    assert collect_sorted(
        frequent_phrases(make_documents_with_lang(spark, rows), 7, 3, sharding)
    ) == sorted(expected)


def test_counts_only_locally_frequent_candidates(spark, rows, monkeypatch):
    monkeypatch.setattr(
        mining, "local_supports", lambda sizes, min_count: [10**9] * len(sizes)
    )
    assert (
        frequent_phrases(make_documents_with_lang(spark, rows), 7, 3)
        .filter("words > 0")
        .isEmpty()
    )


@given(st.lists(st.integers(0, 10**15), min_size=1, max_size=30), st.integers(1, 1000))
def test_infrequent_in_every_shard_implies_globally_infrequent(shard_sizes, min_count):
    assert (
        sum(support - 1 for support in local_supports(shard_sizes, min_count))
        < min_count
    )


@pytest.mark.parametrize(("min_count", "max_words", "top"), [(4, 3, 2000), (2, 4, 25)])
def test_collocations_match_brute_force(spark, rows, min_count, max_words, top):
    result_df = mine_collocations(
        make_documents_with_lang(spark, rows), min_count, max_words, top=top
    )
    assert collect_sorted(result_df, *COLLOCATION_COLUMNS) == reference_top_phrases(
        rows, min_count, max_words, top
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    freq = 3 * 10**14
    left = 9 * 10**14 + 1
    right = 10**15
    counts = {"": 10**16, "x": left, "y": right, "x y": freq}
    counts |= {"p": 40, "q": 90, "r": 60, "p q": 40, "q r": 60, "p q r": 10}
    phrase_rows = [
        ("aa", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    scored_df = score_phrases(
        make_df(spark, phrase_rows, "lang string, phrase string, words int, count long")
    )
    splits = {
        row[0]: row[1:]
        for row in collect_sorted(scored_df, "phrase", "score", "left", "right")
    }
    assert splits["x y"] == (99_999, left, right) and splits["p q r"] == (
        41_666,
        40,
        60,
    )


def test_counts_phrases_at_end_of_very_long_text(spark):
    sentence = prose(random.Random(2), 2_000)
    text = f"{sentence}. " * 800 + "omega point, " * 900
    phrases_df = frequent_phrases(
        make_documents_with_lang(spark, [(1, text, "aa")]), 850, 2
    )
    assert len(text) > 9e6 and ("omega point", 900) in collect_sorted(
        phrases_df, "phrase", "count"
    )


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(make_documents_with_lang(spark, []), top=5).count() == 0


def test_job_matches_reference_sql(spark, city_dir):
    expected = run_sql_on_documents(queries.COLLOCATIONS_SQL, city_dir)
    assert_same_rows(queries.collocations(spark, city_dir).toArrow(), expected)


def test_drops_nested_phrases_without_exploding_all_subphrases(spark, monkeypatch):
    words, plans = "a b c d e f".split(), []
    phrase_rows = [
        ("aa", " ".join(words[i:j]), j - i, 10) for j in range(7) for i in range(j)
    ]
    phrase_rows.append(("aa", "", 0, 60))

    def capture_plan_and_materialize(rows):
        plans.append(physical_plan(rows))
        return materialize(rows)

    monkeypatch.setattr(collocations, "materialize", capture_plan_and_materialize)
    scored_df = score_phrases(
        make_df(spark, phrase_rows, "lang string, phrase string, words int, count long")
    )
    assert "".join([*plans, physical_plan(scored_df)]).count("Generate explode") == 1
    assert collect_sorted(scored_df, "phrase") == [("a b c d e f",)]
