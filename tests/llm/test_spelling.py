"""Tests for spelling variant grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit

from kerbflow.llm import queries
from kerbflow.llm.spelling import (
    group_spelling_variants,
    extract_words,
    find_one_edit_pairs,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import make_df, collect_sorted


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def reference_variants(
    occurrences: list[str], min_length: int = 7, min_count: int = 2, ratio: int = 10
):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if n >= min_count and len(word) >= min_length
    }
    neighbours = {
        word: sorted(other for other in counts if is_one_edit_apart(word, other))
        for word in counts
    }
    top_neighbour = {
        word: max(neighbours[word], key=counts.get)
        for word in counts
        if neighbours[word]
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word in sorted(counts)
    ]


def make_words_df(spark, words):
    conflicting_columns = {
        name: lit(name) for name in ("n", "form", "root", "size", "rest", "odd.name")
    }
    return make_df(spark, [(word,) for word in words], "word string").withColumns(
        conflicting_columns
    )


@pytest.mark.parametrize("crowd", [1, 8, 10_000])
def test_finds_each_one_edit_pair_once_regardless_of_bucket_limit(spark, crowd):
    short_words = [
        "".join(word) for size in range(1, 6) for word in product("aé🙂", repeat=size)
    ]
    words = [*short_words, *(f"prefix{word}suffix" for word in short_words[:120])]
    pairs_df = find_one_edit_pairs(
        make_df(spark, [(word,) for word in words], "word string"), crowd
    )
    expected = [
        (a, b)
        for a in words
        for b in words
        if (len(a), a) > (len(b), b) and is_one_edit_apart(a, b)
    ]
    assert collect_sorted(pairs_df, "a.word", "b.word") == sorted(expected)


def test_forms_and_roots_match_brute_force(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé", k=rng.randint(3, 7))) for _ in range(700)}
    occurrences = [
        word
        for word in sorted(words)
        for _ in range(rng.choice([1, 2, 3, 4, 8, 16, 32]))
    ]
    result_df = group_spelling_variants(
        make_words_df(spark, [*occurrences, None, None, ""]), 4, 2, ratio=2, crowd=6
    )
    expected = reference_variants(occurrences, 4, 2, ratio=2)
    assert collect_sorted(result_df) == expected
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_resolves_variant_chains_and_breaks_ties_alphabetically(spark):
    counts = {
        "necessary": 200,
        "necessarz": 200,
        "neccessary": 20,
        "neccesary": 2,
        "necessara": 3,
    }
    result_df = group_spelling_variants(
        make_words_df(spark, Counter(counts).elements())
    )
    assert collect_sorted(result_df) == [
        ("neccesary", "neccessary", "necessary", 2, 1, 20),
        ("neccessary", "necessary", "necessary", 20, 2, 200),
        ("necessara", "necessary", "necessary", 3, 2, 200),
        ("necessary", None, "necessary", 200, 3, None),
        ("necessarz", None, "necessarz", 200, 2, None),
    ]


def test_extract_words_returns_maximal_runs_of_latin_letters(spark):
    rows = [(1, "It's ÉTÉ×2, naïve_Œuvre"), (None, "No"), (2, None), (3, "")]
    assert collect_sorted(extract_words(documents(spark, rows), 2)) == [
        (None, "no"),
        *((1, word) for word in ("it", "naïve", "uvre", "ÉtÉ×")),
    ]


def test_job_handles_edge_case_and_long_texts_without_truncation(spark, tmp_path):
    long_word = EDGE_CASE_TEXTS[-1]
    texts = [*EDGE_CASE_TEXTS, f"{long_word} " * 150 + f"{long_word}Y {long_word}y"]
    documents(spark, [*enumerate(texts), (7, long_word)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(queries.spelling_variants(spark, str(tmp_path))) == [
        (long_word, None, long_word, 152, 1, None),
        (f"{long_word}y", long_word, long_word, 2, 1, 152),
    ]


def test_empty_input_returns_no_words(spark):
    assert group_spelling_variants(make_words_df(spark, [])).count() == 0
