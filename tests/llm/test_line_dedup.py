"""Tests for near-duplicate line removal against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import line_dedup, queries
from kerbflow.llm.line_dedup import remove_similar_lines
from kerbflow.llm.prefix_filter import (
    Jaccard,
    TokenFrequencySketch,
    count_tokens,
    build_postings,
    screen_lines,
)
from kerbflow.llm.text import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    ordered,
    prose,
    split_words,
)
from tests.support import collect_sorted


def reference_line_dedup(rows: list[tuple], threshold: str) -> list[tuple]:
    """Deduplicate lines in row order and return (id, line count, removed lines, remaining text)."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    seen, result = [], []
    for doc_id, text in rows:
        lines, removed = [] if text is None else text.split("\n"), []
        for line_idx, line in enumerate(lines):
            if words := set(split_words(ascii_lower(line))):
                if any(
                    denominator * len(words & other) >= numerator * len(words | other)
                    for other in seen
                ):
                    removed.append(line_idx)
                seen.append(words)
        deduped_text = "\n".join(
            line for line_idx, line in enumerate(lines) if line_idx not in removed
        )
        result.append((doc_id, len(lines), removed, text and deduped_text))
    return ordered(result)


@pytest.mark.parametrize(
    ("threshold", "count_bits", "list_limit"),
    [("0.8", 16, 4096), ("0.8", 4, 200), ("0.5", 16, 16), ("0.8", 16, 8)],
)
def test_removed_lines_match_brute_force(spark, threshold, count_bits, list_limit):
    rng = random.Random(1)
    originals = [
        prose(rng, size) for size in (1, 3, 4, 5, 8, 9, 12, 20, 40, 75, 85, 200, 700)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 2 + line.count(" ") // 3))
        for line in originals * 40
    ]
    # A Jaccard similarity of 4/5 exactly meets the 0.8 threshold; 3/4 does not.
    lines += [
        "q1 q2 q3 q4",
        "Q4 q3\tq2 q1 q5 q5",
        "r1 r2 r3",
        "r1 r2 r3 r4",
        "",
        " ",
        " ",
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[n::60]) for n in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts, -5),
        (500, "twice over"),
        (500, "twice over"),
        (None, "one\nnew"),
    ]
    docs = documents(spark, rows[::-1])
    result_df = remove_similar_lines(docs, float(threshold), count_bits, list_limit)
    assert result_df.select("row.*").columns == docs.columns
    columns = ("doc_id", "n_lines", "removed_lines", "row.text")
    assert collect_sorted(result_df, *columns) == reference_line_dedup(rows, threshold)


def test_hash_collision_does_not_remove_distinct_lines(spark, monkeypatch):
    # These two words are constructed so that their hashes collide with seed 0.
    first = "abcdefghjntxbqdv"
    second = ".%zgx:@$vhhegxpd"
    assert len(set(Texts.of(pa.array([first, second])).words().hashes(0))) == 1
    seeds = [12_345, 0]
    monkeypatch.setattr(
        line_dedup, "secrets", SimpleNamespace(randbits=lambda _: seeds.pop())
    )
    result_df = remove_similar_lines(
        documents(spark, enumerate([first, second, second.upper()]))
    )
    assert (
        collect_sorted(result_df, "doc_id", "removed_lines")
        == [(0, []), (1, []), (2, [0])]
        and not seeds
    )


@pytest.mark.parametrize("threshold", [0.1, 0.34, 0.5, 0.8, 0.9, 1])
@pytest.mark.parametrize("rare_cells", [0, 1, 4])
def test_similar_lines_share_a_posting_list_within_size_bounds(threshold, rare_cells):
    rng = random.Random(3)
    jaccard = Jaccard.at_least(threshold)
    sketch = TokenFrequencySketch(
        np.uint8([0] * rare_cells + [200] * (16 - rare_cells)), 0, 5
    )
    for size in (1, 2, 3, 5, 10, 16, 20, 37, 44, 80):
        words = [f"w{size}x{n}" for n in range(size)]
        min_size = max(int(size * threshold), 1)
        word_sets = [
            set(rng.sample(words, rng.randint(min_size, size))) for _ in range(60)
        ]
        batch = pa.record_batch({"key": range(60), "copy": [0] * 60})
        texts = Texts.of(pa.array(map(" ".join, word_sets)))
        postings = build_postings(batch, texts, sketch, jaccard, list_limit=100)
        assert sorted(postings["key"][postings["first"]]) == list(range(60))
        max_match_sizes = jaccard.reach(
            postings["size"].astype(np.int64), postings["position"]
        )
        line_postings = [np.flatnonzero(postings["key"] == line) for line in range(60)]
        for a, b in combinations(range(60), 2):
            if jaccard.allows(
                len(word_sets[a] ^ word_sets[b]), len(word_sets[a]), len(word_sets[b])
            ):
                eligible = (
                    line_postings[x][
                        max_match_sizes[line_postings[x]] >= len(word_sets[y])
                    ]
                    for x, y in ((a, b), (b, a))
                )
                assert len(
                    np.intersect1d(
                        *(postings["token"][indices] for indices in eligible)
                    )
                )


def test_screening_excludes_dissimilar_lines_of_frequent_words(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    lines = [" ".join(rng.sample(words, 20)) for _ in range(10_000)]
    docs = documents(spark, enumerate([*lines, lines[0] + " w400"]))
    texts_df = docs.selectExpr("bigint(doc_id) AS key", "0L AS copy", "text")
    sketch = count_tokens(texts_df, cell_bits=16)
    assert min(sketch.salts(Texts.of(pa.array(words)).words().hashes(0) >> 32, 400)) > 1
    screened_df = screen_lines(texts_df, sketch, Jaccard.at_least(0.8), list_limit=400)
    assert set(collect_sorted(screened_df, "key", "like_key")) == {
        (0, None),
        (10_000, 0),
    }


def test_line_with_colliding_tokens_does_not_match_itself(spark, monkeypatch):
    words = [f"w{n}" for n in range(400_000)]
    tokens = Texts.of(pa.array(words)).words().hashes(0) >> 32
    order = np.argsort(tokens)
    collision_idx = np.flatnonzero(np.diff(tokens[order]) == 0)[0]
    line = " ".join(words[n] for n in order[collision_idx : collision_idx + 2])
    monkeypatch.setattr(line_dedup, "secrets", SimpleNamespace(randbits=lambda _: 0))
    result_df = remove_similar_lines(documents(spark, [(0, line)]), threshold=0.5)
    assert collect_sorted(result_df, "removed_lines") == [([],)]


def test_deduplicates_large_clusters_of_similar_lines(spark):
    similar_prefix = prose(random.Random(2), 30)
    dissimilar_template = "posted by member {} on the front page"
    docs = documents(
        spark,
        [
            (n, f"{similar_prefix} {n}\n{dissimilar_template.format(n)}\nmenu")
            for n in range(20_000)
        ],
    )
    counts_df = remove_similar_lines(docs).groupBy("removed_lines").count()
    assert collect_sorted(counts_df) == [([], 1), ([0, 2], 19_999)]


def test_rare_tokens_are_not_salted_in_saturated_sketch(spark):
    docs = documents(spark, [(n, f"The word{n}") for n in range(5_000)])
    sketch = count_tokens(docs, cell_bits=4)
    *rare_salts, frequent_salts = sorted(sketch.salts(np.arange(16), list_limit=100))
    assert sketch.total == 10_000 and set(rare_salts) == {1} and frequent_salts >= 50


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    result_df = queries.deduplicated_lines(spark, data_dir).drop("n_removed")
    assert collect_sorted(result_df) == reference_line_dedup(rows, "0.8")
