"""Tests for exact deduplication by block naming, compared with grouping on the full text."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from kerbflow.llm import block_naming, queries
from kerbflow.llm.block_naming import (
    BlockNamingConfig,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ordered,
    prose,
    run_sql_on_documents,
)
from tests.support import assert_same_rows, make_df, collect_sorted

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def verdicts(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append((doc_id,))
    return ordered(
        (doc_id, ids[-1][0], len(ids), rank == len(ids))
        for ids in map(ordered, ids_by_text.values())
        for rank, (doc_id,) in enumerate(ids, start=1)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    # Use a small alphabet so that distinct texts share blocks and block pairs.
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 13))) for _ in range(300)]
    texts += (
        ["ab" * 20] * 150
        + ["abcd" * n for n in range(1, 10)]
        + ["é", "e", "é ", "É", "é\0"]
    )
    texts += [text and text[:200] for text in EDGE_CASE_TEXTS] * 2
    rng.shuffle(texts)
    edge_cases = [
        (7, texts[7]),
        (7, "seven"),
        (900, "twice"),
        (900, "twice"),
        (2**63 - 1, "last"),
    ]
    return [
        *enumerate(texts),
        *edge_cases,
        (None, "last"),
        (None, "nameless"),
        (None, "nameless"),
    ]


@pytest.mark.parametrize(
    "naming",
    [
        BlockNamingConfig(),
        BlockNamingConfig(4, crowd=8),
        BlockNamingConfig(3, crowd=64),
    ],
)
def test_groups_match_brute_force(spark, rows, naming):
    groups_df = find_exact_duplicate_groups(documents(spark, rows), naming)
    assert collect_sorted(groups_df, *DEDUP_COLUMNS) == verdicts(rows)
    pairs = {
        (identity, text or "")
        for identity, text in collect_sorted(groups_df, "identity", "row.text")
    }
    assert len(pairs) == len(dict(pairs)) == len({text or "" for _, text in rows})


def test_groups_are_correct_when_all_hashes_collide(spark, rows, monkeypatch):
    monkeypatch.setattr(
        block_naming.F, "xxhash64", lambda *columns: lit(0).cast("bigint")
    )
    short_rows = [(n, text) for n, (_, text) in enumerate(rows) if len(text or "") < 17]
    groups_df = find_exact_duplicate_groups(
        documents(spark, short_rows), BlockNamingConfig(8, crowd=16)
    )
    assert collect_sorted(groups_df, *DEDUP_COLUMNS) == verdicts(short_rows)


def test_identities_do_not_depend_on_row_order_or_partitions(spark, rows):
    short_rows = [row for row in rows if len(row[1] or "") < 17]
    baseline_df, reordered_df = (
        find_exact_duplicate_groups(docs_df, BlockNamingConfig(8, crowd=16))
        for docs_df in (
            documents(spark, short_rows, 1),
            documents(spark, short_rows[::-1]).repartition(5),
        )
    )
    assert collect_sorted(baseline_df, "doc_id", "identity") == collect_sorted(
        reordered_df, "doc_id", "identity"
    )


def test_distinguishes_long_texts_differing_only_in_last_byte(spark):
    text = prose(random.Random(2), 2_000) * 800
    long_rows = [(1, text + "a"), (2, text + "b"), (3, text + "a"), (4, text)]
    groups_df = find_exact_duplicate_groups(
        documents(spark, long_rows), BlockNamingConfig(block_bytes=2**16)
    )
    assert len(text) > 9e6 and collect_sorted(groups_df, *DEDUP_COLUMNS) == verdicts(
        long_rows
    )


def test_distinguishes_different_invalid_utf8_bytes(spark):
    # Synthetic corrupt texts that would both decode to the replacement character.
    raw_df = make_df(spark, [(1, b"\xfe"), (2, b"\xff")], "doc_id int, text binary")
    groups_df = find_exact_duplicate_groups(
        raw_df.withColumn("text", col("text").cast("string"))
    )
    assert collect_sorted(groups_df, *DEDUP_COLUMNS) == [
        (1, 1, 1, True),
        (2, 2, 1, True),
    ]


def test_deduplication_keeps_one_row_per_text_and_preserves_schema(spark, rows):
    docs_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df, "doc_id") == [
        row[:1] for row in verdicts(rows) if row[3]
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, city_dir):
    expected = run_sql_on_documents(queries.EXACT_DUPLICATES_SQL, city_dir)
    assert_same_rows(queries.exact_duplicates(spark, city_dir).toArrow(), expected)
