"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from kerbflow.llm import queries
from kerbflow.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.brute_force import find_reachable_nodes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    ordered,
    prose,
    split_words,
)
from tests.support import make_df, collect_sorted


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - 2**64 * (value >> 63)


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    edges = [
        (a, b) for a in fingerprints for b in fingerprints if (a ^ b).bit_count() <= 2
    ]
    components = {value: find_reachable_nodes(value, edges) for value in fingerprints}
    docs_with_id = [
        (doc_id, value) for doc_id, value in doc_fingerprints if doc_id is not None
    ]
    return ordered(
        (
            doc_id,
            signed(fingerprint),
            min(n for n, value in docs_with_id if value in components[fingerprint]),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    revisions = [prose(rng, 1500)]
    for _ in range(25):
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    texts = [*EDGE_CASE_TEXTS, *revisions, *[prose(rng, 40)] * 30, "ONE two"]
    rng.shuffle(texts)
    return [*enumerate(texts), (5, texts[5]), (None, texts[6]), (0, texts[0])]


def test_groups_match_brute_force(spark, rows):
    expected = reference_duplicate_groups(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 5
    assert collect_sorted(near_duplicate_groups(documents(spark, rows))) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id") == sorted(
        {(row[2],) for row in reference_duplicate_groups(rows)}
    )


@pytest.mark.parametrize(
    ("distance", "segments", "bucket_limit"),
    [(2, 2, None), (2, 2, 3), (5, 3, None), (0, 2, None)],
)
def test_finds_all_pairs_within_hamming_distance(
    spark, distance, segments, bucket_limit
):
    rng = random.Random(2)
    bits = [0, 1, 9, 21, 31, 32, 33, 42, 62, 63]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, flips))
        for centre in (0, 2**64 - 1, rng.getrandbits(64))
        for flips in [0, 1, 2, 3, 4] * 12
    }
    expected = {
        frozenset(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }
    fingerprints_df = make_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    pairs = collect_sorted(
        find_similar_fingerprints(fingerprints_df, distance, segments, bucket_limit)
    )
    assert set(map(frozenset, pairs)) == expected


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_job_outputs_fingerprints_as_hex(spark, tmp_path):
    texts = ["", "a b c d", "a", "b"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (n, f"{reference_simhash(text):016x}", n) for n, text in enumerate(texts)
    ]
    assert collect_sorted(queries.near_duplicates(spark, str(tmp_path))) == expected
