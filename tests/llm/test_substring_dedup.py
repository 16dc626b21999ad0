"""Test suffix sorting and substring deduplication against brute-force references."""

import hashlib
import random
import re
from itertools import compress

import numpy as np
import pytest

from kerbflow.llm import queries
from kerbflow.llm.substring_dedup import remove_repeated_passages
from kerbflow.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    ordered,
    prose,
)
from tests.support import collect_sorted


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed spans and remaining bytes."""
    encoded = [
        (n, 2**63 if n is None else n, (text or "").encode()) for n, text in rows
    ]
    first_seen_rank, result = {}, []
    for doc_id, rank, data in sorted(encoded, key=lambda row: row[1]):
        keep_mask = bytearray(b"\1" * len(data))
        for offset in range(len(data) - length + 1):
            if first_seen_rank.setdefault(data[offset : offset + length], rank) < rank:
                keep_mask[offset : offset + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        result.append((doc_id, len(data), spans, bytes(compress(data, keep_mask))))
    return ordered(result)


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\x01\xff", bytes(range(256))])
@pytest.mark.parametrize("depth", [5, 16, 21, 50])
def test_sorts_suffixes_and_groups_equal_prefixes(alphabet, depth):
    rng = random.Random(1)
    chunks = [bytes(rng.choices(alphabet, k=rng.randint(1, 70))) for _ in range(8)]
    data = b"".join(rng.choices(chunks, k=80))
    starts = np.arange(len(data) - depth + 1)
    order, run_starts = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    prefixes = [data[offset : offset + depth] for offset in order]
    assert sorted(order) == list(starts) and prefixes == sorted(prefixes)
    assert list(run_starts) == [
        n for n in starts if not n or prefixes[n] != prefixes[n - 1]
    ]


@pytest.mark.parametrize(
    ("length", "bucket_bytes", "crowd"),
    [(50, 2**21, 2048), (50, 20_000, 3), (11, 50_000, 40)],
)
def test_removed_bytes_match_brute_force(spark, length, bucket_bytes, crowd):
    rng = random.Random(2)
    long_text = prose(rng, 60_000)
    passage = prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[200_000:300_000],
        "ab" * 200,
        "ba" * 30,
        "x" * 50,
        "\0" * 60,
    ]
    texts += [
        f"{prose(rng, 20)} {apply_random_edits(rng, passage, n % 4)}" for n in range(60)
    ]
    # Cover matches near the minimum length, a repeat within one document, and a match
    # that only exists across a document boundary.
    digits = "".join(rng.choices("0123456789", k=400))
    texts += [
        digits[:200],
        f"<{digits[:49]}>",
        f"<{digits[60:110]}>",
        digits[120:171],
        "\0" * 55,
    ]
    texts += [digits[200:260] * 2, digits[300:330], digits[330:360], digits[300:360]]
    ids = rng.sample(range(-50, 10**6), len(texts))
    rows = [
        *zip(ids, texts, strict=True),
        (None, passage),
        (None, "y" * 60),
        (None, "y" * 60),
    ]
    rows += [(2**40, "z" * 60), (2**40, "z" * 60), (2**40, "z" * 70 + passage)]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), length, bucket_bytes, crowd
    )
    assert collect_sorted(deduplicated_df) == reference_substring_dedup(rows, length)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted(
        remove_repeated_passages(documents(spark, rows))
    ) == reference_substring_dedup(rows, 50)


def test_deduplicated_passages_job_matches_brute_force(spark, city_dir):
    rows = collect_sorted(
        queries.read_table(spark, city_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(queries.deduplicated_passages(spark, city_dir)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_substring_dedup(rows, 50)
    ]
