"""Tests for source mixing: per-source targets, blocks and the interleaving schedule."""

import random
import struct
from collections import Counter, defaultdict
from functools import reduce
from math import ceil

import pytest
import xxhash

from kerbflow.llm import queries
from kerbflow.llm.mixing import mix_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, ordered, prose, split_words
from tests.support import collect_sorted

BLOCK_SIZE = 32


def reference_capped_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Cap targets at twice the source size, redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["big", "Z", "a10", "a2", "é", "🙂", "\uffff", None]
    doc_sources = rng.choices(sources, [9, *[1] * 7], k=300)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 3000)]
    texts += [prose(rng, rng.randint(1, 90)) for _ in range(300 - len(texts))]
    rows = list(zip(range(300), texts, doc_sources, strict=True))
    return [*rows, rows[20], rows[20], (None, "no id", "Z"), (300, None, "hollow")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), (5, 2, 1), 1.5, 2, BLOCK_SIZE)


def test_each_source_meets_its_target(mix, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(sources)}
    targets = reference_capped_targets(sizes, weights, 1.5 * sizes.total())
    usage = mix.usage().collect()
    assert ordered((row.doc_id, row.size, row.source_size) for row in usage) == ordered(
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in rows
    )
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )


def test_blocks_are_fixed_size_and_interleaved_proportionally(mix):
    words_by_slot = defaultdict(int)
    source_by_slot = {}
    for slot, offset, length, source in collect_sorted(
        mix.pieces, "slot", "offset", "length", "source"
    ):
        assert (
            offset == words_by_slot[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        words_by_slot[slot] += length
    partial_blocks = Counter(
        source_by_slot[slot]
        for slot, n_words in words_by_slot.items()
        if n_words != BLOCK_SIZE
    )
    assert (
        max(words_by_slot.values()) == BLOCK_SIZE and max(partial_blocks.values()) == 1
    )
    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for n_seen, source in enumerate(source_by_slot.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - n_seen * n / len(source_by_slot)) < 5
            for s, n in totals.items()
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, rows):
    reordered_mix = mix_sources(
        documents(spark, rows[::-1], partitions=2), (5, 2, 1), 1.5, 2, BLOCK_SIZE
    )
    assert collect_sorted(reordered_mix.pieces) == collect_sorted(mix.pieces)


def test_named_weights_upsample_whole_documents_and_exclude_unlisted_sources(spark):
    docs = documents(
        spark, [(n, "two words", ["a", "b", "c", None][n % 4]) for n in range(40)]
    )
    mixed_df = mix_sources(
        docs, {"a": 4, None: 1, "absent": 9}, 0.625, max_epochs=3
    ).documents()
    assert mixed_df.columns == docs.columns
    doc_counts = Counter(collect_sorted(mixed_df, "source", "doc_id"))
    assert Counter((source, n) for (source, _), n in doc_counts.items()) == {
        ("a", 2): 10,
        (None, 1): 5,
    }


def reference_schedule(
    rows: list[tuple], targets: dict, block_size: int
) -> list[tuple]:
    """Return (first slot, offset, last slot, id, words taken) for each document occurrence."""
    quotas = {source: int(target + 0.5) for source, target in targets.items()}
    sources = sorted(quotas, key=lambda name: (name is None, name))
    block_sources = [
        name for name in sources for _ in range(ceil(quotas[name] / block_size))
    ]
    bits = (len(block_sources) - 1).bit_length()
    slots = defaultdict(list)
    for slot in range(2**bits):
        if (block_idx := int(f"{slot:0{bits}b}"[::-1], 2)) < len(block_sources):
            slots[block_sources[block_idx]].append(slot)

    def shuffle_key(doc_id: int, epoch: int) -> int:
        fields = [
            struct.pack("<q", doc_id),
            bytes(8),
            struct.pack("<i", epoch),
            bytes(4),
        ]
        return (
            reduce(lambda seed, field: xxhash.xxh64_intdigest(field, seed), fields, 42)
            ^ 2**63
        )

    schedule, source_offsets = [], Counter()
    for *_, (doc_id, text, source) in sorted(
        (e, shuffle_key(r[0], e), r) for r in rows for e in (0, 1)
    ):
        start = source_offsets[source]
        source_slots = slots[source]
        if taken := min(len(split_words(text)), quotas[source] - start):
            last_slot = source_slots[(start + taken - 1) // block_size]
            schedule.append(
                (
                    source_slots[start // block_size],
                    start % block_size,
                    last_slot,
                    doc_id,
                    taken,
                )
            )
            source_offsets[source] += taken
    return sorted(schedule)


def test_job_and_mixed_documents_match_reference_schedule(spark, city_dir):
    docs = queries.read_table(spark, city_dir, "documents")
    usage = {row.doc_id: row for row in queries.source_mix(spark, city_dir).collect()}
    targets = {row.source: row.target for row in usage.values()}
    schedule = reference_schedule(
        collect_sorted(docs, "doc_id", "text", "source"), targets, 1024
    )
    for doc_id, row in usage.items():
        doc_entries = [entry for entry in schedule if entry[3] == doc_id]
        slots = (doc_entries[0][0], doc_entries[-1][2]) if doc_entries else (None, None)
        assert (row.taken, row.first_slot, row.last_slot) == (
            sum(entry[4] for entry in doc_entries),
            *slots,
        )
    mixed_ids = [
        row.doc_id for row in queries.build_standard_mix(docs).documents().collect()
    ]
    assert mixed_ids == [
        doc_id for *_, doc_id, taken in schedule if 2 * taken >= usage[doc_id].size
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), (1,)).usage().count() == 0
