"""Round-trip tests for tokenization, document splitting and sequence packing."""

import os
import random
import zlib
from collections import Counter
from itertools import combinations
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbflow.llm import queries
from kerbflow.llm.packing import (
    best_two_fit,
    pack_documents,
    pack_in_file_order,
    pack_pieces,
    build_training_sequences,
)
from kerbflow.llm.tokenizing import tokenize_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, ordered, prose
from tests.support import make_df, collect_sorted

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def reference_pieces(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_idx, start, len(chunk), chunk.tobytes()))
    return ordered(pieces)


def check_sequence_lengths(packed_df, capacity: int) -> Counter:
    """Assert that pieces are contiguous and within capacity, and return tokens per sequence."""
    sequence_lengths = Counter()
    for seq_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[seq_id] and offset + length <= capacity
        sequence_lengths[seq_id] += length
    return sequence_lengths


def test_best_two_fit_swaps_smallest_piece_for_better_fitting_pair():
    # Greedy packing alone would need three bins: [5, 4], [4, 3, 2] and [2].
    assert list(best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10)) == [
        [5, 3, 2],
        [4, 4, 2],
    ]
    assert list(best_two_fit(np.array([6, 3, 2]), 10)) == [[6, 3], [2]]


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(remaining.pop(remaining.index(length)))
        gap = capacity - sum(current_bin[:-1])
        if pairs := [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= gap
        ]:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), pair[1])):
                current_bin.append(remaining.pop(remaining.index(length)))
        bins.append(current_bin)
    return bins


@pytest.mark.parametrize("seed", range(20))
def test_every_length_is_packed_once(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 31, rng.integers(1, 80))
    bins = list(best_two_fit(lengths, 30))
    assert sorted(np.concatenate(bins)) == sorted(lengths) and max(map(sum, bins)) <= 30
    assert bins == reference_bin_packing(lengths.tolist(), 30)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_document_tokens(spark, name):
    rng = random.Random(1)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "it's a<|endoftext|>b 's",
        prose(rng, 5000),
    ]
    texts += [prose(rng, rng.randint(1, 25)) for _ in range(300)]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    packed_df = pack_pieces(
        tokenize_documents(documents(spark, rows), tokenizer_path, 64, 0),
        64,
        shard_pieces=200,
    )
    assert collect_sorted(packed_df, *PIECE_COLUMNS, "ids") == reference_pieces(
        rows, tokenizer_path, 64
    )
    sequence_lengths = check_sequence_lengths(packed_df, 64)
    sequences = dict(
        collect_sorted(build_training_sequences(packed_df), "sequence_id", "ids")
    )
    assert {
        seq_id: len(ids) // 4 for seq_id, ids in sequences.items()
    } == sequence_lengths
    for seq_id, offset, ids in collect_sorted(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[seq_id].startswith(ids, 4 * offset)


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    # Each duplicate fills the gap left by one other piece, but only if both are in the same shard.
    rows = [(n, 0, 7) for n in range(1000)] + [(None, 0, 3)] * 1000
    pieces_df = make_df(spark, rows, "doc_id bigint, piece int, length bigint")
    packed_df = pack_pieces(pieces_df, 10, shard_pieces=500)
    assert collect_sorted(packed_df, *pieces_df.columns) == ordered(rows)
    duplicates = collect_sorted(packed_df.filter("doc_id IS NULL"), "sequence_id")
    assert Counter(seq_id % 4 for (seq_id,) in duplicates) == dict.fromkeys(
        range(4), 250
    )
    assert len(check_sequence_lengths(packed_df, 10)) < 1030


def test_pack_in_file_order_follows_stored_row_order(spark, tmp_path):
    rng = random.Random(2)
    tokenizer_path = queries.get_standard_tokenizer_path()
    # Later files are larger, and Spark reads the largest first.
    rows = [(n, prose(rng, rng.randint(1, 2 + n // 30))) for n in range(900)]
    sorted_df = (
        documents(spark, rows)
        .repartitionByRange(6, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_df.write.parquet(f"{tmp_path}/mix")
    packed_df = pack_in_file_order(
        spark.read.parquet(f"{tmp_path}/mix"), tokenizer_path, 64, shard_pieces=100
    )
    expected = reference_pieces(rows, tokenizer_path, 64)
    assert collect_sorted(
        packed_df, *PIECE_COLUMNS, "ids"
    ) == expected and check_sequence_lengths(packed_df, 64)
    seq_ids = [
        seq_id
        for *_, seq_id in collect_sorted(packed_df, "doc_id", "piece", "sequence_id")
    ]
    assert all(
        i - 100 < seq_id == seq_ids.index(seq_id) for i, seq_id in enumerate(seq_ids)
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), queries.get_standard_tokenizer_path()
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10 tokens"):
        pack_pieces(
            make_df(spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"),
            10,
        )


def test_job_packing_is_near_optimal(spark, city_dir):
    rows = collect_sorted(
        queries.read_table(spark, city_dir, "documents"), "doc_id", "text"
    )
    plan_df = queries.packing_plan(spark, city_dir)
    expected = reference_pieces(rows, queries.get_standard_tokenizer_path(), 2048)
    assert collect_sorted(plan_df, *PIECE_COLUMNS, "ids_crc32") == [
        (*p[:4], zlib.crc32(p[4])) for p in expected
    ]
    sequence_lengths = check_sequence_lengths(plan_df, 2048)
    assert len(sequence_lengths) <= ceil(sequence_lengths.total() / 2048) + 1
