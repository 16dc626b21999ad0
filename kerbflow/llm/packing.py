"""Pack document pieces into training sequences using best-two-fit bin packing.

See Friesen and Langston, "Analysis of a compound bin packing algorithm" (1991).
Pieces are partitioned into bounded-size shards, each with a representative length distribution.
Shards are packed independently, at a cost of about one partially filled sequence per shard.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbflow.llm.arrays import lengths_to_offsets, parent_indices
from kerbflow.llm.tables import number_duplicates, with_prefix_sums
from kerbflow.llm.tokenizing import CHUNK_BYTES, tokenize_documents
from kerbflow.operators.sizing import with_join_hint
from kerbflow.storage import materialize_with_metrics

# Duplicate pieces go to the same shard unless they exceed this fraction of the shard size.
_HOT_KEY_SHARE = 1 / 256


class _RemainingLengths:
    """A multiset of the piece lengths that have not been packed yet."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self._present = np.flatnonzero(self._counts).tolist()

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._present[bisect_right(self._present, length) - 1]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._present, length)
        self._counts[length] += 1

    def largest_within(self, free_space: int) -> int | None:
        """Return the largest remaining length that fits in `free_space`, or None."""
        index = bisect_right(self._present, free_space)
        return self._present[index - 1] if index else None

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths that best fill `free_space`, or an empty tuple if no pair fits.

        Ties go to the pair with the smallest difference in length.
        """
        sizes = np.flatnonzero(self._counts[:free_space])
        smaller = sizes[2 * sizes <= free_space]
        larger = sizes[np.searchsorted(sizes, free_space - smaller, "right") - 1]
        totals = (smaller + larger) * ((smaller < larger) | (self._counts[smaller] > 1))
        if not totals.any():
            return ()
        best = len(totals) - 1 - totals[::-1].argmax()
        return int(larger[best]), int(smaller[best])


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield the lengths packed into each bin. Lengths must be between 1 and `capacity`.

    Each bin is filled greedily with the longest piece that fits. If space remains, its smallest
    piece is swapped for the best-fitting pair of unpacked pieces, provided the pair fills more.
    """
    remaining = _RemainingLengths(lengths, capacity)
    while remaining.largest_within(capacity):
        current_bin, free_space = [], capacity
        while length := remaining.largest_within(free_space):
            current_bin.append(remaining.take(length))
            free_space -= length
        pair = remaining.best_pair(free_space + current_bin[-1]) if free_space else ()
        if sum(pair) > current_bin[-1]:
            remaining.put_back(current_bin.pop())
            current_bin += map(remaining.take, pair)
        yield current_bin


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Add `sequence_id` and a contiguous `offset` to pieces in the `tokenize_documents` format.

    Pieces are sharded by content hash, and heavily duplicated ones are distributed round-robin.
    Ties on length are broken by `doc_id` and `piece`, so the result is deterministic.
    """
    unpacked = pieces.drop("sequence_id", "offset")
    is_valid_length = col("length").between(1, capacity).eqNullSafe(True)
    materialized = materialize_with_metrics(
        unpacked.select("*", xxhash64("*").alias("_lot")),
        misfits=count_if(~is_valid_length),
    )
    if materialized.figures["misfits"]:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    num_shards = max(ceil(materialized.count / shard_pieces), 1)

    def pack(key: tuple, shard: pa.Table) -> pa.Table:
        packed, bin_ids = _pack_shard(shard, capacity, ["doc_id", "piece", "_lot"])
        with_ids = packed.append_column(
            "sequence_id", [bin_ids * num_shards + key[0].as_py()]
        )
        return with_ids.drop_columns(["_lot", "_shard"])

    numbered = number_duplicates(
        materialized.rows, col("_lot"), above=ceil(_HOT_KEY_SHARE * shard_pieces)
    )
    shard_id = (pmod("key", lit(num_shards)) + col("copy")) % num_shards
    sharded = numbered.select("row.*", shard_id.alias("_shard"))
    return sharded.groupBy("_shard").applyInArrow(
        pack, _build_packed_schema(unpacked.schema)
    )


def _build_packed_schema(schema: StructType) -> StructType:
    return StructType(list(schema)).add("sequence_id", "long").add("offset", "long")


def _pack_shard(
    shard: pa.Table, capacity: int, tiebreakers: list[str]
) -> tuple[pa.Table, np.ndarray]:
    """Pack one shard, returning its pieces with an `offset` column and each piece's bin index."""
    bins = list(best_two_fit(shard["length"].to_numpy(), capacity))
    slot_lengths = np.concatenate(bins)
    counts = np.array([len(items) for items in bins])
    prefix_sums = lengths_to_offsets(slot_lengths)
    offsets = prefix_sums[:-1] - np.repeat(
        prefix_sums[lengths_to_offsets(counts)[:-1]], counts
    )
    sort_keys = [(name, "ascending") for name in ("length", *tiebreakers)]
    slot_ids = np.empty(len(slot_lengths), np.int64)
    slot_ids[pc.sort_indices(shard, sort_keys).to_numpy()] = np.argsort(
        slot_lengths, kind="stable"
    )
    return (
        shard.append_column("offset", [offsets[slot_ids]]),
        parent_indices(counts)[slot_ids],
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, sequence id and offset.

    Only documents longer than `capacity` are split. A null or empty text produces one token.
    Duplicate rows and null ids are packed normally, other columns are ignored, and empty input
    gives empty output.
    """
    return pack_pieces(
        tokenize_documents(docs, tokenizer_file, capacity, eos_token_id), capacity
    )


def pack_in_file_order(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Like `pack_documents`, but for a stored table whose order matters, such as a mix of sources.

    Rows are ordered by file name, then by position in the file. Each shard is a contiguous range,
    and a sequence's id is the position of its earliest piece, so ascending ids follow table order.
    """
    split_cols = {"file": input_file_name(), "block": input_file_block_start()}
    docs_with_splits = docs.select("doc_id", "text").withColumns(split_cols)
    pieces = tokenize_documents(
        docs_with_splits,
        tokenizer_file,
        capacity,
        eos_token_id,
        list(split_cols),
        CHUNK_BYTES // 2,
    )
    materialized = materialize_with_metrics(
        pieces.withColumn("serial", monotonically_increasing_id())
    )
    split_stats = materialized.rows.groupBy(*split_cols).agg(
        count("*").alias("size"), F.min("serial").alias("low")
    )
    offsets = materialize_with_metrics(
        with_prefix_sums(split_stats, list(split_cols), before=col("size"))
    )
    shard_size = (
        ceil(materialized.count / max(ceil(materialized.count / shard_pieces), 1)) or 1
    )
    indexed = materialized.rows.join(
        with_join_hint(offsets.rows, offsets.count), list(split_cols)
    ).selectExpr(*pieces.drop(*split_cols).columns, "before + serial - low AS place")

    def pack(shard: pa.Table) -> pa.Table:
        packed, bin_ids = _pack_shard(shard, capacity, ["place"])
        min_positions = np.full(bin_ids.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_positions, bin_ids, shard["place"].to_numpy())
        with_ids = packed.append_column("sequence_id", [min_positions[bin_ids]])
        return with_ids.drop_columns(["place", "shard"])

    shards = indexed.withColumn("shard", expr(f"place div {shard_size:d}")).groupBy(
        "shard"
    )
    return shards.applyInArrow(
        pack, _build_packed_schema(pieces.drop(*split_cols).schema)
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, `doc_ids` and `offsets`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
