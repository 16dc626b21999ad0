"""Exact top-k search by integer inner product, on a bit-sliced index.

Based on Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic" (2001). Each block of rows stores
one bitmap per attribute and bit position. Shift-and-add multiplication of those bitmaps by a
query's weights produces the bit slices of every row's score, 64 rows per machine word. The top
rows are then selected by scanning from the most significant slice to the least.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from kerbflow.llm.arrays import (
    unpack_list_array,
    parent_indices,
    concat_ranges,
    find_runs,
)
from kerbflow.operators.ranking import top_per_group
from kerbflow.storage import materialize, materialize_with_metrics

# Approximate memory budget for the bitmaps of the queries that are scored together.
_WORKING_BYTES = 2**22
# Maximum number of blocks, and of query batches, per tile.
_MAX_TILE_WIDTH = 16
_TILES_PER_CORE = 8
# Scores are clamped to this magnitude, which acts as a sentinel for 64-bit overflow.
_INT64_MAX = 2**63 - 1
_INDEX_SCHEMA = "block int, ids binary, lows binary, depth int, slices binary"


def quantise_vectors(
    vectors: DataFrame, scale: int, column: str = "embedding"
) -> DataFrame:
    """Return `vec_id` and `vector`, with each component x quantised to floor(scale * x).

    Drops rows with a null id, a null vector, or a null or non-finite component. Raises an error
    if a scaled component overflows 64 bits. Other columns are ignored.
    """

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = raise_error(
            concat(lit("A component is too large: "), x.cast("string"))
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow_error)

    is_finite = forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        col("vec_id").cast("bigint"),
        transform(column, quantise_component).alias("vector"),
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as matrix rows, right-padding shorter ones with zeros."""
    values, lengths = unpack_list_array(vectors.combine_chunks())
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], 64 * ceil(flags.shape[-1] / 64)), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of one bit position in place, three at a time. Return the sum and carries."""
    carries = []
    while len(bitmaps) > 2:
        third = len(bitmaps) // 3
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        carry = a & b
        b ^= a
        carry |= np.bitwise_and(b, c, out=a)
        c ^= b
        carries.append(carry)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        return bitmaps[0] ^ bitmaps[1], [*carries, bitmaps[:1] & bitmaps[1:]]
    return bitmaps[0].copy(), carries


@dataclass(frozen=True)
class SlicedBlock:
    """Rows sorted by id. `slices[bit, attribute]` encodes offsets from the attribute's minimum."""

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> "SlicedBlock":
        order, lows = np.argsort(ids), matrix.min(axis=0)
        values = (matrix[order] - lows).view(np.uint64).T
        depth = max(int(values.max()).bit_length(), 1)
        return cls(
            ids[order],
            lows,
            np.stack([_pack_bitmaps(values >> b & 1) for b in range(depth)]),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[pa.Table]:
        """Yield each query's top `k` rows in this block, excluding rows with the query's id."""
        weights = np.zeros((len(queries), len(self.lows)), np.int64)
        weights[:, : queries.shape[1]] = queries[:, : len(self.lows)]
        # Negative weights use the value's complement; the constant offset is corrected below.
        operands = np.concatenate(
            [self.slices, ~self.slices, 0 * self.slices[:, :1]], axis=1
        )
        # Bit slices never overflow. Decode to Python integers if scores might exceed 64 bits.
        score_bounds = np.abs(weights) @ (np.abs(self.lows) + 2.0 ** len(operands))
        dtype = np.int64 if score_bounds.max(initial=0) < _INT64_MAX / 2 else object
        cast_weights = weights.astype(dtype)
        lows = self.lows.astype(dtype)
        offsets = cast_weights @ lows + np.minimum(cast_weights, 0).sum(axis=1) * (
            2 ** len(operands) - 1
        )
        chunk_size = max(_WORKING_BYTES // operands.nbytes, 1)
        for start in range(0, len(weights), chunk_size):
            chunk = slice(start, start + chunk_size)
            sums = _compute_weighted_sums(operands, weights[chunk])
            query_idx, row_idx = _find_top_k_indices(
                sums, _pack_bitmaps(self.ids != query_ids[chunk, None]), k
            )
            score = offsets[chunk][query_idx]
            for bit, bitmaps in enumerate(sums):
                score_bits = (
                    bitmaps[query_idx, row_idx >> 6].view(np.int64) >> (row_idx & 63)
                    & 1
                )
                score += score_bits.astype(dtype) << bit
            score = score.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
            results = {
                "query_id": query_ids[chunk][query_idx],
                "vec_id": self.ids[row_idx],
                "score": score,
            }
            yield pa.table(results)


def _compute_weighted_sums(
    operands: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Return the score bit slices, least significant first, each with one bitmap per query.

    Each set bit of a weight adds its attribute's slices, shifted by the bit position. Queries
    with fewer set bits are padded with the last operand, which is all zeros.
    """
    num_attributes = weights.shape[1]
    operand_indices = np.arange(num_attributes) + num_attributes * (weights < 0)
    addends = []
    for bit in range(max(int(np.abs(weights).max()).bit_length(), 1)):
        is_set = np.abs(weights) >> bit & 1
        selected = np.sort(
            np.where(is_set, operand_indices, 2 * num_attributes), axis=1
        )
        addends.append(selected[:, : max(is_set.sum(axis=1).max(), 1)].T)
    sums, carries = [], []
    while terms := carries + [
        operands[len(sums) - bit].take(selected, axis=0)
        for bit, selected in enumerate(addends)
        if 0 <= len(sums) - bit < len(operands)
    ]:
        sum_slice, carries = _carry_save_add(np.concatenate(terms))
        sums.append(sum_slice)
    return sums


def _find_top_k_indices(
    sums: list[np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's `k` highest sums among `candidates`.

    At each slice, candidates with the bit set are confirmed if they all fit in the top `k`;
    otherwise the other candidates are eliminated. Candidates remaining at the end have equal
    scores, and ties are broken by row order.
    """
    confirmed = np.zeros_like(candidates)
    for bitmaps in reversed(sums):
        has_bit = candidates & bitmaps
        exceeds_k = np.bitwise_count(confirmed | has_bit).sum(axis=1, keepdims=True) > k
        confirmed = np.where(exceeds_k, confirmed, confirmed | has_bit)
        candidates = np.where(exceeds_k, has_bit, candidates ^ has_bit)
    remaining_slots = k - np.bitwise_count(confirmed).sum(axis=1, dtype=np.int64)
    query_idx, row_idx = np.nonzero(_unpack_bitmaps(candidates))
    in_top_k = (
        concat_ranges(0, np.bincount(query_idx, minlength=len(remaining_slots)))
        < remaining_slots[query_idx]
    )
    selected = _unpack_bitmaps(confirmed)
    selected[query_idx[in_top_k], row_idx[in_top_k]] = True
    return np.nonzero(selected)


@dataclass(frozen=True)
class BitSlicedIndex:
    """A materialized index with one row per vector block and block ids below `block_count`."""

    blocks: DataFrame
    block_count: int

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        batch_queries: int = 1024,
        min_tiles: int | None = None,
    ) -> DataFrame:
        """Return the top `k` matches for each quantised query.

        The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. Rows with the
        query's own id are excluded, and ties are broken by ascending id. If there are fewer than
        `k` candidates, all are returned. Vectors of unequal length are zero-padded. Duplicate rows
        are separate candidates, while queries are deduplicated. An empty index or query table
        returns no rows. Raises an error if a top-k score overflows 64 bits.

        The work is partitioned into square tiles of blocks and query batches. Wider tiles reduce
        replication of both, so the width grows as long as at least `min_tiles` tiles remain, by
        default a few per core.
        """
        distinct_queries = materialize_with_metrics(
            queries.select("vec_id", "vector").distinct()
        )
        num_batches = max(ceil(distinct_queries.count / batch_queries), 1)
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        tile_width = isqrt(
            self.block_count * num_batches // (min_tiles or _TILES_PER_CORE * num_cores)
        )
        tile_width = min(max(tile_width, 1), _MAX_TILE_WIDTH)
        num_tiles_x = ceil(self.block_count / tile_width)
        num_tiles_y = ceil(num_batches / tile_width)

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0), lit(count - 1)))

        def search_tile(blocks: pa.Table, batch: pa.Table) -> pa.Table:
            query_ids = batch["vec_id"].to_numpy()
            weights = _to_padded_matrix(batch["vector"])
            empty = pa.array([], pa.int64())
            results = pa.table({"query_id": empty, "vec_id": empty, "score": empty})
            for block in map(_deserialize_block, blocks.to_pylist()):
                results = _select_top_k_results(
                    pa.concat_tables([results, *block.search(query_ids, weights, k)]), k
                )
            return results.combine_chunks()

        tile_y = pmod(xxhash64("vec_id"), lit(num_tiles_y)).cast("int")
        tiled_queries = distinct_queries.rows.withColumns(
            {"y": tile_y, "x": explode_range(num_tiles_x)}
        )
        tile_top_k = (
            self.blocks.withColumns(
                {"x": col("block") % num_tiles_x, "y": explode_range(num_tiles_y)}
            )
            .groupBy("x", "y")
            .cogroup(tiled_queries.groupBy("x", "y"))
            .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
        )
        global_top_k = top_per_group(
            tile_top_k, ["query_id"], [desc("score"), "vec_id"], k
        )
        overflow_error = raise_error(
            lit("One of the best scores doesn't fit in 64 bits.")
        )
        score = when(F.abs("score") < _INT64_MAX, col("score")).otherwise(
            overflow_error
        )
        return global_top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def _select_top_k_results(results: pa.Table, k: int) -> pa.Table:
    """Return the `k` highest-scoring rows per query, breaking ties by ascending id."""
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    ranked = results.combine_chunks().sort_by(sort_keys)
    starts, sizes = find_runs(ranked["query_id"].to_numpy())
    return ranked.take(concat_ranges(starts, sizes.clip(max=k)))


def build_index(vectors: DataFrame, block_rows: int = 8192) -> BitSlicedIndex:
    """Index every row of the output of `quantise_vectors`, in blocks of about `block_rows` rows."""
    rows = materialize_with_metrics(
        vectors.select("vec_id", "vector", monotonically_increasing_id().alias("place"))
    )
    block_count = max(ceil(rows.count / block_rows), 1)
    block_id = pmod(xxhash64("place"), lit(block_count)).cast("int")
    blocks = rows.rows.withColumn("block", block_id).groupBy("block")
    index = BitSlicedIndex(
        materialize(blocks.applyInArrow(_serialize_block, _INDEX_SCHEMA)), block_count
    )
    rows.release()
    return index


def _serialize_block(rows: pa.Table) -> pa.Table:
    block = SlicedBlock.of(rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]))
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [block.ids.tobytes()],
            "lows": [block.lows.tobytes()],
            "depth": pa.array([len(block.slices)], pa.int32()),
            "slices": [block.slices.tobytes()],
        }
    )


def _deserialize_block(row: dict) -> SlicedBlock:
    ids = np.frombuffer(row["ids"], np.int64)
    lows = np.frombuffer(row["lows"], np.int64)
    slices = np.frombuffer(row["slices"], "<u8").reshape(row["depth"], len(lows), -1)
    return SlicedBlock(ids, lows, slices)
