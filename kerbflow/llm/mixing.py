"""Mix sources to target weights, interleaved so that any contiguous range follows those weights.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
Schedule slots are van der Corput points, mapped to sources by cumulative weight. A source's n-th
slot is assigned its n-th block. No single task has to process the whole of a large source or a
long list of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from kerbflow.llm.tables import with_unique_key, with_prefix_sums
from kerbflow.llm.text import word_count
from kerbflow.operators.ranking import number_rows
from kerbflow.operators.sizing import with_join_hint
from kerbflow.storage import ScratchTable, materialize, materialize_with_metrics

# Weights by source name, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A mix of documents. `pieces` is its schedule, with one row per document span in a block.

    A piece covers `length` words of a document from word `start`, in a given `epoch`. It is placed
    at `offset` in the block assigned to `slot`. Training reads blocks in ascending slot order.
    """

    pieces: DataFrame
    _sizes: DataFrame
    _rows: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `size`, its source's size and `target`, and the words `taken`.

        `first_slot` and `last_slot` give its range in the schedule, or null if it is not sampled.
        """
        doc_stats = self.pieces.groupBy("key", "copy").agg(
            F.sum("length").alias("taken"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
        usage = self._sizes.join(doc_stats, ["key", "copy"], "left").fillna(
            {"taken": 0}
        )
        metric_cols = ("size", "source_size", "target", "taken")
        return usage.select("doc_id", *metric_cols, "source", "first_slot", "last_slot")

    def documents(self) -> DataFrame:
        """Return the full input rows, once per sampled epoch, ordered by scheduled start position.

        A truncated occurrence is included if at least half of its words are scheduled.
        """
        start = F.min(struct("slot", "offset")).alias("begins")
        is_included = (2 * F.sum("length") >= F.max("size")).alias("counts")
        doc_epochs = (
            self.pieces.groupBy("key", "copy", "epoch")
            .agg(start, is_included)
            .filter("counts")
        )
        sampled = self._rows.join(
            materialize(doc_epochs).hint("shuffle_hash"), ["key", "copy"]
        )
        return sampled.orderBy("begins.slot", "begins.offset").select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Allocate `total_share` times the corpus word count across `source` values by weight.

    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed
    by weight. Targets are met to the nearest word, and no document repeats until its source is
    exhausted. The result is deterministic for the same rows and seed.

    Null is a valid source, and sources missing from a mapping get weight 0. Null or empty texts
    have size 0 and are never sampled. Duplicate rows and null ids count as separate documents. Long
    texts span multiple blocks. Other columns are preserved, and empty input gives empty output.
    """
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("Give at least one weight, and none below zero.")
    keyed_docs = with_unique_key(docs)
    size = word_count("row.text").alias("size")
    doc_sizes = materialize(
        keyed_docs.select("key", "copy", "row.doc_id", "row.source", size)
    )
    targets = _with_source_targets(
        _with_source_weights(doc_sizes, weights), total_share, max_epochs
    )
    quotas = targets.withColumn("quota", F.round("target").cast("bigint")).withColumn(
        "blocks", expr(f"(quota + {block_words - 1:d}) div {block_words:d}")
    )
    sources = materialize_with_metrics(
        with_prefix_sums(quotas, ["source_rank"], blocks_before=col("blocks")),
        blocks=F.sum("blocks"),
    )
    source_lookup = with_join_hint(
        sources.rows.withColumnRenamed("source", "name"), sources.count
    )
    docs_with_quotas = doc_sizes.join(
        source_lookup, col("source").eqNullSafe(col("name"))
    )
    pieces = _split_into_blocks(docs_with_quotas, block_words, seed).join(
        _schedule_blocks(sources), ["source_rank", "block"]
    )
    columns = ("slot", "offset", "doc_id", "source", "epoch", "start", "length", "size")
    return Mix(pieces.select(*columns, "key", "copy"), docs_with_quotas, keyed_docs)


def _with_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_prefix_sums(totals, [asc_nulls_last("source")], source_rank=lit(1))
    if not isinstance(weights, Mapping):
        pattern = lit([float(weight) for weight in weights])
        return ranked.withColumn("weight", pattern[col("source_rank") % len(weights)])
    weight_lookup = doc_sizes.sparkSession.createDataFrame(
        [(name, float(weight)) for name, weight in weights.items()],
        "name string, weight double",
    )
    join_condition = col("source").eqNullSafe(col("name"))
    weighted = ranked.join(
        with_join_hint(weight_lookup, len(weights)), join_condition, "left"
    )
    return weighted.drop("name").fillna({"weight": 0.0})


def _with_source_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target`: its weight times a common scale factor, limited to its cap.

    Uses water-filling: sources saturate in order of cap-to-weight ratio. Capping the first k and
    allocating the remaining budget gives a candidate scale. The largest candidate is the one that
    iteratively redistributing the excess would converge to.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    materialized = materialize_with_metrics(
        sources, words=F.sum("source_size"), weight=F.sum(weight)
    )
    budget = total_share * (materialized.figures["words"] or 0)
    sort_keys = [cap / weight, "source_rank"]
    cumulative = with_prefix_sums(
        materialized.rows.filter(weight > 0), sort_keys, caps=cap, weights=weight
    )
    uncapped_weight = greatest(
        lit(materialized.figures["weight"]) - col("weights"), weight
    )
    (scale,) = cumulative.agg(F.max((budget - col("caps")) / uncapped_weight)).first()
    return materialized.rows.withColumn("target", least(cap, weight * (scale or 0.0)))


def _split_into_blocks(
    docs_with_quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch, concatenate up to its quota, and split into blocks."""
    doc_epochs = docs_with_quotas.filter("size > 0 AND quota > 0").selectExpr(
        *("key", "copy", "doc_id", "source", "source_rank", "size", "quota"),
        "explode(sequence(0, int((quota - 1) div source_size))) AS epoch",
    )
    shuffled = doc_epochs.withColumn("lot", xxhash64("key", "copy", "epoch", lit(seed)))
    sort_keys = ["epoch", "lot", "key", "copy"]
    with_offsets = with_prefix_sums(
        shuffled, sort_keys, ["source_rank"], begins=col("size")
    )
    blocks = expr(
        f"sequence(begins div {block_words:d}, (ends - 1) div {block_words:d})"
    )
    block_start = col("block") * block_words
    piece_start = greatest("begins", block_start)
    return (
        with_offsets.filter("begins < quota")
        .withColumn("ends", expr("least(begins + size, quota)"))
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "offset": piece_start - block_start,
                "start": piece_start - col("begins"),
                "length": least("ends", block_start + block_words) - piece_start,
            }
        )
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Bit-reverse an index below `2 ** bits` to get its sequence point, in units of `2 ** -bits`."""
    digits = (
        shiftright(index, bit).bitwiseAND(1) * 2 ** (bits - 1 - bit)
        for bit in range(bits)
    )
    return sum(digits, lit(0).cast("bigint"))


def _schedule_blocks(sources: ScratchTable) -> DataFrame:
    """Assign a `slot` to every `block` of each source.

    The first `2 ** bits` points cover each integer in that range once. Each source owns one integer
    per block, so it gets exactly one slot per block. Slots with points past the total are unused.
    """
    total_blocks = sources.figures["blocks"] or 0
    bits = max(total_blocks - 1, 0).bit_length()
    # Match points to sources with a binned range join, using about one bin per source.
    bin_size = max(total_blocks // max(sources.count, 4096), 1)
    bins = f"sequence(blocks_before div {bin_size}, (blocks_before + blocks - 1) div {bin_size})"
    source_ranges = sources.rows.filter("blocks > 0").selectExpr(
        "source_rank", "blocks_before", "blocks", f"explode({bins}) AS cell"
    )
    slots = (
        sources.rows.sparkSession.range(2**bits)
        .select(col("id").alias("slot"), van_der_corput(col("id"), bits).alias("point"))
        .withColumn("cell", expr(f"point div {bin_size}"))
        .join(
            with_join_hint(source_ranges, sources.count + total_blocks // bin_size + 1),
            "cell",
        )
        .filter("point >= blocks_before AND point < blocks_before + blocks")
    )
    ranked = number_rows(
        slots.select("source_rank", "slot"), "source_rank", ["slot"], "place"
    )
    return ranked.selectExpr("source_rank", "slot", "place - 1 AS block")
