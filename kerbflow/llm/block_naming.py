"""Exact deduplication by assigning a unique integer to each distinct text.

Uses the naming algorithm of Karp, Miller and Rosenberg, "Rapid identification of repeated patterns
in strings, trees and arrays" (1972). Texts are split into fixed-size blocks, and each block gets an
integer name from its sort rank. Adjacent names are paired and named the same way, level by level,
until each text has a single name. Shuffled rows never exceed one block, regardless of text length.

Hashes are only used to partition values into sort buckets. Ranks come from the values themselves,
so hash collisions cannot cause false matches. Implemented entirely in Spark SQL.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from kerbflow.llm.tables import with_unique_key, split_by_bloom_filter
from kerbflow.operators.lookup import salted_join
from kerbflow.operators.sizing import BROADCAST_ROWS, with_join_hint
from kerbflow.storage import (
    ScratchTable,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

_DOCUMENT_KEY = ["key", "copy"]
_VALUES_PER_BUCKET = 1024
_SAMPLES_PER_HOT_KEY = 16
# A text's identity is its final name, with that name's level packed into the low bits.
_LEVEL_BITS = 5


@dataclass(frozen=True)
class BlockNamingConfig:
    """Block size and salting settings. They affect identity values but not duplicate groups."""

    block_bytes: int = 2048
    # Approximate hot key threshold: blocks that occur more often are salted across buckets.
    crowd: int = 1024


def find_exact_duplicate_groups(
    docs: DataFrame, naming: BlockNamingConfig = BlockNamingConfig()
) -> DataFrame:
    """Return `doc_id`, text `identity`, `keep_id`, `group_size`, `kept` and `row` for each row.

    Texts are compared byte for byte, and the row with the largest id in each group is kept. `row`
    nests the original columns in a struct to avoid name collisions, and only the selected fields
    are read.

    Null text is treated as empty. Among identical rows, exactly one is `kept`. A row with a null id
    is kept only if its group has no non-null id. Empty input returns an empty result.
    """
    rows = with_unique_key(docs)
    dedup_results = _resolve_duplicates(rows, naming)
    columns = ("identity", "keep_id", "group_size", "kept")
    return rows.join(dedup_results, _DOCUMENT_KEY).select("row.doc_id", *columns, "row")


def drop_exact_duplicates(
    docs: DataFrame, naming: BlockNamingConfig = BlockNamingConfig()
) -> DataFrame:
    """Return the rows that `find_exact_duplicate_groups` marks `kept`, with all their columns."""
    rows = with_unique_key(docs)
    duplicate_keys = (
        _resolve_duplicates(rows, naming).filter(~col("kept")).select(*_DOCUMENT_KEY)
    )
    candidate_df, unmatched_df = split_by_bloom_filter(rows, duplicate_keys)
    return unmatched_df.unionByName(
        candidate_df.join(duplicate_keys, _DOCUMENT_KEY, "left_anti")
    ).select("row.*")


@keeps_only_result
def _resolve_duplicates(rows: DataFrame, naming: BlockNamingConfig) -> DataFrame:
    identities = _compute_identities(rows, naming)
    sort_key = struct("doc_id", "copy")
    aggregations = F.max(sort_key).alias("best"), count("*").alias("size")
    duplicate_groups = materialize(
        identities.groupBy("identity").agg(*aggregations).filter("size > 1")
    )
    max_sort_key = coalesce("best", sort_key)
    return salted_join(
        identities, duplicate_groups, ["identity"], _DOCUMENT_KEY, "left"
    ).select(
        *_DOCUMENT_KEY,
        "identity",
        max_sort_key["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (max_sort_key == sort_key).alias("kept"),
    )


def _compute_identities(rows: DataFrame, naming: BlockNamingConfig) -> DataFrame:
    """Return `key`, `copy`, `doc_id` and `identity` per row. Equal texts end at the same level."""
    if naming.block_bytes < 1 or naming.crowd < 1:
        raise ValueError("Blocks and crowds must have a size of at least 1.")
    nodes, node_count = _with_salts(
        _split_into_blocks(rows, naming.block_bytes), naming.crowd
    )
    level_results = []
    while True:
        named_nodes, level = _assign_names(nodes, node_count // _VALUES_PER_BUCKET + 1)
        identity = (shiftleft("name", _LEVEL_BITS) + len(level_results)).alias(
            "identity"
        )
        level_results.append(
            named_nodes.filter("last = 0").select(*_DOCUMENT_KEY, "doc_id", identity)
        )
        if not level.figures["unfinished"]:
            return reduce(DataFrame.union, level_results)
        nodes = _pair_adjacent_names(named_nodes.filter("last > 0"))
        node_count = level.figures["unfinished"] // 2


def _split_into_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into at least one block, with its `value`, index `place` and `last` index.

    Indices are 0-based, and `last` is the index of the text's final block.
    """
    content = coalesce(col("row.text").cast("binary"), lit(b"")).alias("content")
    texts = rows.select(*_DOCUMENT_KEY, "row.doc_id", content)
    return (
        texts.withColumn(
            "last", expr(f"int(greatest(length(content) - 1, 0) div {block_bytes:d})")
        )
        .withColumn("place", explode(sequence(lit(0), "last")))
        .withColumn(
            "value", substring("content", col("place") * block_bytes + 1, block_bytes)
        )
        .drop("content")
    )


def _with_salts(blocks: DataFrame, crowd: int) -> tuple[DataFrame, int]:
    """Add each block's salt count as `salts`, and estimate the total number of blocks.

    Both are derived from a sample. The hot key threshold `crowd` is raised to at least a fixed
    fraction of all blocks, so the hot key table stays small enough to broadcast at any scale.
    """
    stride = max(crowd // _SAMPLES_PER_HOT_KEY, 1)
    digest = xxhash64("value").alias("digest")
    sample = blocks.filter(xxhash64(*_DOCUMENT_KEY, "place") % stride == 0)
    block_counts = materialize_with_metrics(
        sample.groupBy(digest).agg((count("*") * stride).alias("copies")),
        total=F.sum("copies"),
    )
    total = block_counts.figures["total"] or 0
    crowd = max(crowd, total // BROADCAST_ROWS + 1)
    num_salts = ceil(col("copies") / crowd).alias("salts")
    hot_keys = block_counts.rows.filter(col("copies") > crowd).select(
        "digest", num_salts
    )
    salted = blocks.select("*", digest).join(
        with_join_hint(hot_keys, total // crowd), "digest", "left"
    )
    return salted.fillna({"salts": 1}).drop("digest"), total


def _pair_adjacent_names(named_nodes: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent names into one `value`, padding with null if odd.

    A pair is never more frequent than either element, so the smaller salt count is sufficient.
    """
    pair_names = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    position, last_position = (
        shiftright(name, 1).alias(name) for name in ("place", "last")
    )
    return named_nodes.groupBy(*_DOCUMENT_KEY, "doc_id", position, last_position).agg(
        struct(*pair_names).alias("value"), F.min("salts").alias("salts")
    )


def _assign_names(nodes: DataFrame, buckets: int) -> tuple[DataFrame, ScratchTable]:
    """Replace each `value` with an integer `name` encoding its bucket and its rank in that bucket.

    A salted value gets a different name in each of its buckets. One row per bucket is sorted again
    to find the minimum name, which is then assigned to every occurrence.
    """
    salt = pmod(xxhash64(*_DOCUMENT_KEY, "place"), col("salts"))
    bucket_window = Window.partitionBy("bucket").orderBy("value")
    rank = dense_rank().over(bucket_window).cast("bigint")
    is_first_copy = row_number().over(bucket_window) == F.rank().over(bucket_window)
    bucketed = nodes.withColumn(
        "bucket", pmod(xxhash64("value") % buckets + salt, buckets)
    )
    level = materialize_with_metrics(
        bucketed.select(
            *nodes.drop("value").columns,
            (rank * buckets + col("bucket")).alias("name"),
            when((col("salts") > 1) & is_first_copy, col("value")).alias("spread"),
        ),
        unfinished=count_if(col("last") > 0),
        spread=count("spread"),
    )
    named_nodes = level.rows.drop("spread")
    if level.figures["spread"]:
        canonical_name = F.min("name").over(Window.partitionBy("spread")).alias("least")
        aliases = level.rows.filter(isnotnull("spread")).select("name", canonical_name)
        named_nodes = named_nodes.join(
            with_join_hint(materialize(aliases), level.figures["spread"]),
            "name",
            "left",
        )
        named_nodes = named_nodes.withColumn("name", coalesce("least", "name")).drop(
            "least"
        )
    return named_nodes, level
