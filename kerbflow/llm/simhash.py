"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (2012). Similar fingerprints must be within a smaller Hamming distance in at least one
segment, so each fingerprint probes a small Hamming ball in every segment's hash table. Candidates
are then verified against the full fingerprint.
"""

from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    lit,
    posexplode,
    struct,
)

from kerbflow.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from kerbflow.llm.tables import with_unique_key, split_by_bloom_filter
from kerbflow.llm.text import Texts, text_column
from kerbflow.operators.components import connected_components, relabel
from kerbflow.operators.lookup import salted_join
from kerbflow.operators.sizing import with_join_hint
from kerbflow.storage import materialize, materialize_with_metrics

BITS = 64
SHINGLE_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)

# A segment's bit positions and search radius.
Segment = tuple[range, int]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint of the bits set in over half of a text's XXH64 shingle hashes.

    Shingles are consecutive words, ASCII-lowercased and joined by spaces. A text with fewer than
    `shingle_words` words is a single shingle. Null texts and texts without words hash to 0.
    """
    return text_column(
        text, partial(_compute_fingerprints, width=shingle_words), "bigint"
    )


def _compute_fingerprints(texts: Texts, width: int) -> pa.Array:
    word_mask = texts.in_words()
    words = texts.words(word_mask)
    normalized = texts.lowered().data
    normalized[words.ends], word_mask[words.ends] = ord(" "), True
    buffer = normalized[word_mask].tobytes()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)

    shingle_counts = np.maximum(words.counts() - width + 1, words.counts() > 0)
    text_idx = parent_indices(shingle_counts)
    start_word = concat_ranges(words.first[:-1], shingle_counts)
    end_word = np.minimum(start_word + width, words.first[1:][text_idx])
    shingles = zip(
        offsets[start_word].tolist(), (offsets[end_word] - 1).tolist(), strict=True
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(buffer[start:end], SHINGLE_SEED) for start, end in shingles], "<u8"
    )

    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _plan_segments(count: int, max_distance: int) -> list[Segment]:
    """Split the fingerprint into near-equal segments and assign each a search radius.

    Any pair within `max_distance` is within the radius of at least one segment.
    """
    count = min(count, max_distance + 1)
    return [
        (
            range(BITS * index // count, BITS * (index + 1) // count),
            (max_distance - index) // count,
        )
        for index in range(count)
    ]


def _to_bitmask(positions: tuple[int, ...] | range) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(2**bit) if bit == BITS - 1 else 2**bit for bit in positions)


def _hamming_ball(positions: list[int] | range, radius: int) -> list[int]:
    """Return all XOR masks that flip at most `radius` of the given bits."""
    return [
        _to_bitmask(bits)
        for size in range(radius + 1)
        for bits in combinations(positions, size)
    ]


def _build_outer_flip_masks(
    spark: SparkSession, segments: list[Segment], max_distance: int
) -> DataFrame:
    """Build a lookup table of XOR masks for the bits outside each segment.

    For a distance of `used` inside the segment, a mask flips at most `max_distance - used` bits.
    """
    mask_rows = [
        {"segment": index, "used": inner_distance, "outer_flip": mask}
        for index, (segment_bits, radius) in enumerate(segments)
        for inner_distance in range(radius + 1)
        for mask in _hamming_ball(
            [bit for bit in range(BITS) if bit not in segment_bits],
            max_distance - inner_distance,
        )
    ]
    return with_join_hint(
        spark.createDataFrame(pa.Table.from_pylist(mask_rows)), len(mask_rows)
    )


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    segment_count: int = 2,
    bucket_limit: int | None = None,
) -> DataFrame:
    """Return pairs (`a`, `b`) of distinct `fingerprint` values at most `max_distance` bits apart.

    A pair may appear once per segment. Hot buckets, with more than `bucket_limit` entries, are not
    scanned. Their probes also enumerate the bits outside the segment and join on the full
    fingerprint, which spreads the work across all tasks. The limit defaults to the size of that
    larger Hamming ball, which therefore bounds the cost of any probe.
    """
    segments = _plan_segments(segment_count, max_distance)
    if bucket_limit is None:
        num_outer_bits = BITS - len(segments[0][0])
        bucket_limit = sum(
            comb(num_outer_bits, size) for size in range(max_distance + 1)
        )

    def assign_buckets(alias: str, is_probe: bool) -> DataFrame:
        hamming_balls = [
            _hamming_ball(bits, radius if is_probe else 0) for bits, radius in segments
        ]
        flip_masks = array(*(lit(np.array(ball, np.int64)) for ball in hamming_balls))
        mask = lit(np.array([_to_bitmask(bits) for bits, _ in segments], np.int64))[
            col("segment")
        ]
        segment_key = col(alias).bitwiseAND(mask)
        exploded_df = fingerprints.select(
            col("fingerprint").alias(alias),
            posexplode(flip_masks).alias("segment", "ball"),
        ).select(alias, "segment", explode("ball").alias("flip"))
        # Distance is symmetric, so only the bucket with the higher key needs to probe the other.
        return exploded_df.withColumn(
            "key", segment_key.bitwiseXOR(col("flip"))
        ).filter(col("key") <= segment_key)

    join_keys = ["segment", "key"]
    index_df = assign_buckets("b", is_probe=False).drop("flip")
    probes_df = assign_buckets("a", is_probe=True)
    hot_buckets = materialize_with_metrics(
        index_df.groupBy(*join_keys).count().filter(col("count") > bucket_limit)
    )
    hot_buckets_df = with_join_hint(hot_buckets.rows, hot_buckets.count)
    joined_df = probes_df.join(hot_buckets_df, join_keys, "left_anti").join(
        index_df.join(hot_buckets_df, join_keys, "left_anti"), join_keys
    )
    candidates_df = joined_df.select("a", "b", "flip")
    if hot_buckets.count:
        outer_masks_df = _build_outer_flip_masks(
            fingerprints.sparkSession, segments, max_distance
        )
        expanded_probes_df = (
            probes_df.join(hot_buckets_df, join_keys, "left_semi")
            .withColumn("used", bit_count("flip"))
            .join(outer_masks_df, ["segment", "used"])
            .selectExpr("a", "a ^ flip ^ outer_flip AS b", "flip")
        )
        existing_df = fingerprints.selectExpr("fingerprint AS b")
        candidates_df = candidates_df.unionByName(
            split_by_bloom_filter(expanded_probes_df, existing_df)[0].join(
                existing_df, "b", "left_semi"
            )
        )
    verified_df = candidates_df.filter(
        f"bit_count(a ^ b) <= {max_distance:d} AND (flip != 0 OR a > b)"
    )
    return verified_df.select("a", "b")


def _with_group_leaders(
    fingerprints_df: DataFrame, sort_key: Column, max_distance: int, segments: int
) -> DataFrame:
    """Add `leader`, the minimum `sort_key` in each connected component of similar fingerprints."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    components = connected_components(
        find_similar_fingerprints(distinct_df, max_distance, segments)
    )
    grouped_df = relabel(
        distinct_df.withColumn("group", col("fingerprint")), "group", components
    )
    leaders_df = materialize(
        grouped_df.groupBy("group").agg(F.min("leader").alias("leader"))
    )
    lookup_df = salted_join(
        grouped_df.drop("leader"), leaders_df, ["group"], ["fingerprint"]
    ).drop("group")
    return salted_join(
        fingerprints_df,
        materialize(lookup_df),
        ["fingerprint"],
        fingerprints_df.columns,
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns `doc_id`, `fingerprint` and `component_id` (the component's minimum id) for every input
    row, including duplicate rows. Fingerprints are deduplicated before the search, so any number
    of exact copies is searched only once.

    Null and empty texts have fingerprint 0 and are matched like any others. Rows with a null id
    are also matched, and a component with only null ids has a null `component_id`. Other columns
    are ignored, and empty input gives empty output. Each text is hashed in full, using about 30
    bytes of memory per input byte.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(docs.select("doc_id", fingerprint))
    grouped_df = _with_group_leaders(
        fingerprints_df, col("doc_id"), max_distance, segments
    )
    return grouped_df.select(
        "doc_id", "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate group, preserving all columns.

    Keeps the row with the smallest id, with nulls ordered last.
    """
    keyed_df = with_unique_key(docs)
    fingerprint = simhash("row.text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(keyed_df.select("key", "copy", fingerprint))
    sort_key = struct("key", "copy")
    grouped_df = _with_group_leaders(fingerprints_df, sort_key, max_distance, segments)
    duplicates_df = materialize(
        grouped_df.filter(sort_key != col("leader")).select("key", "copy")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, duplicates_df)
    return unmatched_df.unionByName(
        candidates_df.join(duplicates_df, ["key", "copy"], "left_anti")
    ).select("row.*")
