"""Remove near-duplicate lines across the whole corpus.

Each line is treated as a set of words, with ASCII letters lowercased. A line is removed if its
Jaccard similarity with any earlier input line meets the threshold, even if that line is also
removed. Lines are ordered by `doc_id`, then by position in the text.

One match is enough to remove a line, so a cluster of similar lines is never expanded to all pairs.
Each line is first verified against its most likely candidate. Only the lines still unresolved are
joined with all their candidates.
"""

import secrets
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from kerbflow.functions.evaluation import evaluate_once
from kerbflow.llm.prefix_filter import (
    MIN_WIDE_SIZE,
    Jaccard,
    count_tokens,
    screen_lines,
)
from kerbflow.llm.tables import with_unique_key, split_by_bloom_filter
from kerbflow.operators.lookup import salted_join
from kerbflow.storage import keeps_only_result, materialize, materialize_with_metrics

_LINE_KEY = ["key", "line"]
_LINE_PAIR_KEY = [*_LINE_KEY, "like_key", "like_line"]


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    count_bits: int = 22,
    list_limit: int = 4096,
) -> DataFrame:
    """Return `doc_id`, `n_lines`, zero-based `removed_lines` and the updated `row` per document.

    `row` is a struct of the input columns, with near-duplicate lines removed from `text`. Tokens
    are ranked by frequency, counted in `2 ** count_bits` hash buckets. Tokens that occur more than
    `list_limit` times are indexed in pairs, and longer posting lists are split to about that
    length. Both parameters affect only performance.

    Lines without words are always kept. A null text stays null and has no lines. Rows with the same
    id are ordered consecutively, so only the first of several duplicates keeps its lines. Null ids
    sort last. Texts and lines may have any length, and empty input gives empty output.
    """
    keyed_docs = with_unique_key(docs)
    texts = keyed_docs.select("key", "copy", "row.text")
    removals = _find_lines_to_remove(
        texts, Jaccard.at_least(threshold), count_bits, list_limit
    )
    maybe_affected, unaffected = split_by_bloom_filter(
        keyed_docs, removals.select("key", "copy")
    )
    joined = maybe_affected.join(removals.hint("shuffle_hash"), ["key", "copy"], "left")
    joined = joined.unionByName(unaffected, True).withColumn(
        "lines", split("row.text", "\n")
    )
    keep_indices = array_except(sequence(lit(0), F.size("lines") - 1), "removed_lines")
    deduped_text = array_join(transform(keep_indices, lambda i: get("lines", i)), "\n")
    text = when(isnull("removed_lines"), col("row.text")).otherwise(deduped_text)
    return joined.select(
        "row.doc_id",
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        coalesce("removed_lines", array().cast("array<int>")).alias("removed_lines"),
        col("row").withField("text", text).alias("row"),
    )


@keeps_only_result
def _find_lines_to_remove(
    texts: DataFrame, jaccard: Jaccard, count_bits: int, list_limit: int
) -> DataFrame:
    """Return `key`, `copy` and `removed_lines` for each row that has lines to remove."""
    duplicates = _find_duplicate_lines(texts, jaccard, count_bits, list_limit)
    return duplicates.groupBy("key", shiftright("line", 32).alias("copy")).agg(
        sort_array(collect_set((col("line") % 2**32).cast("int"))).alias(
            "removed_lines"
        )
    )


def _find_duplicate_lines(
    texts: DataFrame, jaccard: Jaccard, count_bits: int, list_limit: int
) -> DataFrame:
    """Return `key` and `line` for each line that matches an earlier one, possibly more than once.

    Words are hashed with a random seed to resist crafted collisions. If a hash collision still
    causes a line to be wrongly flagged as an exact duplicate, screening is retried with a new seed.
    """
    while True:
        token_counts = count_tokens(texts, count_bits, secrets.randbits(63))
        screened = materialize(screen_lines(texts, token_counts, jaccard, list_limit))
        postings = screened.filter(~col("repeat"))
        duplicates = screened.filter(col("repeat"))
        line_keys = screened.select(*_LINE_KEY).union(
            duplicates.select("like_key", "like_line")
        )
        contents = materialize(_get_line_contents(texts, line_keys))
        likely_pairs = (
            screened.filter("like_key IS NOT NULL")
            .select(*_LINE_PAIR_KEY, "repeat")
            .distinct()
        )
        collision_count = count_if(col("repeat") & ~col("same"))
        verified = materialize_with_metrics(
            _verify_pairs(likely_pairs, contents, jaccard), mistaken=collision_count
        )
        if not verified.figures["mistaken"]:
            break
    initial_matches = verified.rows.filter("similar").select(*_LINE_KEY)
    probes = postings.filter("like_key IS NOT NULL OR salts > 1")
    unresolved = probes.join(initial_matches, _LINE_KEY, "left_anti")
    candidates = materialize(_generate_candidate_pairs(unresolved, postings, jaccard))
    indexed_contents = split_by_bloom_filter(contents, postings.select(*_LINE_KEY))[0]
    remaining_matches = _verify_pairs(candidates, indexed_contents, jaccard).filter(
        "similar"
    )
    return initial_matches.union(remaining_matches.select(*_LINE_KEY))


def _get_line_contents(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Return the `content` of the requested lines, plus any Bloom filter false positives."""
    lines = texts.select(
        "key", "copy", posexplode(split("text", "\n")).alias("number", "content")
    ).select("key", (shiftleft("copy", 32) + col("number")).alias("line"), "content")
    return split_by_bloom_filter(lines, line_keys)[0]


def _distinct_tokens(content: str) -> Column:
    lowercased = translate(content, string.ascii_uppercase, string.ascii_lowercase)
    return array_distinct(array_remove(split(lowercased, r"[\x20\x09-\x0D]+"), ""))


def _verify_pairs(pairs: DataFrame, contents: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Compare the exact token sets of each line pair and add `same` and `similar` flags."""
    earlier_lines = contents.toDF("like_key", "like_line", "like_content")
    joined = salted_join(
        pairs, earlier_lines, ["like_key", "like_line"], _LINE_KEY
    ).join(contents, _LINE_KEY)
    token_sets = struct(
        _distinct_tokens("content").alias("ours"),
        _distinct_tokens("like_content").alias("theirs"),
    )
    size, other_size = (
        F.size(f"sets.{side}").cast("bigint") for side in ("ours", "theirs")
    )
    sym_diff_size = (
        size + other_size - 2 * F.size(array_intersect("sets.ours", "sets.theirs"))
    )
    is_identical = isnull("sets")
    return (
        joined.withColumn(
            "sets", evaluate_once(when(expr("content != like_content"), token_sets))
        )
        .withColumn("differing", sym_diff_size)
        .select(
            *pairs.columns,
            (is_identical | (col("differing") == 0)).alias("same"),
            (is_identical | jaccard.allows(col("differing"), size, other_size)).alias(
                "similar"
            ),
        )
    )


def _generate_candidate_pairs(
    probes: DataFrame, postings: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Pair each probe line with every earlier line that passes the filters.

    Each probe first looks up the compatible set sizes for its token, then joins on only those sizes
    across all salts. This avoids joining lines that share a template but are too different to match.
    """
    fields = ("key", "line", "size", "reach", "parity", "half_parity")
    token_index = postings.select(
        "token", "salt", *(col(f).alias(f"like_{f}") for f in fields)
    )
    sizes = token_index.groupBy("token", "like_size").agg(
        F.max("like_reach").alias("like_reach")
    )
    size_filter = expr("like_size <= reach AND size <= like_reach")
    salted_probes = (
        probes.select("token", "salts", *fields)
        .join(materialize(sizes), "token")
        .filter(size_filter)
        .withColumn("salt", expr("explode(sequence(0, salts - 1))"))
        .drop("like_reach")
    )
    is_earlier = expr("like_key < key OR like_key = key AND like_line < line")
    parity_filter = jaccard.allows(
        _token_difference_lower_bound(), col("size"), col("like_size")
    )
    joined = salted_probes.join(token_index, ["token", "salt", "like_size"])
    return (
        joined.filter(is_earlier & size_filter & parity_filter)
        .select(*_LINE_PAIR_KEY)
        .distinct()
    )


def _token_difference_lower_bound() -> Column:
    """Return a lower bound on the size of the symmetric difference of a pair's token sets."""
    half_xor = f"if(least(size, like_size) > {MIN_WIDE_SIZE}, half_parity ^ like_half_parity, 0L)"
    return expr(
        f"bigint(bit_count(parity ^ like_parity ^ {half_xor}) + bit_count({half_xor}))"
    )
