"""Map rare spelling variants to a more frequent word at edit distance 1.

The similarity join follows Qin et al., "Efficient exact edit similarity query processing with
the asymmetric signature scheme" (2011). One word is split into two disjoint chunks of q code
points, and the other emits a q-gram at every position. A single edit affects only one chunk, so the
other chunk matches a q-gram at most one position away. The candidate pairs are then verified.

Thousands of words can share a chunk, such as a common prefix, so these hot keys are not joined
directly. Removing the shared chunk leaves a matching pair one edit apart, so the remainders are
split and joined again in the same way.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    levenshtein,
    lit,
    overlay,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    substring,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from kerbflow.operators.lookup import salted_join
from kerbflow.operators.sizing import with_join_hint
from kerbflow.storage import keeps_only_result, materialize, materialize_with_metrics

# Regex character class for ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"[A-Za-z\xC0-\xFF]"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Tokenize documents into (`doc_id`, `word`) rows, lowercasing ASCII letters.

    A word is a maximal run of at least `min_length` letters. Null and empty texts produce no rows,
    duplicate rows are each tokenized, and other columns are ignored.
    """
    tokens = regexp_extract_all(
        "text", lit(f"{letters}{{{max(min_length, 1):d},}}+"), 0
    )
    word = translate("word", string.ascii_uppercase, string.ascii_lowercase).alias(
        "word"
    )
    return docs.select("doc_id", explode(tokens).alias("word")).select("doc_id", word)


@keeps_only_result
def group_spelling_variants(
    uses: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    crowd: int = 32,
) -> DataFrame:
    """Map each distinct `word` in `uses` to its canonical spelling.

    Returns one row per word that meets `min_length` and `min_count`, with its frequency `n`.
    `n_near` counts its neighbours: words that differ by one inserted, deleted or substituted code
    point. `form` is the most frequent neighbour, provided its frequency `form_n` is at least
    `ratio * n`. Ties go to the first word in code point order. `root` is the end of the chain of
    `form` links, or the word itself if it has no `form`.

    Null words and other columns are ignored, and empty input gives empty output. Words may have
    any length. `crowd`, the hot key threshold, only affects performance; see `find_one_edit_pairs`.
    """
    if ratio <= 1:
        raise ValueError("The ratio must be above 1, or forms could lead in a circle.")
    filtered_df = uses.select("word").filter(F.length("word") >= max(min_length, 1))
    counts_df = filtered_df.groupBy("word").agg(count("*").alias("n"))
    vocab_df = materialize(counts_df.filter(col("n") >= min_count))
    directed_pairs = (
        struct(col(f"{src}.word"), col(dst).alias("near"))
        for src, dst in (("a", "b"), ("b", "a"))
    )
    most_frequent = F.min(struct((-col("near.n")).alias("rarity"), "near.word")).alias(
        "best"
    )
    neighbours_df = (
        find_one_edit_pairs(vocab_df, crowd)
        .select(inline(array(*directed_pairs)))
        .groupBy("word")
        .agg(count("*").alias("n_near"), most_frequent)
    )
    has_form = -col("best.rarity") >= ratio * col("n")
    forms_df = materialize(
        vocab_df.join(neighbours_df, "word", "left").select(
            "word",
            when(has_form, col("best.word")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(has_form, -col("best.rarity")).alias("form_n"),
        )
    )
    resolved_df = forms_df.join(_resolve_root_words(forms_df), "word", "left")
    root = coalesce("root", "word").alias("root")
    return resolved_df.select("word", "form", root, "n", "n_near", "form_n")


def find_one_edit_pairs(words_df: DataFrame, crowd: int = 32) -> DataFrame:
    """Return each pair of rows whose `word` values are one edit apart, once, as `a` and `b`.

    A chunk that matches more than `crowd` q-grams is split further instead of joined, which bounds
    a word's false positives per chunk. Splitting stops at one code point, where all candidates are
    within one edit.
    """
    row_struct = struct(*words_df.columns)
    length = F.length("word")
    # `rest` is the unmatched remainder, and `size` is its length in the longer word.
    chunks_df = words_df.select(
        row_struct.alias("a"), col("word").alias("rest"), length.alias("size")
    )
    qgrams_df = words_df.select(
        row_struct.alias("b"),
        col("word").alias("rest"),
        explode(array(length, length + 1)).alias("size"),
    )
    chunks_df, qgrams_df = (
        df.withColumn("meeting", col("size")) for df in (chunks_df, qgrams_df)
    )
    pair_dfs = []
    while True:
        chunks_df, qgrams_df = _cut(chunks_df, _chunk_starts()), _cut(
            qgrams_df, _gram_starts()
        )
        key_counts_df = qgrams_df.filter("size > 1").groupBy("meeting").count()
        hot_keys = materialize_with_metrics(
            key_counts_df.filter(col("count") > crowd).select("meeting")
        )
        hot_keys_df = with_join_hint(hot_keys.rows, hot_keys.count)
        cold_chunks_df, cold_qgrams_df = (
            df.join(hot_keys_df, "meeting", "anti") for df in (chunks_df, qgrams_df)
        )
        pair_dfs.append(
            materialize(
                _verify_candidate_pairs(cold_chunks_df.join(cold_qgrams_df, "meeting"))
            )
        )
        if not hot_keys.count:
            return reduce(DataFrame.union, pair_dfs).distinct()
        chunks_df, qgrams_df = (
            materialize(df.join(hot_keys_df, "meeting", "semi"))
            for df in (chunks_df, qgrams_df)
        )


def _chunk_length() -> Column:
    """Return q = ceil(size / 2). Chunks and q-grams are truncated at the end of a word."""
    return shiftright(col("size") + 1, 1)


def _chunk_starts() -> Column:
    return array(lit(0), _chunk_length())


def _gram_starts() -> Column:
    return sequence(lit(0), F.length("rest"))


def _cut(words_df: DataFrame, starts: Column) -> DataFrame:
    """Remove the q-gram at each start from `rest` and hash it into the `meeting` join key.

    Emits a row for each chunk the q-gram could match, which starts at most one position later. A
    q-gram is shifted only if the code point missing from the shorter word precedes it, which cannot
    happen for the first chunk.
    """
    start, q = col("start"), _chunk_length()
    chunk_no = col("chunk_no")
    qgram = substring("rest", start + 1, q)
    return (
        words_df.withColumn("lacking", col("size") - F.length("rest"))
        .withColumn("start", explode(starts))
        .withColumn("chunk_no", explode(lit([0, 1])))
        .filter(chunk_no * q - start == chunk_no * col("lacking"))
        .withColumns(
            {
                "meeting": xxhash64("meeting", chunk_no, qgram),
                "rest": overlay("rest", lit(""), start + 1, q),
                "size": when(chunk_no == 0, col("size") - q).otherwise(q),
            }
        )
        .drop("lacking", "start", "chunk_no")
    )


def _verify_candidate_pairs(candidates_df: DataFrame) -> DataFrame:
    """Keep pairs at edit distance 1. Equal-length words match in both orders; only one is kept."""
    a, b = col("a.word"), col("b.word")
    is_ordered = (F.length(a) > F.length(b)) | (F.length(a) == F.length(b)) & (a > b)
    return candidates_df.filter(is_ordered & (levenshtein(a, b, 1) == 1)).select(
        "a", "b"
    )


def _resolve_root_words(forms_df: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` with a `form`. Pointer jumping doubles the hops per pass."""
    roots_df = forms_df.filter(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hop_df = salted_join(
            roots_df, roots_df.toDF("root", "next"), ["root"], ["word"], "left"
        )
        result = materialize_with_metrics(next_hop_df, moved=count("next"))
        roots_df = result.rows.select("word", coalesce("next", "root").alias("root"))
        if not result.figures["moved"]:
            return roots_df
