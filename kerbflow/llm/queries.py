"""Predefined jobs that apply each corpus operator to the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from kerbflow.llm.bit_sliced import build_index, quantise_vectors
from kerbflow.llm.block_naming import find_exact_duplicate_groups
from kerbflow.llm.collocations import mine_collocations
from kerbflow.llm.decision_list import fit_decision_list
from kerbflow.llm.language import fit_language_model
from kerbflow.llm.line_dedup import remove_similar_lines
from kerbflow.llm.mixing import Mix, mix_sources
from kerbflow.llm.packing import pack_pieces
from kerbflow.llm.rule_ensemble import fit_rule_ensemble
from kerbflow.llm.simhash import near_duplicate_groups
from kerbflow.llm.spelling import group_spelling_variants, extract_words
from kerbflow.llm.substring_dedup import remove_repeated_passages
from kerbflow.llm.tokenizing import tokenize_documents
from kerbflow.llm.toxicity import fit_toxicity_model

LINE_SIMILARITY = 0.8
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SEQUENCE_TOKENS = 2048
END_ID = 0
MIN_VARIANT_LENGTH = 7

# DuckDB SQL equivalent of `nearest_embeddings`, assuming vectors of equal length.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

# SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# SQL equivalent of `collocations`.
COLLOCATIONS_SQL = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT *, unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')) AS piece FROM lowered)
), uses AS (
    SELECT lang, unnest(list_transform(range(len(words) - size + 1),
        lambda i: array_to_string(words[i + 1:i + size], ' '))) AS phrase, size
    FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, phrase, size, count(*) AS f FROM uses GROUP BY ALL
), cuts AS MATERIALIZED (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head,
        array_to_string(words[k + 1:], ' ') AS tail
    FROM (
        SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
        FROM counts WHERE f >= 10
    )
), containers AS (
    SELECT lang, part AS phrase, max(a) AS most
    FROM (SELECT lang, a, unnest([head, tail]) AS part FROM cuts) GROUP BY ALL
), weakest AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r,
        (1000000 * a::HUGEINT * a // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.phrase = head
    JOIN counts y ON y.lang = c.lang AND y.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY ALL) USING (lang)
LEFT JOIN containers USING (lang, phrase)
WHERE 100 * coalesce(most, 0) < 50 * a
QUALIFY rank <= 2000
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check fold membership using the CRC-32 of `doc_id` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _to_predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def build_standard_mix(docs: DataFrame) -> Mix:
    """Mix sources with cyclic weights 5, 2, 1, targeting 150% of all words in at most 2 epochs."""
    return mix_sources(docs, weights=(5, 2, 1), total_share=1.5, max_epochs=2)


def get_standard_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the tokenizer used for packing. `folder` defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_rule_ensemble(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _to_predictions(model.score(docs), held_out, threshold=0.3)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).usage()


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    Texts too far from the nearest language for a reliable prediction are flagged as `rejected`, and
    their `language` is `und`.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    nearest = col("nearest").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), nearest, "score", "rejected", "language"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors = quantise_vectors(read_table(spark, data_dir, "embeddings"), scale=256)
    return build_index(vectors).top_k(vectors.filter("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _to_predictions(model.score(docs), held_out, threshold=0.7)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and return each text and its removed line numbers."""
    cleaned = remove_similar_lines(
        read_table(spark, data_dir, "documents"), LINE_SIMILARITY
    )
    n_removed = size("removed_lines").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "row.text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality filter result and rejection reason, if any."""
    docs = read_table(spark, data_dir, "documents")
    verdicts = fit_decision_list(docs, read_table(spark, data_dir, "labels")).verdicts(
        docs
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *counts, "base_failed", "kept", "rejected_by")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token ids' CRC-32."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_documents(
        docs, get_standard_tokenizer_path(), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in earlier documents.

    Return each document's removal statistics and the SHA-256 of its remaining text.
    """
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_length=50
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text SHA-256 and the id retained from its exact-duplicate group."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(coalesce("text", lit("")), 256)
    groups = find_exact_duplicate_groups(docs.withColumn("text_sha256", digest))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, with their counts."""
    docs = read_table(spark, data_dir, "documents")
    top_phrases = mine_collocations(
        docs, min_count=10, max_words=3, nested_percent=50, top=2000
    )
    counts = ("count AS a", "left AS l", "right AS r", "total AS n")
    return top_phrases.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *counts, "score"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long, repeated word to a much more frequent spelling at edit distance 1, if any."""
    words = extract_words(read_table(spark, data_dir, "documents"), MIN_VARIANT_LENGTH)
    return group_spelling_variants(words, MIN_VARIANT_LENGTH)
