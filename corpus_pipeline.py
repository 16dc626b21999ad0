"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, including any extra ones. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, inline, size, when

from kerbflow.cli import main
from kerbflow.llm import queries
from kerbflow.llm.decision_list import fit_decision_list
from kerbflow.llm.line_dedup import remove_similar_lines
from kerbflow.llm.packing import pack_in_file_order
from kerbflow.llm.simhash import drop_near_duplicates
from kerbflow.storage import materialize_and_clean_up


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with fixed quality rules (e.g. no null or empty text) and learned rules.

    The learned rules are fitted on the `labels` table. Duplicate rows get the same result.
    """
    return fit_decision_list(docs, queries.read_table(spark, sf_dir, "labels")).keep(
        docs
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and update `n_chars`.

    Documents that lose all their words, such as duplicate rows, are dropped. Documents that had no
    words to begin with are kept.
    """
    deduplicated = remove_similar_lines(docs, queries.LINE_SIMILARITY)
    row = col("row")
    is_unchanged = size("removed_lines") == 0
    if "n_chars" in docs.columns:
        length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        row = when(is_unchanged, row).otherwise(row.withField("n_chars", length))
    has_words = col("row.text").rlike(r"[^\x20\x09-\x0D]")
    # Avoid a filter here: predicate pushdown would evaluate the new text expression twice.
    return deduplicated.select(inline(when(is_unchanged | has_words, array(row))))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Texts without words form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the standard mix, in schedule order.

    Texts without words are excluded.
    """
    return queries.build_standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and position in a sequence.

    Sequence ids increase in input order, which preserves the order of the mix.
    """
    tokenizer_path = queries.get_standard_tokenizer_path()
    packed = pack_in_file_order(
        docs, tokenizer_path, queries.SEQUENCE_TOKENS, queries.END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage.

    A stage's input and intermediate tables are deleted once its result is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        output = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs, previous_output = output.rows, output
    return docs


if __name__ == "__main__":
    main(jobs={"pipeline": run})
