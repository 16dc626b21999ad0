"""Small test corpora. All texts are synthetic, generated from random syllables."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ka lo mi nu pe ra si to vu wé xa yo zi".split()
# Synthetic edge cases: null, blank, mixed whitespace, non-ASCII, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One\tTWO",
    "\n\nlast line empty\n",
    "Größe ÉTÉ 漢字 🙂 no break é ́ İ ΟΔΟΣ \x00\x1c\x85",
    "x" * 70_000,
]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "copy",
        "row",
        "size",
        "counts",
        "score",
        "label",
        "lines",
        "removed_lines",
        "marks",
    ),
    *(
        "fingerprint",
        "leader",
        "uses",
        "piece",
        "length",
        "ids",
        "_word",
        "_slice",
        "odd.name",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(chance: random.Random, words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(
        "".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = chance.randrange(len(words) + 1)
        words[pos : pos + chance.randint(0, 1)] = prose(
            chance, chance.randint(0, 1)
        ).split()
    return " ".join(words)


def junk(chance: random.Random, words: int) -> str:
    """Generate low-quality text: a navigation menu, symbol-heavy text or all caps."""
    tokens = prose(chance, words).split()
    return chance.choice(
        [" | ".join(tokens), "### ".join(tokens), "!! ".join(tokens).upper()]
    )


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples and add `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = make_df(spark, padded_rows, "doc_id bigint, text string, source string")
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS}).coalesce(
        partitions
    )


def make_labels_df(spark: SparkSession, rows, label_col: str) -> DataFrame:
    return make_df(spark, rows, f"doc_id bigint, {label_col} int")


def ordered(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of `collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql_on_documents(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the `documents` table in `data_dir`."""
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return conn.sql(sql).to_arrow_table()
