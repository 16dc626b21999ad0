"""Text statistics, the features derived from them, and threshold rules over those features."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, xxhash64

from kerbflow.llm.arrays import GOLDEN_GAMMA, factorize_rows, find_runs
from kerbflow.llm.tables import labelled_sample
from kerbflow.llm.text import Spans, Texts, text_column

REPEAT_WINDOW = 8
# Byte values included in each count. Bytes 128 to 191 are UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": bytes(
        set(range(256)) - set(range(128, 192)) - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_marks": bytes(set(string.punctuation.encode()) - set(b".,")),
    "n_stops": b".,",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
COUNTS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
    "n_top_word",
)
# Each feature is (numerator, denominator), with None for a raw count. The ratios barely depend on
# text length, so a rule learned on short documents generalizes to long ones.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "n_words": ("n_words", None),
}


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null or empty text.

    `word_chars` counts code points in words, `n_lines` counts non-blank lines, and `n_dup_lines`
    counts those that duplicate an earlier line. `n_repeat_words` counts words covered by a repeated
    8-gram, and `n_doubled_words` counts words equal to the previous word. `n_top_word` is the
    frequency of the most common word. `n_stops` counts periods and commas, and `n_marks` counts all
    other ASCII punctuation.
    """
    schema = "struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ">"
    return text_column(text, _compute_text_counts, schema)


def _compute_text_counts(texts: Texts) -> pa.Array:
    words = texts.words()
    counts = {
        **_byte_counts(texts),
        **_line_counts(texts, words),
        **_word_counts(words),
    }
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def _byte_counts(texts: Texts) -> dict[str, np.ndarray]:
    bins = np.repeat(256 * np.arange(len(texts)), np.diff(texts.bounds))
    bins += texts.data
    histogram = np.bincount(bins, minlength=256 * len(texts)).reshape(-1, 256)
    return {
        name: histogram[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _line_counts(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    lines = texts.lines()
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    text_idx = lines.texts()[has_words]
    codes = lines.values().dictionary_encode().indices.to_numpy()[has_words]
    total = np.bincount(text_idx, minlength=len(texts))
    distinct = np.bincount(
        np.unique(text_idx << 32 | codes) >> 32, minlength=len(texts)
    )
    return {"n_lines": total, "n_dup_lines": total - distinct}


def _word_counts(words: Spans) -> dict[str, np.ndarray]:
    totals, text_idx = words.counts(), words.texts()
    codes = text_idx << 32 | words.values().dictionary_encode().indices.to_numpy()
    sorted_codes = np.sort(codes)
    starts, frequencies = find_runs(sorted_codes)
    max_frequency = np.zeros_like(totals)
    np.maximum.at(max_frequency, sorted_codes[starts] >> 32, frequencies)
    return {
        "n_words": totals,
        "n_repeat_words": np.bincount(
            text_idx[_repeated_window_mask(codes)], minlength=len(totals)
        ),
        "n_doubled_words": np.bincount(
            text_idx[1:][codes[1:] == codes[:-1]], minlength=len(totals)
        ),
        "n_top_word": max_frequency,
    }


def _repeated_window_mask(codes: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams. Codes include the text index, so matches are per text."""
    mask = np.zeros(len(codes), bool)
    if len(codes) < REPEAT_WINDOW:
        return mask
    windows = sliding_window_view(codes.view(np.uint64), REPEAT_WINDOW)
    # Only windows that share a hash bucket need an exact comparison.
    hashes = reduce(lambda acc, word: (acc + word) * GOLDEN_GAMMA, windows.T, 0)
    buckets = (hashes >> 62 - len(codes).bit_length()).view(np.int64)
    candidates = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
    ngram_ids = factorize_rows(windows[candidates])
    repeated = candidates[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask[repeated[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def features(statistics: Column) -> dict[str, Column]:
    """Derive feature columns, keyed by name, from a struct of counts. 0/0 is treated as 0."""
    return {
        name: statistics[numerator]
        / (greatest(statistics[denominator], lit(1)) if denominator else 1)
        for name, (numerator, denominator) in FEATURES.items()
    }


def labelled_features(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and boolean labels for at most `max_rows` labelled documents."""
    sample_df = labelled_sample(docs, labels, label, max_rows)
    feature_cols = [col.alias(name) for name, col in features(F.col("counts")).items()]
    stats_df = sample_df.withColumn("counts", text_statistics("text"))
    table = stats_df.select(
        xxhash64("doc_id").alias("lot"), "label", *feature_cols
    ).toArrow()
    table = table.sort_by("lot")
    matrix = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return matrix, table["label"].to_numpy() == 1


@dataclass(frozen=True)
class ThresholdCondition:
    """The predicate `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def test(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. An empty rule matches every row."""

    conditions: tuple[ThresholdCondition, ...] = ()

    def extended(self, condition: ThresholdCondition) -> "Rule":
        return Rule((*self.conditions, condition))

    def covers(self, matrix: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature matrix rows that match the rule."""
        return self._all(
            dict(zip(FEATURES, matrix.T, strict=True)), np.ones(len(matrix), bool)
        )

    def column(self, statistics: Column) -> Column:
        """Return the rule as a Spark expression over a struct of counts."""
        return self._all(features(statistics), lit(True))

    def _all(
        self, values: Mapping, initial: np.ndarray | Column
    ) -> np.ndarray | Column:
        return reduce(
            and_, (cond.test(values[cond.feature]) for cond in self.conditions), initial
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions)) or "always"


def candidate_splits(
    values: np.ndarray, weights: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return thresholds midway between distinct values, and each weight array's sum below them."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    split_idx = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
    left_sums = [np.cumsum(weight[order])[split_idx] for weight in weights]
    return (sorted_values[split_idx] + sorted_values[split_idx + 1]) / 2, left_sums
