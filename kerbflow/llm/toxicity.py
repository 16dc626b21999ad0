"""A toxicity classifier: FTRL-proximal logistic regression on hashed n-grams and skip-grams.

The learner follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
Each feature is hashed to one of a fixed number of coordinates, each with its own learning rate.
L1 regularization leaves nearly all weights at exactly zero. The nonzero weights are shipped to
every task, so scoring a corpus takes a single scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from kerbflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_runs,
    mix64,
    sigmoid,
)
from kerbflow.llm.tables import labelled_sample
from kerbflow.llm.text import Spans, Texts, text_column
from kerbflow.storage import materialize, scratch_scope

FEATURE_HASH_BITS = 23
# (feature type, word offsets from the first word) for unigrams, bigrams, trigrams, and skip-grams
# with a gap of one or two words. Both skip-gram patterns share a feature type.
_PATTERNS = ((1, ()), (3, (1,)), (5, (1, 2)), (7, (2,)), (7, (3,)))
# Word prefixes of these lengths are also hashed, so that inflected forms share features.
_STEM_BYTES = (3, 4, 5, 6)
_FILTER_BITS = 20
# Pseudo-count for smoothing a feature's log-count ratio, spread evenly over all documents.
_SMOOTHING_COUNT = 4
# The scale of a feature that is not associated with either class.
_MIN_SCALE = 0.05
# The bias is a constant feature with this value, so that it is learned faster than the weights.
_BIAS_VALUE = 5.0
# Clean examples kept per toxic example when the training set has to be downsampled.
_CLEAN_PER_TOXIC = 4


def _words(texts: Texts) -> Spans:
    """Lowercase the texts and split them into runs of letters, digits and non-ASCII characters."""
    lowered = Texts.of(
        pa.array([text.lower() for text in texts.decoded()], pa.string())
    )
    word_mask = (
        lowered.between("a", "z") | lowered.between("0", "9") | (lowered.data > 127)
    )
    return lowered.words(word_mask)


def _hash_features(words: Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each word's feature coordinate and a validity mask, per pattern and stem length."""

    def to_coordinates(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - FEATURE_HASH_BITS).view(np.int64)

    hashes, text_idx = words.hashes(), words.texts()
    for feature_type, offsets in _PATTERNS:
        count = max(len(hashes) - max(offsets, default=0), 0)
        combined = hashes[:count]
        for offset in offsets:
            combined = mix64(
                combined * np.uint64(feature_type) + hashes[offset : offset + count]
            )
        yield to_coordinates(combined), text_idx[:count] == text_idx[
            len(text_idx) - count :
        ]
    for length in _STEM_BYTES:
        stems = replace(words, ends=np.minimum(words.ends, words.starts + length))
        yield to_coordinates(stems.hashes()), stems.ends < words.ends


def _sparse_entries(
    passages: np.ndarray, coordinates: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage, coordinate and length-normalized value of each distinct feature."""
    sorted_keys = np.sort(passages << FEATURE_HASH_BITS | coordinates)
    starts, counts = find_runs(sorted_keys)
    passage, coordinate = np.divmod(sorted_keys[starts], 2**FEATURE_HASH_BITS)
    return (
        passage,
        coordinate,
        (1 + np.log(counts)) * np.sqrt(300 / (lengths[passage] + 60)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model that stores its nonzero weights in ascending coordinate order.

    A long text would dilute a toxic passage, so texts are also scored in sliding windows of each
    size in `window_words`, with 50% overlap. The final score is the maximum.
    """

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float
    window_words: tuple[int, ...] = (128, 512)

    def probability(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty texts use only the bias."""
        bloom = np.zeros(2**_FILTER_BITS, bool)
        bloom[self.coordinates % len(bloom)] = True
        return text_column(
            text, lambda texts: self._chances(_words(texts), bloom), "double"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` for every row, including duplicates. Equal texts score equally.

        Each text is processed in full, using about 25 bytes of memory per input byte. Other columns
        are ignored, and empty input produces empty output.
        """
        return docs.select("doc_id", self.probability("text").alias("score"))

    def _chances(self, words: Spans, bloom: np.ndarray) -> pa.Array:
        matches = []
        for coordinates, is_valid in _hash_features(words):
            candidates = np.flatnonzero(is_valid & bloom[coordinates & len(bloom) - 1])
            matched = candidates[
                np.isin(coordinates[candidates], self.coordinates, kind="sort")
            ]
            matches.append(
                [matched, np.searchsorted(self.coordinates, coordinates[matched])]
            )
        word_idx, feature_idx = np.hstack(matches)
        text_idx = words.texts()[word_idx]
        word_counts = words.counts()

        def compute_margins(passages: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            passage_idx, weight_idx, values = _sparse_entries(
                passages, feature_idx, lengths
            )
            return np.bincount(
                passage_idx, values * self.weights[weight_idx], len(lengths)
            )

        margins = compute_margins(text_idx, word_counts)
        for size in self.window_words:
            for shift in (0, size // 2):
                offsets = lengths_to_offsets((word_counts + shift) // size + 1)
                window_idx = (
                    offsets[text_idx]
                    + (word_idx - words.first[text_idx] + shift) // size
                )
                window_margins = compute_margins(window_idx, np.full(offsets[-1], size))
                window_max = np.maximum.reduceat(window_margins, offsets[:-1])
                margins = np.where(
                    word_counts > size, np.maximum(margins, window_max), margins
                )
        return pa.array(sigmoid(margins + self.bias))


class FtrlProximal:
    """Online logistic regression that derives its weights from two accumulators per coordinate."""

    def __init__(
        self, l1: np.ndarray, l2: float = 1.0, alpha: float = 1.0, beta: float = 1.0
    ):
        self._l1 = l1
        self._l2 = l2
        self._alpha = alpha
        self._beta = beta
        self._pull = np.zeros_like(l1)
        self._squares = np.zeros_like(l1)

    def weighted(self) -> np.ndarray:
        """Return the coordinates that exceed the L1 threshold. All other weights are zero."""
        return np.flatnonzero(np.abs(self._pull) > self._l1)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights at `indices`."""
        z, l1 = self._pull[indices], self._l1[indices]
        denominator = (
            self._beta + np.sqrt(self._squares[indices])
        ) / self._alpha + self._l2
        return (z.clip(-l1, l1) - z) / denominator

    def learn(
        self, indices: np.ndarray, values: np.ndarray, label: int, cost: float = 1
    ) -> None:
        """Update the model with one example. Its feature `indices` must be distinct."""
        weights = self.weights(indices)
        n_old = self._squares[indices]
        gradient = cost * (sigmoid((weights * values).sum()) - label) * values
        n_new = n_old + gradient**2
        self._pull[indices] += (
            gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self._alpha * weights
        )
        self._squares[indices] = n_new


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 12_000,
    max_entries: int = 9_000_000,
    l1: float = 4.0,
    learning_rate: float = 0.7,
    epochs: int = 3,
    toxic_cost: float = 3.0,
) -> ToxicityModel:
    """Fit a classifier for the 0/1 column `label_col` on labelled texts sampled by id hash.

    The sample has up to `max_rows` documents. It is downsampled if it has over `max_entries`
    features in total, favouring the rarer toxic class. Every feature of a sampled text is used.
    A false negative costs `toxic_cost` times as much as a false positive. Null ids and labels are
    ignored, and rows are deduplicated by id. With no labelled rows, every score is 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(labelled_sample(docs, labels, label_col, max_rows))
        examples, class_weights = _collect_examples(sample, max_entries)
    scales = _log_count_ratio_scales(examples)
    costs = class_weights * [1, toxic_cost]
    bias_idx = len(scales)
    penalties = np.full(bias_idx + 1, l1, np.float32)
    penalties[bias_idx] = 0
    learner = FtrlProximal(penalties, alpha=learning_rate)
    for indices, values, is_toxic in examples * epochs:
        scaled = np.append(values * scales[indices], _BIAS_VALUE)
        learner.learn(np.append(indices, bias_idx), scaled, is_toxic, costs[is_toxic])
        if is_toxic:
            # Add an empty clean example, so that merely lacking clean words doesn't score as toxic.
            learner.learn(np.array([bias_idx]), np.array([_BIAS_VALUE]), 0)
    nonzero = np.setdiff1d(learner.weighted(), [bias_idx])
    bias = float(learner.weights(np.array([bias_idx]))[0]) * _BIAS_VALUE
    return ToxicityModel(
        nonzero, learner.weights(nonzero) * scales[nonzero].astype(float), bias
    )


def _sparse_rows(texts: Texts) -> pa.Array:
    words = _words(texts)
    text_idx = words.texts()
    features = [
        [text_idx[: len(idx)][mask], idx[mask]] for idx, mask in _hash_features(words)
    ]
    rows, columns, values = _sparse_entries(*np.hstack(features), words.counts())
    sizes = np.bincount(rows, minlength=len(texts))
    fields = [
        to_list_array(array, sizes) for array in (np.int32(columns), np.float32(values))
    ]
    return pa.StructArray.from_arrays(fields, ["columns", "values"])


def _collect_examples(
    sample: DataFrame, max_entries: int
) -> tuple[list[tuple], np.ndarray]:
    """Collect (indices, values, label) examples in id hash order, up to `max_entries` features.

    Also returns a weight per class: the number of sample rows that each example represents.
    """
    num_entries = text_column(
        "text", lambda t: _sparse_rows(t).field(0).value_lengths(), "int"
    )
    hashed = sample.withColumn("lot", xxhash64("doc_id"))
    metadata = hashed.select("lot", "label", num_entries).toArrow().sort_by("lot")
    id_hashes, labels, sizes = (column.to_numpy() for column in metadata.columns)
    order = np.argsort(
        np.where(labels, _CLEAN_PER_TOXIC * labels.cumsum(), (1 - labels).cumsum())
    )
    selected = order[np.cumsum(sizes[order]) <= max_entries]
    class_weights = np.bincount(labels, minlength=2) / np.bincount(
        labels[selected], minlength=2
    ).clip(1)

    features = text_column(
        "text", _sparse_rows, "struct<columns: array<int>, values: array<float>>"
    )
    is_selected = lit(False)
    for label in set(labels[selected].tolist()):
        max_hash = int(id_hashes[selected][labels[selected] == label].max())
        is_selected |= (col("label") == label) & (col("lot") <= max_hash)
    selected_df = hashed.filter(is_selected).select(
        "lot", "label", features.alias("row")
    )
    table = selected_df.select("lot", "label", "row.*").toArrow()
    examples = [
        (indices.values.to_numpy(), values.values.to_numpy(), label.as_py())
        for _, label, indices, values in zip(*table.columns, strict=True)
    ]
    return [examples[i] for i in np.argsort(table["lot"].to_numpy())], class_weights


def _log_count_ratio_scales(examples: list[tuple]) -> np.ndarray:
    """Return each coordinate's scale: its absolute log-count ratio minus one standard error.

    Scaling features by this ratio, as in Wang and Manning, "Baselines and bigrams" (2012), lets a
    small labelled set identify the discriminative words among thousands of common ones.
    """
    doc_freqs = np.zeros((2, 2**FEATURE_HASH_BITS), np.float32)
    class_counts = np.ones((2, 1), np.float32)
    for indices, _, label in examples:
        doc_freqs[label, indices] += 1
        class_counts[label] += 1

    def compute_scales(counts: np.ndarray) -> np.ndarray:
        log_clean, log_toxic = np.log(
            counts * class_counts.sum() / class_counts + _SMOOTHING_COUNT
        )
        std_error = np.sqrt((1 / (counts + 1)).sum(axis=0))
        return np.maximum(
            (np.abs(log_toxic - log_clean) - std_error) * (counts.max(axis=0) > 1),
            _MIN_SCALE,
        )

    return np.concatenate(
        [compute_scales(chunk) for chunk in np.hsplit(doc_freqs, 256)]
    )
