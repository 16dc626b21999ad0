"""Nearest-centroid language identification, with several centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Each language's examples
are clustered by spherical k-means, so that short notes, long prose and word lists each get a
centroid. A text is rejected if it does not exceed its nearest centroid's similarity threshold.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, lit, size, xxhash64

from kerbflow.llm.arrays import (
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from kerbflow.llm.tables import sampling_order, with_unique_key, sample_prefilter
from kerbflow.llm.text import LINE_FEED, Texts, text_column
from kerbflow.operators.ranking import first_per_group, number_rows, top_per_group
from kerbflow.operators.sizing import with_join_hint
from kerbflow.storage import ScratchTable, materialize, materialize_with_metrics

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
# Number of centroids sent to each task per scan. They are dense, so a batch takes 32 MiB.
CENTROIDS_PER_SCAN = 64
# The 32-bit golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERING_PASSES = 8


def _count_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features, their counts, and the number of features per text.

    Letters are lowercased, and any other character is a separator, encoded as 0. An n-gram may
    start or end with a separator but has none inside, so a text without letters has no features.
    """
    decoded = "\n" + texts.data.tobytes().decode(errors="replace").lower()
    code_points = np.frombuffer(decoded.encode("utf-32-le"), "<u4")
    bounds = np.flatnonzero(code_points == LINE_FEED)[texts.lines().first]
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = code_points * is_letter
    text_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(bounds)
    )

    keys = []
    hashes = np.ones(len(code_points) - 1, np.uint32)
    valid = is_letter[:-1]
    for n in range(1, MAX_NGRAM_LENGTH + 1):
        last_chars = code_points[n - 1 :][: len(hashes)]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if n == 2:
            valid = valid | is_letter[1:]
        elif n > 2:
            valid = valid[: len(last_chars)] & is_letter[n - 2 : -1]
        keys.append(
            (text_bits[: len(last_chars)] | hashes >> 32 - FEATURE_BITS).compress(valid)
        )
    sorted_keys = np.sort(np.concatenate(keys))
    starts, counts = find_runs(sorted_keys)
    distinct_keys = sorted_keys[starts].view(np.int32)
    sizes = np.bincount(distinct_keys >> FEATURE_BITS, minlength=len(texts))
    return distinct_keys & 2**FEATURE_BITS - 1, counts, sizes


@dataclass(frozen=True)
class _Vectors:
    """Sparse L2-normalized TF-IDF vectors, stored as flat arrays with `sizes` entries per row."""

    features: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls,
        features: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        idf: np.ndarray,
    ) -> "_Vectors":
        features = features.astype(np.intp)
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        norms = np.sqrt(
            np.bincount(parent_indices(sizes), weights**2, len(sizes))
        ).astype(np.float32)
        return cls(features, weights / np.repeat(norms, sizes), sizes)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return each vector's cosine similarity to each centroid, or zeros for an empty vector."""
        non_empty = np.flatnonzero(self.sizes)
        starts = lengths_to_offsets(self.sizes)[non_empty]
        result = np.zeros((len(self.sizes), len(centroids)))
        for i, centroid in enumerate(centroids):
            result[non_empty, i] = np.add.reduceat(
                centroid[self.features] * self.weights, starts
            )
        return result

    def sums(self, labels: np.ndarray) -> np.ndarray:
        """Return the dense sum of each cluster's vectors, given zero-based cluster labels."""
        flat_indices = np.repeat(labels << FEATURE_BITS, self.sizes) + self.features
        totals = np.bincount(
            flat_indices, self.weights, labels.max() + 1 << FEATURE_BITS
        )
        return totals.reshape(-1, 2**FEATURE_BITS).astype(np.float32)


@dataclass(frozen=True)
class Centroids:
    """L2-normalized centroids, each with its language and cosine similarity threshold."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floors: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the `nearest` language, its cosine `score`, `rejected` and `language`.

        `language` is the nearest language, or `und` if the text is rejected. Null texts and texts
        without letters are rejected with a score of 0 and `nearest` set to `und`, as is every text
        if the model has no centroids. Ties are broken by ascending language name.
        """
        return_type = "struct<nearest: string, score: double, rejected: boolean, language: string>"
        return text_column(text, self._identify, return_type)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the fields of `identify` for each row."""
        predictions = docs.select("doc_id", self.identify("text").alias("found"))
        return predictions.select("doc_id", "found.*")

    def _identify(self, texts: Texts) -> pa.Array:
        vectors = _Vectors.of(*_count_ngrams(texts), self.idf)
        # Append a sentinel column for `und`, selected only if there are no features or centroids.
        und_scores = np.where(vectors.sizes == 0, 2.0, -1.0)
        cosines = np.column_stack([vectors.cosines(self.centroids), und_scores])
        best = cosines.argmax(axis=1)
        und_idx = len(self.languages)
        score = np.where(best == und_idx, 0.0, cosines.max(axis=1).clip(0, 1))
        rejected = score <= np.append(self.floors, 0)[best]
        names = pa.array([*self.languages, UNDETERMINED])
        fields = [
            names.take(best),
            score,
            rejected,
            names.take(np.where(rejected, und_idx, best)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["nearest", "score", "rejected", "language"]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A materialized table of centroids for any number of languages."""

    idf: np.ndarray
    table: ScratchTable

    @property
    def languages(self) -> tuple[str, ...]:
        """The language of each centroid."""
        return tuple(
            sorted(row.lang for row in self.table.rows.select("lang").collect())
        )

    def predict(self, docs: DataFrame, per_scan: int = CENTROIDS_PER_SCAN) -> DataFrame:
        """Return `doc_id` and the fields of `Centroids.identify` for each row.

        The texts are scanned once per batch of `per_scan` centroids, and the nearest centroid
        overall is used. Each text is loaded in full, using about 50 bytes of memory per input byte.
        Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
        """
        if self.table.count <= per_scan:
            return self._load(self.table.rows).predict(docs)
        all_centroids = self.table.rows.withColumn("model", lit(0))
        numbered = number_rows(all_centroids, "model", ["lang", "cluster"], "place")
        keyed_docs = with_unique_key(docs.select("doc_id", "text"))
        scans = []
        for start in range(1, self.table.count + 1, per_scan):
            batch = self._load(
                numbered.filter(col("place").between(start, start + per_scan - 1))
            )
            scored = keyed_docs.withColumn("found", batch.identify("row.text"))
            scan_no = lit(len(scans)).alias("scan_no")
            scans.append(
                materialize(
                    scored.select("row.doc_id", "found.*", "key", "copy", scan_no)
                )
            )
        nearest_first = [desc("score"), "scan_no"]
        best = first_per_group(
            reduce(DataFrame.union, scans), ["key", "copy"], nearest_first
        )
        return best.drop("key", "copy", "scan_no")

    def _load(self, centroids: DataFrame) -> Centroids:
        rows = sorted(
            centroids.select("lang", "cluster", "floor", "centroid").collect()
        )
        buffers = (zstandard.decompress(row.centroid) for row in rows)
        return Centroids(
            self.idf,
            np.array([np.frombuffer(buffer, np.float32) for buffer in buffers]),
            tuple(row.lang for row in rows),
            np.array([row.floor for row in rows]),
        )


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 1_000,
    num_clusters: int = 4,
    tolerance: float = 0.6,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling up to `rows_per_language` documents per language.

    Each centroid's threshold is `tolerance` times the 2nd percentile of its members' cosine
    similarities. Rows with a null language or id and texts without letters are ignored, and ids
    are deduplicated within each language.
    """
    key_cols = ["lang", "doc_id"]
    labeled = (
        docs.select(*key_cols, "text").dropna().filter(col("text").rlike(r"\p{L}"))
    )
    ids = materialize(labeled.select(*key_cols).distinct())
    lang_counts = materialize_with_metrics(ids.groupBy("lang").count())
    ids_with_counts = ids.join(
        with_join_hint(lang_counts.rows, lang_counts.count), "lang"
    )
    prefiltered = ids_with_counts.filter(
        sample_prefilter(rows_per_language, col("count"))
    )
    sampled_ids = top_per_group(
        prefiltered, ["lang"], sampling_order(), rows_per_language
    )
    sample = labeled.join(
        with_join_hint(sampled_ids, lang_counts.count * rows_per_language),
        key_cols,
        "left_semi",
    )
    ngrams = text_column(
        "text", _build_ngram_vectors, "struct<features: array<int>, counts: array<int>>"
    )
    examples = materialize_with_metrics(
        first_per_group(sample, key_cols, [xxhash64("text")])
        .select(*key_cols, ngrams.alias("grams"))
        .select(*key_cols, "grams.*")
    )
    non_empty = examples.rows.filter(size("features") > 0)
    freq_df = (
        non_empty.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    freq_table = freq_df.toArrow()
    doc_freq = np.zeros(2**FEATURE_BITS)
    doc_freq[freq_table["feature"].to_numpy()] = freq_table["count"].to_numpy()
    idf = (1 + np.log((1 + examples.count) / (1 + doc_freq))).astype(np.float32)

    def fit_centroids(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        features, sizes = unpack_list_array(group["features"].combine_chunks())
        counts, _ = unpack_list_array(group["counts"].combine_chunks())
        centroids, cutoffs = _fit_spherical_kmeans(
            _Vectors.of(features, counts, sizes, idf), num_clusters
        )
        return pa.table(
            {
                "lang": group["lang"][: len(centroids)],
                "cluster": np.arange(len(centroids)),
                "floor": tolerance * cutoffs,
                "centroid": [
                    zstandard.compress(centroid.tobytes()) for centroid in centroids
                ],
            }
        )

    schema = "lang string, cluster bigint, floor double, centroid binary"
    return LanguageModel(
        idf,
        materialize_with_metrics(
            non_empty.groupBy("lang").applyInArrow(fit_centroids, schema)
        ),
    )


def _build_ngram_vectors(texts: Texts) -> pa.Array:
    features, counts, sizes = _count_ngrams(texts)
    arrays = [
        to_list_array(features, sizes),
        to_list_array(counts.astype(np.int32), sizes),
    ]
    return pa.StructArray.from_arrays(arrays, ["features", "counts"])


def _fit_spherical_kmeans(
    vectors: _Vectors, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `num_clusters` unit centroids and each cluster's 2nd-percentile similarity.

    Clusters are initialized by bucketing texts on feature count. Member similarities are computed
    leave-one-out, since they would otherwise be inflated compared with those of unseen texts.
    """
    rows = np.arange(len(vectors.sizes))
    new_labels = (
        np.argsort(np.argsort(vectors.sizes, kind="stable")) * num_clusters // len(rows)
    )
    for _ in range(_CLUSTERING_PASSES):
        labels = np.unique(new_labels, return_inverse=True)[1]
        sums = vectors.sums(labels)
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums / norms[:, None]
        cosines = vectors.cosines(centroids)
        new_labels = cosines.argmax(axis=1)
        if np.array_equal(new_labels, labels):
            break
    dot_products = cosines[rows, labels] * norms[labels]
    leave_one_out = (dot_products - 1) / np.sqrt(
        np.maximum(norms[labels] ** 2 - 2 * dot_products + 1, 1)
    )
    cutoffs = [
        np.quantile(leave_one_out[labels == label], 0.02) for label in range(len(norms))
    ]
    return centroids, np.maximum(cutoffs, 0)
