"""Two-pass frequent phrase mining with exact counts per language.

Based on Savasere, Omiecinski and Navathe, "An efficient algorithm for mining association rules in
large databases" (1995). A globally frequent phrase must reach the proportional support threshold
in at least one shard. The first pass mines each shard at its local threshold and unions the
results. The second pass counts these candidates across the whole corpus.

A support of 10 over 10 shards gives a local threshold of 1, which prunes nothing, so there are few
shards and each is mined by many tasks. The first pass shuffles 4-byte hashes instead of phrases.
Collisions can add false candidates but never drop one, and the second pass counts the actual words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from kerbflow.llm.arrays import GOLDEN_GAMMA, find_runs, mix64
from kerbflow.llm.language import UNDETERMINED
from kerbflow.llm.records import (
    BucketedRecords,
    Batches,
    map_reduce_by_bucket,
    make_records,
)
from kerbflow.llm.text import Spans, Texts, iter_text_chunks
from kerbflow.storage import keeps_only_result, materialize_with_metrics

# Phrases never span a phrase delimiter. Word separators only end a word.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(PHRASE_DELIMITERS + WORD_SEPARATORS))
# Phrase counts are pre-aggregated in text chunks of this size before the shuffle.
_PART_BYTES = 2**22
_BITS_PER_CANDIDATE = 12
_PHRASE_COUNT_DTYPE = np.dtype([("hash", "<u4"), ("shard", "u1"), ("count", "<u8")])


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. They do not affect the result."""

    shards: int = 3
    # Bytes of input text per aggregation bucket in the first pass.
    bucket_bytes: int = 2**22
    # Maximum size of the broadcast candidate Bloom filter. As it saturates, false positives make
    # the second pass count more infrequent phrases.
    filter_bytes: int = 2**25


@keeps_only_result
def frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return the phrases that occur at least `min_count` times in their language.

    The output columns are `lang`, `phrase`, `words` (phrase length) and `count`. ASCII letters are
    lowercased and words are joined by spaces. Overlapping occurrences are all counted. Each
    language with at least one word also gets an empty phrase holding its total word count.

    A null language becomes `und`. Null and empty texts have no phrases, duplicate rows are each
    counted, and columns other than `doc_id`, `lang` and `text` are ignored. Each text is processed
    whole, using about 30 bytes of task memory per input byte. Empty input returns no rows.
    """
    if min_count < 1 or max_words < 1 or not 1 <= sharding.shards <= 256:
        raise ValueError(
            "Give a count and a length of at least 1, and from 1 to 256 shards."
        )
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang"),
        pmod(xxhash64("doc_id"), lit(sharding.shards)).alias("shard"),
        "text",
    )
    candidates = _find_locally_frequent_phrases(texts, min_count, max_words, sharding)
    broadcast_candidates = docs.sparkSession.sparkContext.broadcast(candidates)

    def count_candidates(batches: Batches) -> Batches:
        for part in _iter_parts(batches):
            yield from _count_candidate_phrases(
                part, max_words, broadcast_candidates.value
            )

    return (
        texts.withColumn("shard", lit(0))
        .mapInArrow(
            count_candidates, "lang string, phrase binary, words int, count bigint"
        )
        .groupBy("lang", col("phrase").cast("string").alias("phrase"), "words")
        .agg(F.sum("count").alias("count"))
        .filter((col("count") >= min_count) | (col("words") == 0))
    )


def local_supports(shard_sizes: list[int], min_count: int) -> list[int]:
    """Return each shard's support threshold, proportional to its size and rounded up.

    A phrase below the threshold in every shard cannot reach `min_count` overall.
    """
    total = max(sum(shard_sizes), 1)
    return [max((min_count * size + total - 1) // total, 1) for size in shard_sizes]


@dataclass(frozen=True)
class _CandidateBloomFilter:
    """A Bloom filter in which each hash sets two bits of one 64-bit cell."""

    cells: np.ndarray

    @staticmethod
    def bits(hashes: np.ndarray) -> np.ndarray:
        mixed = mix64(hashes.astype(np.uint64))
        one = np.uint64(1)
        return one << (mixed & 63) | one << (mixed >> 58)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.astype(np.uint32)
        bits = self.bits(hashes)
        return self.cells[hashes % len(self.cells)] & bits == bits


def _find_locally_frequent_phrases(
    texts: DataFrame, min_count: int, max_words: int, sharding: ShardingConfig
) -> _CandidateBloomFilter:
    """Build a Bloom filter of the phrases that reach the local support threshold in any shard."""
    bytes_by_shard = dict(
        texts.groupBy("shard").agg(F.sum(octet_length("text"))).collect()
    )
    shard_sizes = [bytes_by_shard.get(shard) or 0 for shard in range(sharding.shards)]
    supports = np.array(local_supports(shard_sizes, min_count), np.uint64)
    buckets = sum(shard_sizes) // sharding.bucket_bytes + 1

    def select_candidates(tallies: np.ndarray) -> pa.Table:
        totals = _merge_counts(tallies)
        hashes = np.unique(totals["hash"][totals["count"] >= supports[totals["shard"]]])
        bits = _CandidateBloomFilter.bits(hashes).view(np.int64)
        return pa.table({"hash": hashes.astype(np.int64), "bits": bits})

    mapper = partial(_count_phrases_per_shard, max_words=max_words, buckets=buckets)
    candidates = materialize_with_metrics(
        map_reduce_by_bucket(
            texts,
            mapper,
            _PHRASE_COUNT_DTYPE,
            buckets,
            select_candidates,
            "hash long, bits long",
            _merge_counts,
        )
    )
    num_cells = (
        min(candidates.count * _BITS_PER_CANDIDATE // 8, sharding.filter_bytes) // 8 + 1
    )
    cell_idx = (col("hash") % num_cells).cast("int").alias("cell")
    nonzero_cells = (
        candidates.rows.groupBy(cell_idx).agg(bit_or("bits").alias("bits")).toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return _CandidateBloomFilter(cells.view(np.uint64))


def _count_phrases_per_shard(
    batches: Batches, max_words: int, buckets: int
) -> Iterator[BucketedRecords]:
    """Yield per-shard phrase counts for each text chunk.

    The low 32 bits of a hash are the record key, and the high 32 bits select its bucket.
    """
    for part in _iter_parts(batches):
        for level in part.levels(max_words):
            fields = {
                "hash": level.hashes,
                "shard": level.groups & 255,
                "count": level.counts,
            }
            yield make_records(_PHRASE_COUNT_DTYPE, len(level.hashes), **fields), (
                level.hashes >> 32
            ) % buckets


def _merge_counts(tallies: np.ndarray) -> np.ndarray:
    keys = tallies["hash"].astype(np.int64) << 8 | tallies["shard"]
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    totals = tallies.take(order[starts])
    totals["count"] = np.add.reduceat(tallies["count"][order], starts)
    return totals


@dataclass(frozen=True)
class _PhraseLevel:
    """Distinct phrases of one length, stored as a prefix from the previous level plus one word."""

    prefixes: np.ndarray
    last_words: np.ndarray
    groups: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _Part:
    """A tokenised text chunk, with its word sequence encoded as `codes` into a `vocabulary`.

    Each word's group packs its index in `languages` into the high bits and its shard into the low
    eight bits.
    """

    languages: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    groups: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, texts: Texts) -> "_Part":
        words = texts.lowered().words(_IS_WORD_BYTE[texts.data])
        segment_ids = np.searchsorted(
            np.flatnonzero(_IS_PHRASE_DELIMITER[texts.data]), words.starts
        )
        languages = rows["lang"].dictionary_encode()
        encoded_words = words.values().dictionary_encode()
        groups = (
            languages.indices.to_numpy().astype(np.int64) << 8
            | rows["shard"].to_numpy()
        )
        codes = encoded_words.indices.to_numpy()
        has_next_word = np.diff(segment_ids, append=-1) == 0
        return cls(
            languages.dictionary,
            encoded_words.dictionary,
            codes,
            groups[words.texts()],
            has_next_word,
        )

    def levels(
        self,
        max_words: int,
        hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[_PhraseLevel]:
        """Yield phrases by increasing length, pruning those that fail `hash_filter`.

        Pruned phrases are neither yielded nor extended.
        """
        word_hashes = _hash_strings(self.vocabulary)
        end_positions = np.arange(len(self.codes))
        groups, phrase_ids = _dictionary_encode(self.groups)
        hashes = _hash_strings(self.languages)[groups >> 8]
        for _ in range(max_words):
            phrases, phrase_ids = _dictionary_encode(
                phrase_ids.astype(np.int64) << 32 | self.codes[end_positions]
            )
            prefixes = phrases >> 32
            last_words = phrases & 0xFFFFFFFF
            counts = np.bincount(phrase_ids)
            hashes = mix64(hashes[prefixes] * GOLDEN_GAMMA + word_hashes[last_words])
            mask = hash_filter(hashes) if hash_filter else np.ones(len(hashes), bool)
            groups = groups[prefixes[mask]]
            hashes = hashes[mask]
            yield _PhraseLevel(
                prefixes[mask], last_words[mask], groups, hashes, counts[mask]
            )
            extendable = np.flatnonzero(
                self.continues[end_positions] & mask[phrase_ids]
            )
            end_positions = end_positions[extendable] + 1
            phrase_ids = (np.cumsum(mask) - 1)[phrase_ids[extendable]]


def _iter_parts(batches: Batches) -> Iterator[_Part]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], _PART_BYTES, len(batch)):
            yield _Part.of(batch[rows], texts)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _hash_strings(values: pa.Array) -> np.ndarray:
    texts = Texts.of(values)
    return Spans(
        texts.data, texts.bounds[:-1], texts.bounds[1:] - 1, texts.bounds[:0]
    ).hashes()


def _count_candidate_phrases(
    part: _Part, max_words: int, candidates: _CandidateBloomFilter
) -> Batches:
    """Yield a text chunk's total word count and candidate phrase counts, by language."""

    def make_batch(
        language_ids: np.ndarray, phrases: pa.Array, num_words: int, counts: np.ndarray
    ):
        lengths = np.full(len(counts), num_words, np.int32)
        columns = [part.languages.take(language_ids), phrases, lengths, counts]
        return pa.record_batch(columns, ["lang", "phrase", "words", "count"])

    totals = np.bincount(part.groups >> 8)
    nonempty_languages = np.flatnonzero(totals)
    yield make_batch(
        nonempty_languages,
        pa.array([b""] * len(nonempty_languages), pa.binary()),
        0,
        totals[nonempty_languages],
    )
    phrases = None
    for num_words, level in enumerate(part.levels(max_words, candidates), start=1):
        last_words = part.vocabulary.take(level.last_words)
        if phrases is None:
            phrases = last_words
        else:
            phrases = pc.binary_join_element_wise(
                phrases.take(level.prefixes), last_words, b" "
            )
        yield make_batch(level.groups >> 8, phrases, num_words, level.counts)
