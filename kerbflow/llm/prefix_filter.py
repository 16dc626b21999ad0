"""Candidate filters for an exact set-similarity self-join over the lines of a corpus.

Based on Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). With tokens
globally ordered by ascending frequency, two similar sets must share a token in their prefixes. Each
line is therefore indexed only by its prefix tokens, and compared only with lines that pass the
length and positional filters. A parity signature then prunes nearly all false positives. None of
these filters produces false negatives.

In a large corpus, even a line's rarest tokens are frequent. Such tokens are indexed in pairs, as in
Wang et al., "Local similarity search for unstructured text" (2016). Tokens are partitioned into m
classes, so two of the first m + 1 tokens shared by similar sets fall in the same class, at most m
positions past the prefix. Longer lines use more classes to limit the number of pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, split, xxhash64

from kerbflow.llm.arrays import (
    GOLDEN_GAMMA,
    parent_indices,
    concat_ranges,
    mark_run_starts,
    find_runs,
    mix64,
)
from kerbflow.llm.records import (
    BucketedRecords,
    map_reduce_by_bucket,
    coalesce_arrays,
    make_records,
)
from kerbflow.llm.text import Texts, iter_batch_chunks
from kerbflow.operators.sizing import input_bytes

# Lines with more tokens than this use a 128-bit signature instead of a 64-bit one.
MIN_WIDE_SIZE = 64
_POSTINGS_PER_BATCH = 2**19
_POSTINGS_PER_BUCKET = 2**17
_WORDS_PER_BATCH = 2**22
_INPUT_BYTES_PER_CELL_RANGE = 2**22
_MAX_CELL_RANGES = 2**16
_LEVELS_PER_DOUBLING = 5
_SAMPLES_PER_LIST = 64
# Single-word tokens are 32 bits. Word-pair tokens have this as their highest set bit.
_TOKEN_PAIR_FLAG = 2**62

# `line` packs the row's copy number (high bits) and the line number (low bits). A `size` of 0 marks
# a likely duplicate, whose `digest` and `parity` hold the key and line of the original. `first` is
# set on exactly one posting per line.
_POSTING_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("line", "<i8"),
        ("token", "<u8"),
        ("size", "<u4"),
        ("position", "<u4"),
        ("digest", "<u8"),
        ("parity", "<u8"),
        ("half_parity", "<u8"),
        ("first", "?"),
    ]
)
_TOKEN_COUNT_DTYPE = np.dtype([("token", "<i8"), ("uses", "<i8")])
_SCREENED_SCHEMA = (
    "key bigint, line bigint, repeat boolean, token bigint, salt bigint, salts bigint, size bigint,"
    " reach bigint, parity bigint, half_parity bigint, like_key bigint, like_line bigint"
)

Sizes = np.ndarray | Column


@dataclass(frozen=True)
class Jaccard:
    """Filter bounds for a Jaccard similarity threshold of `part / whole`, in integer arithmetic."""

    part: int
    whole: int

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        ratio = Fraction(threshold).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        return cls(ratio.numerator, ratio.denominator)

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the length of the prefix that must share a token with any similar set."""
        return size * (self.whole - self.part) // self.whole + 1

    def classes(self, size: np.ndarray) -> np.ndarray:
        """Return the number of token classes, a power of two that grows with the prefix length.

        The result is either 1 or less than the minimum required overlap.
        """
        max_classes = np.minimum(self.prefix(size) // 2, size - self.prefix(size)).clip(
            min=1
        )
        return 1 << np.log2(max_classes).astype(np.int64)

    def reach(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set, given the first shared token's position."""
        return (size - position) * (self.part + self.whole) // self.part - size

    def allows(self, distance: Sizes, size: Sizes, other_size: Sizes) -> Sizes:
        """Check whether two sets that differ in `distance` tokens meet the threshold."""
        return distance * (self.whole + self.part) <= (size + other_size) * (
            self.whole - self.part
        )


@dataclass(frozen=True)
class TokenFrequencySketch:
    """Approximate token counts, stored on a log scale in a fixed number of hash cells.

    Each cell holds the maximum count of its tokens, so collisions between rare tokens don't make
    them look frequent.
    """

    levels: np.ndarray
    total: int
    seed: int

    def level(self, tokens: np.ndarray) -> np.ndarray:
        return self.levels[tokens & len(self.levels) - 1]

    def salts(self, tokens: np.ndarray, list_limit: int) -> np.ndarray:
        """Return the number of salts per token that caps posting lists at about `list_limit`."""
        counts = 2 ** (np.arange(256) / _LEVELS_PER_DOUBLING)
        return (
            np.ceil(counts / list_limit)
            .clip(max=2**31)
            .astype(np.uint64)[self.level(tokens)]
        )


def count_tokens(
    texts: DataFrame, cell_bits: int, seed: int = 0
) -> TokenFrequencySketch:
    """Count the words in the `text` column into a sketch of `2 ** cell_bits` bytes."""

    def hash_words(_: pa.RecordBatch, chunk: Texts) -> np.ndarray:
        return np.uint32(chunk.lowered().words().hashes(seed) >> 32)

    return TokenFrequencySketch(
        *_aggregate_token_counts(
            texts.select("text"), hash_words, 2**cell_bits, weight=1
        ),
        seed,
    )


def estimate_posting_list_sizes(
    texts: DataFrame,
    token_freqs: TokenFrequencySketch,
    jaccard: Jaccard,
    list_limit: int,
) -> TokenFrequencySketch:
    """Estimate the number of distinct lines indexed under each token pair and frequent word.

    Sampling is sufficient because the estimate only controls how many tasks a list is split across.
    """
    stride = max(list_limit // _SAMPLES_PER_LIST, 1)
    lines = texts.select(explode(split("text", "\n")).alias("text"))
    sample = lines.filter(xxhash64("text") % stride == 0).distinct()

    def extract_skew_prone_tokens(batch: pa.RecordBatch, chunk: Texts) -> np.ndarray:
        tokens = build_postings(batch, chunk, token_freqs, jaccard, list_limit)["token"]
        return tokens[
            (tokens >= _TOKEN_PAIR_FLAG) | (token_freqs.salts(tokens, list_limit) > 1)
        ]

    sample = sample.selectExpr("0L AS key", "0L AS copy", "text")
    return TokenFrequencySketch(
        *_aggregate_token_counts(
            sample, extract_skew_prone_tokens, len(token_freqs.levels), stride
        ),
        token_freqs.seed,
    )


def _aggregate_token_counts(
    texts: DataFrame,
    tokenize: Callable[[pa.RecordBatch, Texts], np.ndarray],
    n_cells: int,
    weight: int,
) -> tuple[np.ndarray, int]:
    """Return the sketch levels and total count of the tokens produced by `tokenize`.

    Each occurrence counts `weight` times. Counts are aggregated in one bucket per cell range.
    """
    width = (
        n_cells
        // min(input_bytes(texts) // _INPUT_BYTES_PER_CELL_RANGE + 1, _MAX_CELL_RANGES)
        + 1
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[BucketedRecords]:
        for tokens in coalesce_arrays(
            (tokenize(*chunk) for chunk in iter_batch_chunks(batches)), _WORDS_PER_BATCH
        ):
            distinct, counts = np.unique(tokens, return_counts=True)
            records = make_records(
                _TOKEN_COUNT_DTYPE, len(counts), token=distinct, uses=counts * weight
            )
            yield records, records["token"] % n_cells // width

    def merge_counts(records: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(records["token"], return_inverse=True)
        counts = np.bincount(inverse, records["uses"])
        return make_records(
            _TOKEN_COUNT_DTYPE, len(counts), token=distinct, uses=counts
        )

    def compute_levels(records: np.ndarray) -> pa.Table:
        records = merge_counts(records)
        max_counts = np.zeros(width, np.int64)
        cell = records["token"] % n_cells
        counts = records["uses"].copy()
        start = cell[0] // width * width
        np.maximum.at(max_counts, cell - start, counts)
        levels = np.ceil(
            _LEVELS_PER_DOUBLING * np.log2(1 + max_counts[: n_cells - start])
        ).clip(max=255)
        packed = levels.astype(np.uint8).tobytes()
        return pa.table({"first": [start], "total": [counts.sum()], "levels": [packed]})

    schema = "first bigint, total bigint, levels binary"
    buckets = n_cells // width + 1
    cell_ranges = map_reduce_by_bucket(
        texts,
        emit_partial_counts,
        _TOKEN_COUNT_DTYPE,
        buckets,
        compute_levels,
        schema,
        merge_counts,
    ).collect()
    levels = np.zeros(n_cells, np.uint8)
    for start, _, packed in cell_ranges:
        levels[start : start + len(packed)] = np.frombuffer(packed, np.uint8)
    return levels, sum(cell_range.total for cell_range in cell_ranges)


def screen_lines(
    texts: DataFrame,
    token_freqs: TokenFrequencySketch,
    jaccard: Jaccard,
    list_limit: int,
) -> DataFrame:
    """Return the postings that pass the filters, given rows of `key`, `copy` and `text`.

    A line with the same hashes as an earlier line is reported only as a `repeat`. Other postings
    are kept if they have a candidate match in their posting list. In both cases, `like_key` and
    `like_line` identify the most similar earlier line. All postings of a token with multiple
    `salts` are kept, because they have not yet been compared across salts.
    """
    lengths = estimate_posting_list_sizes(texts, token_freqs, jaccard, list_limit)
    estimated_postings = (
        int(jaccard.prefix(np.int64(token_freqs.total)))
        + token_freqs.total // 16
        + lengths.total
    )
    buckets = estimated_postings // _POSTINGS_PER_BUCKET + 1

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[BucketedRecords]:
        postings = (
            build_postings(*chunk, token_freqs, jaccard, list_limit)
            for chunk in iter_batch_chunks(batches)
        )
        for records in map(
            _deduplicate_postings, coalesce_arrays(postings, _POSTINGS_PER_BATCH)
        ):
            # Sort by size to improve compression.
            records = records.take(
                np.argsort(records["size"].astype(np.uint16), kind="stable")
            )
            list_keys = _compute_salted_list_keys(
                records, lengths.salts(records["token"], list_limit)
            )
            line_keys = records["key"].astype(np.uint64) * GOLDEN_GAMMA + records[
                "line"
            ].view(np.uint64)
            yield records, mix64(
                np.where(records["size"] > 0, list_keys, line_keys)
            ) % buckets

    reducer = partial(
        _screen_bucket, lengths=lengths, jaccard=jaccard, list_limit=list_limit
    )
    return map_reduce_by_bucket(
        texts, emit_postings, _POSTING_DTYPE, buckets, reducer, _SCREENED_SCHEMA
    )


def build_postings(
    batch: pa.RecordBatch,
    texts: Texts,
    token_freqs: TokenFrequencySketch,
    jaccard: Jaccard,
    list_limit: int,
) -> np.ndarray:
    """Build postings for each line with words, pairing words that occur over `list_limit` times."""
    words = texts.lowered().words()
    lines = texts.lines()
    hashes = words.hashes(token_freqs.seed)
    line = parent_indices(
        np.diff(np.searchsorted(words.starts, lines.starts), append=len(hashes))
    )
    tokens = (hashes >> 32).view(np.int64)
    ranks = token_freqs.level(tokens).astype(np.int64) << 32 | tokens
    fits_int64 = len(lines.starts) < 2**23
    hashes = hashes[
        np.argsort(line << 40 | ranks) if fits_int64 else np.lexsort((ranks, line))
    ]
    distinct = np.flatnonzero(mark_run_starts(line, hashes))
    hashes, line = hashes[distinct], line[distinct]

    starts, sizes = find_runs(line)
    bits = np.uint64(1) << (hashes & 63)
    text_idx = lines.texts()[line[starts]]
    line_records = make_records(
        _POSTING_DTYPE,
        len(starts),
        key=batch["key"].to_numpy()[text_idx],
        line=batch["copy"].to_numpy()[text_idx] << 32
        | line[starts] - lines.first[text_idx],
        size=sizes,
        digest=np.add.reduceat(hashes, starts),
        parity=np.bitwise_xor.reduceat(bits, starts),
        half_parity=np.bitwise_xor.reduceat(bits * (hashes >> 6 & 1), starts)
        * (sizes > MIN_WIDE_SIZE),
    )
    max_classes = jaccard.classes(sizes * jaccard.whole // jaccard.part)
    extended_lengths = np.minimum(jaccard.prefix(sizes) + max_classes, sizes)
    tokens = hashes[concat_ranges(starts, extended_lengths)] >> 32
    is_frequent = token_freqs.salts(tokens, list_limit) > 1
    line_idx, tokens, positions = _generate_posting_keys(
        tokens, is_frequent, extended_lengths, sizes, max_classes, jaccard
    )
    postings = line_records.take(line_idx)
    first_idx = np.full(len(sizes), len(line_idx))
    np.minimum.at(first_idx, line_idx, np.arange(len(line_idx)))
    postings["token"], postings["position"], postings["first"][first_idx] = (
        tokens,
        positions,
        True,
    )
    return postings


def _generate_posting_keys(
    tokens: np.ndarray,
    is_frequent: np.ndarray,
    extended_lengths: np.ndarray,
    sizes: np.ndarray,
    max_classes: np.ndarray,
    jaccard: Jaccard,
) -> Iterator[np.ndarray]:
    """Return each posting's line, token and position, given the extended prefix of each line.

    If the first token shared by two similar lines is rare, it is their join key. Otherwise they
    join on a token pair, using the classes of the longer line, which has at most `max_classes`.
    At most that many shared tokens precede the pair's second token, so its position is reduced by
    that amount. Lines short enough to match on one shared token are also indexed by every token.
    """
    line = parent_indices(extended_lengths)
    position = concat_ranges(0, extended_lengths)
    prefix_lengths = jaccard.prefix(sizes)
    is_single = (position < prefix_lengths[line]) & (
        ~is_frequent | (prefix_lengths == sizes)[line]
    )
    rare_counts = np.bincount(line[~is_frequent], minlength=len(sizes))

    paired = np.flatnonzero(is_frequent & (rare_counts < prefix_lengths)[line])
    classes = tokens[paired].view(np.int64) % jaccard.classes(sizes)[line[paired]]
    groups = line[paired] << 32 | classes
    order = np.argsort(groups, kind="stable")
    paired = paired[order]
    ranks = concat_ranges(0, find_runs(groups[order])[1])
    ends = paired.repeat(ranks)
    starts = paired[concat_ranges(np.arange(len(paired)) - ranks, ranks)]
    pairs = (
        line[ends],
        mix64(tokens[starts] << 32 | tokens[ends]) % _TOKEN_PAIR_FLAG
        + _TOKEN_PAIR_FLAG,
        np.maximum(position[ends] - max_classes[line[ends]], rare_counts[line[ends]]),
    )
    singles = (line[is_single], tokens[is_single], position[is_single])
    return map(np.concatenate, zip(singles, pairs, strict=True))


def _deduplicate_postings(postings: np.ndarray) -> np.ndarray:
    """Keep the first line's postings per token set, and one marker for each duplicate line."""
    hashes = postings["digest"] + postings["token"] * GOLDEN_GAMMA
    order = np.argsort(hashes)
    starts, sizes = find_runs(hashes[order])
    candidate_idx = order[concat_ranges(starts[sizes > 1], sizes[sizes > 1])]
    candidates = postings.take(candidate_idx)
    fields = ("digest", "position", "token", "size", "parity", "first")
    dedup_keys = [candidates[name] for name in fields]
    ranked = np.lexsort([candidates["line"], candidates["key"], *dedup_keys])
    is_first = mark_run_starts(*(column[ranked] for column in dedup_keys))
    sorted_idx = candidate_idx[ranked]
    duplicate_idx = sorted_idx[~is_first]
    original_idx = sorted_idx[is_first][np.cumsum(is_first) - 1][~is_first]
    keep = np.ones(len(postings), bool)
    keep[duplicate_idx] = postings["first"][duplicate_idx]
    markers = {name: postings[name][duplicate_idx] for name in ("key", "line")}
    markers |= {
        "digest": postings["key"][original_idx],
        "parity": postings["line"][original_idx],
    }
    postings[duplicate_idx] = make_records(
        _POSTING_DTYPE, len(duplicate_idx), first=True, **markers
    )
    return postings.compress(keep)


def _compute_salted_list_keys(postings: np.ndarray, salts: np.ndarray) -> np.ndarray:
    return postings["token"] * GOLDEN_GAMMA + postings["digest"] % salts


def _screen_bucket(
    postings: np.ndarray,
    lengths: TokenFrequencySketch,
    jaccard: Jaccard,
    list_limit: int,
) -> pa.Table:
    """Apply the candidate filters to every posting list in a bucket."""
    postings = _deduplicate_postings(postings)
    duplicates = postings.compress(postings["size"] == 0)
    postings = postings.compress(postings["size"] > 0)
    salts = lengths.salts(postings["token"], list_limit)
    list_keys = (
        np.unique(_compute_salted_list_keys(postings, salts), return_inverse=True)[1]
        << 32
    )
    order = np.argsort(list_keys | postings["size"])
    postings = postings.take(order)
    salts = salts[order]
    list_keys = list_keys[order]

    size = postings["size"].astype(np.int64)
    max_match_size = jaccard.reach(size, postings["position"]).clip(0, 2**32 - 1)
    # Each list is sorted by size, so a posting's larger candidates immediately follow it.
    ends = np.searchsorted(list_keys | size, list_keys | max_match_size, "right")
    has_candidate, best_match = _compare_postings(
        postings, size, max_match_size, ends, jaccard
    )

    keep_idx = np.flatnonzero(has_candidate | (salts > 1))
    candidates = postings.take(keep_idx)
    match_idx = best_match[keep_idx]
    copied_fields = ("key", "line", "token", "size", "parity", "half_parity")
    columns = {name: candidates[name].astype(np.int64) for name in copied_fields} | {
        "repeat": np.zeros(len(keep_idx), bool),
        "salt": (candidates["digest"] % salts[keep_idx]).view(np.int64),
        "salts": salts[keep_idx].view(np.int64),
        "reach": max_match_size[keep_idx],
        "like_key": pa.array(postings["key"][match_idx], mask=match_idx < 0),
        "like_line": pa.array(postings["line"][match_idx], mask=match_idx < 0),
    }
    fields = {"key": "key", "line": "line", "like_key": "digest", "like_line": "parity"}
    markers = {
        name: duplicates[field].astype(np.int64) for name, field in fields.items()
    }
    tables = [
        pa.table(columns),
        pa.table({**markers, "repeat": np.ones(len(duplicates), bool)}),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _compare_postings(
    postings: np.ndarray,
    size: np.ndarray,
    max_match_size: np.ndarray,
    ends: np.ndarray,
    jaccard: Jaccard,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each posting with its successors up to `ends`, in one vectorized pass per offset.

    Return a mask of postings with a candidate match, and the index of each posting's closest
    earlier match by signature (-1 if none). Each token in the symmetric difference flips one parity
    bit, so the signatures' Hamming distance is a lower bound on the number of differing tokens.
    """
    key, line, parity, half_parity = (
        postings[name].copy() for name in ("key", "line", "parity", "half_parity")
    )
    order = np.lexsort((line, key))
    line_rank = np.empty(len(size), np.int64)
    line_rank[order] = np.cumsum(mark_run_starts(key[order], line[order]))
    no_match = np.iinfo(np.int64).max
    has_candidate = np.zeros(len(size), bool)
    best = np.full(len(size), no_match)
    active, offset = np.arange(len(size)), 1
    while len(active := active[active + offset < ends[active]]):
        a = active[size[active] <= max_match_size[active + offset]]
        b, offset = a + offset, offset + 1
        half_diff = (half_parity[a] ^ half_parity[b]) * (size[a] > MIN_WIDE_SIZE)
        bit_flips = np.bitwise_count(
            parity[a] ^ parity[b] ^ half_diff
        ) + np.bitwise_count(half_diff)
        distance = bit_flips.astype(np.int64)
        is_candidate = jaccard.allows(distance, size[a], size[b])
        a, b = a[is_candidate], b[is_candidate]
        has_candidate[a] = has_candidate[b] = True
        rank_diff = line_rank[b] - line_rank[a]
        earlier = np.where(rank_diff > 0, a, b)
        later = np.where(rank_diff > 0, b, a)
        # Exclude self-matches, which occur when two words in a line hash to the same token.
        np.minimum.at(
            best,
            later,
            np.where(rank_diff, distance[is_candidate] << 32 | earlier, no_match),
        )
    return has_candidate, np.where(best == no_match, -1, best & 0xFFFFFFFF)
