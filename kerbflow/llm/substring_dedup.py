"""Exact substring deduplication across documents using partitioned suffix arrays.

A window is `min_length` consecutive bytes of a text. Its anchor is its minimizer, which depends
only on the window's content, so identical windows have identical anchors. Consecutive windows with
the same anchor form a fragment. There are three stages:

1. Shuffle only the anchors, to filter out fragments whose anchor occurs in a single document.
2. Partition the remaining fragments into buckets by anchor. Sort each bucket's suffixes so that
   identical windows are adjacent, and emit those that also occur in a document with a smaller id.
3. Remove the duplicate spans from their documents. Unaffected documents bypass the shuffle.

Hashes are only used to co-locate candidates. Every match is verified on the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, explode, octet_length

from kerbflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    factorize_rows,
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
from kerbflow.llm.suffix_sort import sort_suffixes
from kerbflow.llm.tables import with_unique_key, split_by_bloom_filter
from kerbflow.llm.text import Spans, Texts, iter_batch_chunks, sliding_uint64
from kerbflow.storage import materialize_with_metrics

# Windows per block during anchor selection, small enough for positions to fit in 16 bits.
_BLOCK_WINDOWS = 2**15
_ANCHORS_PER_BATCH = 2**19
_FRAGMENTS_PER_BATCH = 2**17
# Limit skew handling to this many of the hottest anchors. The choice doesn't affect the result.
_MAX_HOT_ANCHORS = 2**20

_LOCATION_FIELDS = [
    ("key", "<i8"),
    ("copy", "<u4"),
    ("start", "<u4"),
    ("windows", "u1"),
    ("lead", "u1"),
]
# `lead` is the anchor's offset in its fragment. `sharers` is an occurrence count that stays 0
# until the anchor is known to be shared.
_ANCHOR_DTYPE = np.dtype([*_LOCATION_FIELDS, ("hash", "<u8"), ("sharers", "<u4")])


@dataclass(frozen=True)
class _WindowParams:
    """Anchor and fragment parameters derived from the window length."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        return 8 * min(max(self.length // 16, 1), 4)

    @property
    def choices(self) -> int:
        """Number of candidate anchors per window, and thus the maximum windows per fragment."""
        return min(self.length - self.anchor_bytes + 1, 128)

    @property
    def fragment_bytes(self) -> int:
        return self.length + self.choices - 1

    @property
    def fragment(self) -> np.dtype:
        return np.dtype(
            [*_LOCATION_FIELDS, ("repeat", "?"), ("text", "u1", (self.fragment_bytes,))]
        )

    def anchor_hashes(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        chunks = sliding_uint64(data)
        hashes = np.uint64(0)
        for offset in range(0, self.anchor_bytes, 8):
            hashes = mix64(hashes + chunks[positions + offset])
        return hashes

    def minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return the position of the leftmost minimum-hash anchor for each window in a block."""
        count = len(data) - self.length + self.choices
        chunks = sliding_uint64(data).copy()
        hashes = np.ones(count, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes += chunks[offset : offset + count]
            hashes *= GOLDEN_GAMMA
        minima = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            count, dtype=np.uint32
        )
        width = 1
        while step := min(width, self.choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & 0xFFFF


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 50, bucket_bytes: int = 2**21, crowd: int = 2048
) -> DataFrame:
    """Remove substrings of at least `min_length` bytes also found in a document with a smaller id.

    Returns, per row, `doc_id`, the UTF-8 length `n_bytes`, the maximal removed `spans` (`start`,
    `end`), and the remaining bytes as `kept`, which may split a multi-byte character. Matches are
    computed on the original input and never cross document boundaries. Each bucket holds the
    anchors for about `bucket_bytes` of text. To limit skew, the windows of an anchor with more than
    `crowd` fragments are distributed across all buckets.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Other columns are ignored, and empty input gives empty output. Texts of
    any length are searched in full, using tens of bytes of memory per input byte.
    """
    if min_length < 8:
        raise ValueError("Passages must be at least 8 bytes long.")
    windows = _WindowParams(min_length)
    key_cols = ["key", "copy"]
    keyed_df = with_unique_key(docs.select("doc_id", "text")).select(
        *key_cols, "row.doc_id", "row.text"
    )
    texts_df = keyed_df.drop("doc_id")
    (total_bytes,) = texts_df.agg(F.sum(octet_length("text"))).first()
    num_buckets = (total_bytes or 0) // bucket_bytes + 1

    shared_anchors_df = map_reduce_by_bucket(
        texts_df,
        partial(_partition_anchors, windows=windows, buckets=num_buckets),
        _ANCHOR_DTYPE,
        num_buckets,
        partial(_mark_shared_anchors, crowd=crowd),
        "key bigint, copy bigint, mark bigint, crowd bigint",
    )
    marks_agg, hot_anchors_agg = (
        collect_list(name).alias(f"{name}s") for name in ("mark", "crowd")
    )
    candidates = materialize_with_metrics(
        shared_anchors_df.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(marks_agg, hot_anchors_agg)
    )
    hot_anchors_df = candidates.rows.select(explode("crowds").alias("crowd")).orderBy(
        desc("crowd")
    )
    hot_hashes = (
        hot_anchors_df.limit(_MAX_HOT_ANCHORS)
        .toArrow()["crowd"]
        .to_numpy()
        .astype(np.uint32)
    )

    duplicates_df = map_reduce_by_bucket(
        texts_df.join(candidates.rows.drop("crowds").hint("shuffle_hash"), key_cols),
        partial(
            _partition_fragments,
            windows=windows,
            buckets=num_buckets,
            crowded=hot_hashes,
        ),
        windows.fragment,
        num_buckets,
        partial(_mark_duplicate_windows, windows=windows),
        "key bigint, copy bigint, mark bigint",
    )
    removals = materialize_with_metrics(
        duplicates_df.repartition(*key_cols).groupBy(*key_cols).agg(marks_agg)
    )
    candidates.release()

    id_type = keyed_df.schema["doc_id"].dataType.simpleString()
    spans_type = "array<struct<start: bigint, end: bigint>>"
    schema = f"doc_id {id_type}, n_bytes bigint, spans {spans_type}, kept binary"
    maybe_affected_df, unaffected_df = split_by_bloom_filter(
        keyed_df, removals.rows.select(*key_cols)
    )
    marked_df = maybe_affected_df.join(
        removals.rows.hint("shuffle_hash"), key_cols, "left"
    )
    marked_df = marked_df.unionByName(unaffected_df, allowMissingColumns=True).drop(
        *key_cols
    )
    return marked_df.mapInArrow(partial(_cut, length=min_length), schema)


def _pack_marks(records: np.ndarray) -> pa.Table:
    """Return each record's document key, with `start`, `windows` and `lead` packed into `mark`."""
    start = records["start"].astype(np.int64)
    count = records["windows"].astype(np.int64)
    columns = {name: records[name].astype(np.int64) for name in ("key", "copy")}
    return pa.table({**columns, "mark": start << 16 | count << 8 | records["lead"]})


def _unpack_marks(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Unpack a batch's marks into row indices, starts, window counts and anchor offsets."""
    marks, counts = unpack_list_array(batch["marks"])
    return parent_indices(counts), marks >> 16, marks >> 8 & 255, marks & 255


def _document_block_hashes(records: np.ndarray) -> np.ndarray:
    """Compute partition hashes that co-locate records from the same 4 KiB block of a document."""
    block_key = records["copy"].astype(np.uint64) << 32 | records["start"] >> 12
    return mix64(records["key"].astype(np.uint64) * GOLDEN_GAMMA + block_key)


def _extract_anchors(
    batch: pa.RecordBatch, texts: Texts, windows: _WindowParams
) -> Iterator[np.ndarray]:
    """Yield arrays of anchor records, with one record per fragment in the batch."""
    keys = batch["key"].to_numpy()
    copies = batch["copy"].to_numpy()
    # A window starting at or after this limit would run past the end of its text.
    limits = texts.bounds[1:] - windows.length
    boundaries = np.concatenate([texts.bounds, limits])
    for block_start in range(0, len(texts.data) - windows.length, _BLOCK_WINDOWS):
        data = texts.data[
            block_start : block_start + _BLOCK_WINDOWS + windows.length - 1
        ]
        anchor_pos = windows.minimizers(data)
        is_start = mark_run_starts(anchor_pos)
        is_start[
            boundaries[
                (boundaries >= block_start)
                & (boundaries < block_start + len(anchor_pos))
            ]
            - block_start
        ] = True
        starts = np.flatnonzero(is_start)
        text_idx = np.searchsorted(texts.bounds, block_start + starts, "right") - 1
        is_valid = block_start + starts < limits[text_idx]
        counts = np.diff(starts, append=len(anchor_pos))[is_valid]
        starts = starts[is_valid]
        text_idx = text_idx[is_valid]
        yield make_records(
            _ANCHOR_DTYPE,
            len(starts),
            key=keys[text_idx],
            copy=copies[text_idx],
            start=block_start + starts - texts.bounds[text_idx],
            windows=counts,
            lead=anchor_pos[starts] - starts,
            hash=windows.anchor_hashes(data, anchor_pos[starts]),
        )


def _group_anchors_by_hash(anchors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the hash sort order, each group's start and size, and whether it has multiple ids."""
    hashes = anchors["hash"].copy()
    order = np.argsort(hashes)
    starts, sizes = find_runs(hashes[order])
    key_run_ids = np.cumsum(mark_run_starts(anchors["key"][order]))
    return order, starts, sizes, key_run_ids[starts] != key_run_ids[starts + sizes - 1]


def _partition_anchors(
    batches: Iterator[pa.RecordBatch], windows: _WindowParams, buckets: int
) -> Iterator[BucketedRecords]:
    """Partition anchors by hash, pre-aggregating the counts of those shared within a batch.

    One representative carries the count. The other occurrences are partitioned by document block.
    """
    anchor_arrays = (
        records
        for chunk in iter_batch_chunks(batches)
        for records in _extract_anchors(*chunk, windows)
    )
    for anchors in coalesce_arrays(anchor_arrays, _ANCHORS_PER_BATCH):
        order, starts, sizes, is_shared = _group_anchors_by_hash(anchors)
        duplicate_idx = order[
            concat_ranges(starts[is_shared] + 1, sizes[is_shared] - 1)
        ]
        anchors["sharers"][order[starts[is_shared]]] = sizes[is_shared]
        anchors["sharers"][duplicate_idx] = 1
        # The upper 32 bits of the hash select the bucket, so only the lower 32 need to be shuffled.
        partition_keys = anchors["hash"] >> 32
        partition_keys[duplicate_idx] = _document_block_hashes(
            anchors.take(duplicate_idx)
        )
        anchors["hash"] &= 0xFFFFFFFF
        anchors["hash"][duplicate_idx] = 0
        yield anchors, partition_keys % buckets


def _mark_shared_anchors(anchors: np.ndarray, crowd: int) -> pa.Table:
    """Emit a mark for each fragment whose anchor is shared across documents.

    Each hot anchor also emits a `crowd` value: its count in the upper 32 bits, its hash in the rest.
    """
    order, starts, sizes, is_shared = _group_anchors_by_hash(anchors)
    partial_counts = anchors["sharers"][order].astype(np.int64)
    is_shared |= (
        np.diff(lengths_to_offsets(partial_counts)[np.append(starts, len(order))]) > 0
    )
    starts = starts[is_shared]
    sizes = sizes[is_shared]
    positions = concat_ranges(starts, sizes)
    offsets = lengths_to_offsets(sizes)
    shared_anchors = anchors.take(order[positions])
    counts = np.zeros(len(shared_anchors), np.int64)
    counts[offsets[:-1]] = np.diff(
        lengths_to_offsets(partial_counts[positions].clip(min=1))[offsets]
    )
    count_and_hash = counts.clip(max=2**31 - 1) << 32 | shared_anchors["hash"].astype(
        np.int64
    )
    is_cold = (counts <= crowd) | (shared_anchors["hash"] == 0)
    return _pack_marks(shared_anchors).append_column(
        "crowd", pa.array(count_and_hash, mask=is_cold)
    )


def _extract_fragments(
    batch: pa.RecordBatch, texts: Texts, windows: _WindowParams
) -> Iterator[np.ndarray]:
    """Yield arrays of records for the batch's marked fragments, including their bytes."""
    padded = np.concatenate([texts.data, np.zeros(windows.fragment_bytes, np.uint8)])
    views = sliding_window_view(padded, windows.fragment_bytes)
    marks = _unpack_marks(batch)
    for offset in range(0, len(marks[0]), _FRAGMENTS_PER_BATCH):
        row_idx, start, count, anchor_offset = (
            field[offset : offset + _FRAGMENTS_PER_BATCH] for field in marks
        )
        byte_mask = (
            np.arange(windows.fragment_bytes) < (count + windows.length - 1)[:, None]
        )
        yield make_records(
            windows.fragment,
            len(row_idx),
            key=batch["key"].to_numpy()[row_idx],
            copy=batch["copy"].to_numpy()[row_idx],
            start=start,
            windows=count,
            lead=anchor_offset,
            text=views[texts.bounds[row_idx] + start] * byte_mask,
        )


def _factorize_fragments(fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize fragments by content, returning their codes and each code's minimum document key."""
    codes = factorize_rows(np.column_stack([fragments["text"], fragments["windows"]]))
    min_keys = np.full(codes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_keys, codes, fragments["key"].copy())
    return codes, min_keys


def _flag_duplicate_fragments(fragments: np.ndarray) -> None:
    """Flag exact duplicates of a fragment with a smaller id, and zero their now unneeded bytes."""
    codes, min_keys = _factorize_fragments(fragments)
    fragments["repeat"] = fragments["key"] > min_keys[codes]
    fragments["text"][fragments["repeat"]] = 0


def _split_into_windows(fragments: np.ndarray, windows: _WindowParams) -> np.ndarray:
    """Explode fragments into one record per window."""
    counts = fragments["windows"].astype(np.int64)
    fragment_idx = parent_indices(counts)
    offset = concat_ranges(0, counts)
    window_records = fragments.take(fragment_idx)
    window_records["start"] += offset.astype(np.uint32)
    window_records["windows"], window_records["text"] = 1, 0
    views = sliding_window_view(fragments["text"], windows.length, axis=1)
    window_records["text"][:, : windows.length] = views[fragment_idx, offset]
    return window_records


def _partition_fragments(
    batches: Iterator[pa.RecordBatch],
    windows: _WindowParams,
    buckets: int,
    crowded: np.ndarray,
) -> Iterator[BucketedRecords]:
    """Partition fragments by anchor hash, and windows of hot anchors (`crowded`) by content hash."""

    def assign_buckets(fragments: np.ndarray, hashes: np.ndarray) -> BucketedRecords:
        return (
            fragments,
            np.where(fragments["repeat"], _document_block_hashes(fragments), hashes)
            % buckets,
        )

    fragment_arrays = (
        records
        for chunk in iter_batch_chunks(batches)
        for records in _extract_fragments(*chunk, windows)
    )
    for fragments in coalesce_arrays(fragment_arrays, _FRAGMENTS_PER_BATCH):
        _flag_duplicate_fragments(fragments)
        starts = windows.fragment_bytes * np.arange(len(fragments))
        hashes = windows.anchor_hashes(
            fragments["text"].ravel(), starts + fragments["lead"]
        )
        is_hot = np.isin(hashes.astype(np.uint32), crowded) & ~fragments["repeat"]
        yield assign_buckets(fragments.compress(~is_hot), hashes[~is_hot])

        window_records = _split_into_windows(fragments.compress(is_hot), windows)
        _flag_duplicate_fragments(window_records)
        starts = windows.fragment_bytes * np.arange(len(window_records))
        window_spans = Spans(
            window_records["text"].ravel(), starts, starts + windows.length, np.empty(0)
        )
        yield assign_buckets(window_records, window_spans.hashes())


def _mark_duplicate_windows(fragments: np.ndarray, windows: _WindowParams) -> pa.Table:
    """Mark the windows in a bucket that also occur in a document with a smaller id.

    Fragments are deduplicated before suffix sorting. All windows of a fragment overlap at its
    anchor, so the first and last duplicate windows cover every byte between them.
    """
    known_duplicates = fragments.compress(fragments["repeat"])
    fragments = fragments.compress(~fragments["repeat"])
    codes, min_keys = _factorize_fragments(fragments)
    distinct = fragments.take(np.unique(codes, return_index=True)[1])
    width = windows.fragment_bytes
    suffixes = concat_ranges(
        width * np.arange(len(distinct)), distinct["windows"].astype(np.int64)
    )
    suffix_array, run_starts = sort_suffixes(
        distinct["text"].ravel(), suffixes, windows.length
    )

    fragment_idx, offset = np.divmod(suffix_array, width)
    run_sizes = np.diff(run_starts, append=len(suffix_array))
    run_min_keys = np.repeat(
        np.minimum.reduceat(min_keys[fragment_idx], run_starts), run_sizes
    )
    is_dup_window = run_min_keys < min_keys[fragment_idx]
    dup_start = np.full(len(distinct), width)
    dup_end = np.zeros(len(distinct), np.int64)
    np.minimum.at(dup_start, fragment_idx[is_dup_window], offset[is_dup_window])
    np.maximum.at(dup_end, fragment_idx[is_dup_window], offset[is_dup_window] + 1)

    is_dup_fragment = fragments["key"] > min_keys[codes]
    dup_start = np.where(is_dup_fragment, 0, dup_start[codes])
    counts = np.where(is_dup_fragment, fragments["windows"], dup_end[codes]) - dup_start
    fragments["start"] += dup_start.astype(np.uint32)
    fragments["windows"] = counts.clip(min=0)
    return pa.concat_tables(
        [_pack_marks(known_duplicates), _pack_marks(fragments.compress(counts > 0))]
    )


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Merge each text's duplicate windows into spans and remove them from the text."""
    for batch, texts in iter_batch_chunks(batches):
        row_idx, start, count, _ = _unpack_marks(batch)
        buffer_starts = texts.bounds[row_idx] + start
        max_ends = np.zeros(len(texts.data), np.int64)
        np.maximum.at(max_ends, buffer_starts, buffer_starts + count + length - 1)
        drop_mask = np.maximum.accumulate(max_ends, out=max_ends) > np.arange(
            len(max_ends)
        )
        spans = texts.words(drop_mask)
        text_offsets = texts.bounds[spans.texts()]
        span_bounds = [spans.starts - text_offsets, spans.ends - text_offsets]
        text_bytes = np.diff(texts.bounds) - 1
        removed_bytes = np.diff(
            lengths_to_offsets(spans.ends - spans.starts)[spans.first]
        )
        drop_mask[texts.bounds[1:] - 1] = True
        span_structs = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": text_bytes,
                "spans": to_list_array(span_structs, spans.counts()),
                "kept": to_binary_array(
                    texts.data[~drop_mask],
                    lengths_to_offsets(text_bytes - removed_bytes),
                ),
            }
        )
