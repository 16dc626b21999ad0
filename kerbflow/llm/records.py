"""Group many small records by bucket, at a per-record cost independent of the bucket count.

One Spark row per record would cost several times the record's size. Instead, a batch's records for
each destination are packed into one binary value, byte-transposed and compressed. This is efficient
only when a batch has few destinations, so the shuffle uses a bounded number of groups. Each task
then sorts its records into progressively smaller groups of buckets, spilling to disk as needed.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbflow.llm.arrays import release_unused_memory, find_runs

# Maximum splits per batch in one pass. The shuffle allows two per core if that is larger.
FAN_OUT = 256
_BUCKETS_IN_MEMORY = 8
_BYTES_PER_BATCH = 2**25
_PACKED_SCHEMA = "group bigint, value binary"

# A structured array of records and the bucket id of each record.
BucketedRecords = tuple[np.ndarray, np.ndarray]
Batches = Iterator[pa.RecordBatch]


def make_records(dtype: np.dtype, rows: int, **fields: np.ndarray | int) -> np.ndarray:
    """Create a structured array with the given field values, zero-filling the other fields."""
    records = np.zeros(rows, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def coalesce_arrays(
    arrays: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches of about `target_size` records."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= target_size:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def map_reduce_by_bucket(
    rows: DataFrame,
    mapper: Callable[[Batches], Iterator[BucketedRecords]],
    dtype: np.dtype,
    buckets: int,
    reducer: Callable[[np.ndarray], pa.Table],
    schema: str,
    combiner: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Map rows to bucketed records with `mapper`, then apply `reducer` to each bucket.

    The optional `combiner` merges records whenever a bucket spans more than one batch.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    groups, columns = (
        min(buckets, max(FAN_OUT, 2 * cores)),
        StructType.fromDDL(schema).names,
    )

    def map_partition(batches: Batches, groups: int) -> Batches:
        yield from (
            pack_records(records, bucket_ids, groups)
            for records, bucket_ids in mapper(batches)
        )
        release_unused_memory()

    def split_groups(batches: Batches, groups: int, target_groups: int) -> Batches:
        for chunks in _unpack_records(batches, dtype, groups):
            yield from (
                pack_records(records, bucket_ids, target_groups)
                for records, bucket_ids in chunks
            )

    def reduce_partition(batches: Batches, groups: int) -> Batches:
        for chunks in _unpack_records(batches, dtype, groups):
            for records in _iter_buckets(chunks, combiner):
                yield from reducer(records).select(columns).to_batches()
        release_unused_memory()

    packed = rows.mapInArrow(
        partial(map_partition, groups=groups), _PACKED_SCHEMA
    ).repartition("group")
    while (fan_out := min(ceil(buckets / groups / _BUCKETS_IN_MEMORY), FAN_OUT)) > 1:
        split_fn = partial(split_groups, groups=groups, target_groups=groups * fan_out)
        packed = packed.sortWithinPartitions("group").mapInArrow(
            split_fn, _PACKED_SCHEMA
        )
        groups *= fan_out
    return packed.sortWithinPartitions("group").mapInArrow(
        partial(reduce_partition, groups=groups), schema
    )


def _sort_and_group(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    """Sort records by key and return the sort order, sorted records and (key, slice) pairs."""
    packed = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    order, (starts, counts) = packed & 0xFFFFFFFF, find_runs(packed >> 32)
    spans = map(slice, starts.tolist(), (starts + counts).tolist())
    return (
        order,
        records.take(order),
        list(zip((packed[starts] >> 32).tolist(), spans, strict=True)),
    )


def pack_records(
    records: np.ndarray, buckets: np.ndarray, groups: int
) -> pa.RecordBatch:
    """Pack records and their group-local bucket ids into one compressed `value` per `group`."""
    local_buckets, group = np.divmod(buckets.astype(np.int64), groups)
    order, records, spans = _sort_and_group(records, group)
    fields = (records, local_buckets[order].astype("<u4"))
    row_bytes = np.hstack(
        [field.view(np.uint8).reshape(-1, field.itemsize) for field in fields]
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    group_ids = pa.array([group_id for group_id, _ in spans], pa.int64())
    values = pa.array(
        [compress(row_bytes[span].T.ravel()) for _, span in spans], pa.binary()
    )
    return pa.record_batch({"group": group_ids, "value": values})


def _unpack_records(
    batches: Batches, dtype: np.dtype, groups: int
) -> Iterator[Iterator[BucketedRecords]]:
    """Decode each group into batches of (records, bucket ids). Input must be sorted by group."""
    tagged_dtype = np.dtype([("record", dtype), ("within", "<u4")])
    decompressor = zstandard.ZstdDecompressor()

    def decode_group(
        group: int, values: Iterable[tuple[int, bytes]]
    ) -> Iterator[BucketedRecords]:
        columns = (
            np.frombuffer(decompressor.decompress(value), np.uint8)
            for _, value in values
        )
        arrays = (column.reshape(tagged_dtype.itemsize, -1).T for column in columns)
        for row_bytes in coalesce_arrays(
            arrays, _BYTES_PER_BATCH // tagged_dtype.itemsize
        ):
            tagged = np.ascontiguousarray(row_bytes).view(tagged_dtype).ravel()
            yield tagged["record"], tagged["within"].astype(np.int64) * groups + group

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    return (
        decode_group(group, values) for group, values in groupby(rows, itemgetter(0))
    )


def _iter_buckets(
    chunks: Iterator[BucketedRecords],
    combiner: Callable[[np.ndarray], np.ndarray] | None,
) -> Iterator[np.ndarray]:
    buffers = defaultdict(list)
    for chunk in chunks:
        _, records, spans = _sort_and_group(*chunk)
        for bucket, span in spans:
            buffers[bucket].append(records[span])
            if combiner and len(buffers[bucket]) > 1:
                buffers[bucket] = [combiner(np.concatenate(buffers[bucket]))]
    return map(np.concatenate, buffers.values())
