"""Tests that bucketed shuffles preserve records at a cost independent of the bucket count."""

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm.records import (
    FAN_OUT,
    map_reduce_by_bucket,
    make_records,
    pack_records,
)
from tests.support import physical_plan, collect_sorted


@pytest.mark.parametrize("buckets", [2, 40, 500, 5_000, 3_000_000])
def test_map_reduce_preserves_records_with_single_shuffle(spark, buckets):
    dtype = np.dtype([("number", "<i8"), ("digit", "u1")])
    step = max(buckets // 500, 1)

    def map_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            for chunk in (ids[:0], ids):
                records = make_records(
                    dtype, len(chunk), number=chunk, digit=chunk % 10
                )
                yield records, chunk * step % buckets

    def reduce_bucket(records):
        columns = {name: records[name].astype(np.int64) for name in dtype.names}
        return pa.table(
            {"least": np.full(len(records), records["number"].min()), **columns}
        )

    schema = "number bigint, digit bigint, least bigint"
    result_df = map_reduce_by_bucket(
        spark.range(600, numPartitions=2),
        map_batches,
        dtype,
        buckets,
        reduce_bucket,
        schema,
    )
    assert physical_plan(result_df).count("Exchange") == 1
    assert collect_sorted(result_df) == [
        (n, n % 10, n % min(buckets, 500)) for n in range(600)
    ]


def test_skewed_bucket_is_combined_incrementally(spark):
    dtype = np.dtype([("count", "<i8"), ("padding", "u1", (1000,))])

    def map_batches(batches):
        for batch in batches:
            yield make_records(dtype, len(batch), count=1), np.zeros(
                len(batch), np.int64
            )

    def combine(records):
        return make_records(dtype, 1, count=records["count"].sum())

    def reduce_bucket(records):
        return pa.table({"held": [len(records)], "count": [records["count"].sum()]})

    input_df = spark.range(100_000, numPartitions=2)
    result_df = map_reduce_by_bucket(
        input_df,
        map_batches,
        dtype,
        1,
        reduce_bucket,
        "held bigint, count bigint",
        combine,
    )
    assert collect_sorted(result_df) == [(1, 100_000)]


def test_packed_size_is_nearly_independent_of_bucket_count():
    rng, count = np.random.default_rng(1), 2**19
    dtype = np.dtype([("key", "<i8"), ("start", "<u4"), ("hash", "<u8")])
    fields = {"key": np.arange(count) // 200, "start": rng.integers(2**12, size=count)}
    records = make_records(dtype, count, hash=rng.integers(2**63, size=count), **fields)
    few_buckets, many_buckets = (
        pack_records(records, rng.integers(buckets, size=count), min(buckets, FAN_OUT))
        for buckets in (250, 2_000_000)
    )
    assert (
        many_buckets.num_rows < 1.2 * few_buckets.num_rows
        and many_buckets.nbytes < 1.2 * few_buckets.nbytes
    )
