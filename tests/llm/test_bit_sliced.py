"""Tests for bit-sliced top-k search against a brute-force reference."""

import math
import random

import duckdb
import pytest
from pyspark.sql.functions import lit

from kerbflow.llm import queries
from kerbflow.llm.bit_sliced import build_index, quantise_vectors
from tests.support import assert_same_rows, make_df, collect_sorted


def make_quantised_vectors(spark, rows):
    df = make_df(spark, rows, "vec_id bigint, embedding array<double>")
    return quantise_vectors(
        df.withColumns({name: lit("x") for name in ("vector", "block")}), 256
    )


def reference_top_k(rows: list[tuple], k: int) -> list[tuple]:
    quantised = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    results = []
    for query_id, query in dict(quantised).items():
        scores = sorted(
            (-sum(map(math.prod, zip(query, v))), n)
            for n, v in quantised
            if n != query_id
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("k", "block_rows", "min_tiles"), [(5, 70, None), (5, 30, 4), (400, 1000, None)]
)
def test_top_k_matches_brute_force(spark, k, block_rows, min_tiles):
    rng = random.Random(1)
    vectors = [[rng.gauss(0, 0.3) for _ in range(9)] for _ in range(150)]
    vectors += [vectors[0]] * 80 + [[0.0] * 9, [], [-0.5], [1e6, -3e6, 2.0], [0.1] * 12]
    vectors += [[1e7, 0.0], [1e7, 1.0], [0.0, 0.0, 0.0, 1e14]]
    rng.shuffle(vectors)
    rows = [*enumerate(vectors, -20), (3, vectors[23])]
    invalid_vectors = [None, [0.1, None], [math.nan], [math.inf], [-math.inf]]
    df = make_quantised_vectors(
        spark, [*rows, *enumerate(invalid_vectors, 1000), (None, [1.0])]
    )
    result_df = build_index(df, block_rows).top_k(
        df, k, batch_queries=100, min_tiles=min_tiles
    )
    assert collect_sorted(result_df) == reference_top_k(rows, k)


def test_raises_only_on_64_bit_overflow(spark):
    rows = [(0, [3e16, 0.0]), (1, [-3e16, 0.0]), (2, [0.004, 1.0])]
    index = build_index(make_quantised_vectors(spark, rows))
    assert collect_sorted(
        index.top_k(make_quantised_vectors(spark, rows), 1)
    ) == reference_top_k(rows, 1)
    with pytest.raises(Exception, match="doesn't fit in 64 bits"):
        index.top_k(make_quantised_vectors(spark, rows), 2).collect()
    with pytest.raises(Exception, match="too large"):
        make_quantised_vectors(spark, [(0, [1e30])]).collect()


@pytest.mark.parametrize("rows", [[], [(0, [0.5])]])
def test_top_k_is_empty_without_candidates(spark, rows):
    assert (
        build_index(make_quantised_vectors(spark, rows))
        .top_k(make_quantised_vectors(spark, [(0, [1.0])]), 5)
        .count()
        == 0
    )


def test_top_k_is_empty_without_queries(spark):
    assert (
        build_index(make_quantised_vectors(spark, [(1, [1.0])]))
        .top_k(make_quantised_vectors(spark, []), 5)
        .count()
        == 0
    )


def test_job_matches_reference_sql(spark, city_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW embeddings AS FROM '{city_dir}/embeddings.parquet'")
    expected = conn.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(queries.nearest_embeddings(spark, city_dir).toArrow(), expected)
