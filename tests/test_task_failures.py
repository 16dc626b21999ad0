"""Test that retrying partially completed tasks neither drops nor duplicates rows."""

from pyspark.sql import functions as F
from kerbflow.operators.ranking import number_rows
from kerbflow.storage import materialize_with_metrics
from tests.support import fail_first_attempt, collect_sorted


def test_materialize_metrics_count_each_row_once_after_retry(spark):
    table = materialize_with_metrics(
        fail_first_attempt(spark.range(0, 60_000, 1, 2)), total=F.sum("id")
    )
    assert table.count == table.rows.count() == 60_000
    assert table.figures["total"] == sum(range(60_000))


def test_row_numbers_are_contiguous_after_retry(spark):
    df = fail_first_attempt(
        spark.range(0, 3_000, 1, 2).selectExpr("id % 2 AS key", "id")
    )
    numbered_df = number_rows(df, "key", ["id"], "number")
    assert collect_sorted(numbered_df, "id", "number") == [
        (n, n // 2 + 1) for n in range(3_000)
    ]
