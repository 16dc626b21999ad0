"""Exact medians of groups that are too large for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, log1p, signum

from kerbflow.operators.sizing import with_join_hint
from kerbflow.storage import materialize_with_metrics

# Buckets are 1/4096 wide on a logarithmic scale.
_BUCKETS_PER_E = 4096


def _bucket(value: Column) -> Column:
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_E)


def _filter_to_median_ranks(counts: DataFrame, order_col: str) -> DataFrame:
    """Keep the rows whose `count` values cover one of the group's median ranks.

    On input, `below` is the number of values in the group that are smaller than all these rows.
    On output, it is the number smaller than each row.
    """
    cumulative_count = col("below") + F.sum("count").over(
        Window.partitionBy("group").orderBy(order_col)
    )
    return counts.withColumn("below", cumulative_count - col("count")).filter(
        "2 * below <= total AND 2 * (below + count) >= total"
    )


def exact_medians(values: DataFrame) -> DataFrame:
    """Compute the exact `median` of `value` per `group`. Values must be finite or null.

    Spark's built-in median collects a whole group in one task. This uses a histogram to locate the
    narrow bucket containing the median, then sorts only that bucket's distinct values. The input
    is scanned twice.
    """
    bucketed = values.dropna(subset="value").withColumn("bucket", _bucket(col("value")))
    histogram = (
        bucketed.groupBy("group", "bucket")
        .count()
        .withColumns(
            {"total": F.sum("count").over(Window.partitionBy("group")), "below": lit(0)}
        )
    )
    rank_offset = F.min("below").over(Window.partitionBy("group")).alias("below")
    median_buckets = materialize_with_metrics(
        _filter_to_median_ranks(histogram, "bucket").select(
            "group", "bucket", "total", rank_offset
        )
    )
    candidates = (
        bucketed.join(
            with_join_hint(median_buckets.rows, median_buckets.count),
            ["group", "bucket"],
        )
        .groupBy("group", "total", "below", "value")
        .count()
    )
    middle_values = _filter_to_median_ranks(candidates, "value")
    return middle_values.groupBy("group").agg(avg("value").alias("median"))
