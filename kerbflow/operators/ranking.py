"""Ranking and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from kerbflow.operators.sizing import with_join_hint
from kerbflow.storage import materialize_with_metrics

Order = Sequence[Column | str]


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so a skewed group does not overload one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def first_per_group(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1).drop("rank")


def number_rows(rows: DataFrame, key: str, order: Order, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers per key. `order` must not produce ties.

    A window would sort all rows of a key in one task. Instead, a range sort spreads them across
    partitions, and each partition's local numbering is offset by the preceding partitions' counts.
    """
    indexed = materialize_with_metrics(
        rows.orderBy(key, *order).withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        slices=F.max("_slice") + 1,
        keys=approx_count_distinct(key),
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(key).orderBy("_slice"))
    offsets = (
        indexed.rows.groupBy(key, "_slice")
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(key, "_slice", (cumulative_count - col("_last")).alias("_shift"))
    )
    # The rows are sorted, so each offset corresponds to the start of a partition or a key.
    offset_count = (indexed.figures["slices"] or 0) + 2 * indexed.figures["keys"]
    return indexed.rows.join(
        with_join_hint(offsets, offset_count), [key, "_slice"]
    ).select(*rows.columns, (col("_place") + col("_shift")).alias(output_col))
