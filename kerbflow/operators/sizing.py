"""Size checks that choose between a cheap plan for small data and a general one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Maximum row count for a broadcast, assuming narrow rows.
BROADCAST_ROWS = 250_000
# Inputs below this size are read by very few tasks, and any single key fits in one task.
SMALL_INPUT_BYTES = 16 * 2**20
# Sorting or grouping rows takes tens of times their file size in memory.
INPUT_BYTES_PER_TASK = 8 * 2**20
# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def with_join_hint(
    rows: DataFrame, estimated_rows: int, limit: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if `estimated_rows`, an upper bound on the size, is within `limit`.

    Otherwise hint a sort-merge join, where adaptive query execution splits skewed keys.
    """
    return broadcast(rows) if estimated_rows <= limit else rows.hint("merge")


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files and tables of `rows` without running a job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(n).computeStats().sizeInBytes())
        for n in range(sources.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the total input size of `rows` is below `SMALL_INPUT_BYTES`."""
    return input_bytes(rows) < SMALL_INPUT_BYTES


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input evenly for expensive per-row work. Large inputs are unchanged."""
    if not is_small(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def task_count(rows: DataFrame) -> int:
    """Return the number of tasks needed to use every core and keep per-task memory bounded."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(rows)
    if size_bytes >= _UNKNOWN_BYTES:
        return max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), cores
        )
    return max(size_bytes // INPUT_BYTES_PER_TASK + 1, cores)
