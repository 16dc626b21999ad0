"""Skew-resistant window operations that avoid processing a key's whole history in one task.

One id can represent thousands of unregistered vehicles and account for a large share of all rows.
Each history is therefore partitioned into blocks: UTC days, with skewed days split into ranges. A
first window processes each block independently. A second combines only the rows at block
boundaries, which is two rows per block for each key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbflow.functions.clock import DAY_MS, period_index
from kerbflow.functions.evaluation import evaluate_once
from kerbflow.operators.sizing import input_bytes, is_small, with_join_hint
from kerbflow.storage import materialize_with_metrics

# Lower and upper bounds on the per-block row limit, which is one row per kilobyte of input.
BLOCK_ROWS = (100_000, 4_000_000)
_SAMPLES_PER_BLOCK = 32
_MAX_BROADCAST_BOUNDARIES = 4_000_000


@dataclass(frozen=True)
class Timeline:
    """The partition keys and ordering columns that define a history.

    `time` holds epoch milliseconds. `tiebreak` orders rows with equal timestamps and is needed only
    if a key can have such rows.
    """

    keys: tuple[str, ...]
    time: str = "millis"
    tiebreak: str | None = None

    @property
    def order(self) -> tuple[str, ...]:
        """The ordering columns."""
        return (self.time, self.tiebreak) if self.tiebreak else (self.time,)

    def window(self, partition_col: Column | str) -> WindowSpec:
        """Return an ordered window partitioned by the keys and `partition_col`."""
        return Window.partitionBy(*reversed(self.keys), partition_col).orderBy(
            *self.order
        )


def _with_blocks(rows: DataFrame, timeline: Timeline) -> DataFrame:
    if "block" in rows.columns:
        return rows
    return rows.withColumn("block", period_index(timeline.time, DAY_MS))


def split_skewed_days(
    rows: DataFrame, timeline: Timeline, block_rows: int | None = None
) -> DataFrame:
    """Add a `block` column, splitting days with more than `block_rows` rows per key into ranges.

    Range boundaries come from a small sample, which costs an extra scan of the key and order
    columns. They affect only load balancing, never the results. Without this step, blocks are days.
    """
    by_day = _with_blocks(rows, timeline)
    if block_rows is None and is_small(rows):
        return by_day
    block_rows = block_rows or min(
        max(input_bytes(rows) // 1000, BLOCK_ROWS[0]), BLOCK_ROWS[1]
    )
    stride = max(block_rows // _SAMPLES_PER_BLOCK, 1)
    day_keys = [*timeline.keys, "block"]
    sort_key = struct(*timeline.order)
    boundaries = materialize_with_metrics(
        by_day.filter(xxhash64(*timeline.keys, *timeline.order) % stride == 0)
        .withColumn("_sample_no", row_number().over(timeline.window("block")))
        .filter(col("_sample_no") % (block_rows // stride) == 0)
        .groupBy(*day_keys)
        .agg(sort_array(collect_list(sort_key)).alias("_cuts")),
        total=F.sum(size("_cuts")),
        most=F.max(size("_cuts")),
    )
    if not boundaries.count:
        return by_day
    lookup = with_join_hint(
        boundaries.rows, boundaries.figures["total"], _MAX_BROADCAST_BOUNDARIES
    )
    bucketed = by_day.join(lookup, day_keys, "left").withColumn("_passed", lit(0))
    # Binary search for the number of boundaries at or before each row, one bit per step.
    for bit in reversed(range(boundaries.figures["most"].bit_length())):
        probe = col("_passed") + 2**bit
        is_at_or_after = get("_cuts", probe - 1) <= sort_key
        bucketed = bucketed.withColumn(
            "_passed", when(is_at_or_after, probe).otherwise(col("_passed"))
        )
    block_id = evaluate_once(shiftleft("block", 32) + col("_passed"))
    return bucketed.withColumn("block", block_id).drop("_cuts", "_passed")


def with_neighbours(
    rows: DataFrame,
    timeline: Timeline,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Add lag (`prev_X`) and lead (`next_X`) values for the time column and the named columns.

    They are null at the ends of a history. `keep` filters the result. Pass it here if it is highly
    selective, so the few matching rows are simply shuffled along with the block boundary rows.
    """
    previous = [timeline.time, *previous]
    following = [timeline.time, *following]
    if keep is None:
        return _with_all_neighbours(
            _with_blocks(rows, timeline), timeline, previous, following
        )
    is_first = col(f"prev_{timeline.time}").isNull()
    is_last = col(f"next_{timeline.time}").isNull()
    block_window = timeline.window("block")
    boundary_window = timeline.window(when(~is_first & ~is_last, col("block")))

    in_block_cols, cross_block_cols = {}, {}
    for prefix, names, offset_fn, is_boundary in (
        ("prev", previous, lag, is_first),
        ("next", following, lead, is_last),
    ):
        for name in names:
            column = f"{prefix}_{name}"
            in_block_cols[column] = offset_fn(name).over(block_window)
            cross_block_cols[column] = when(
                is_boundary, offset_fn(name).over(boundary_window)
            ).otherwise(col(column))
    return (
        _with_blocks(rows, timeline)
        .withColumns(in_block_cols)
        .filter(is_first | is_last | keep)
        .withColumns(cross_block_cols)
        .filter(keep)
    )


def _with_all_neighbours(
    rows: DataFrame,
    timeline: Timeline,
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    """Add lag and lead columns to every row, shuffling the full data only once.

    Neighbours across block boundaries are computed separately and joined back to each block.
    """
    block_keys = [*reversed(timeline.keys), "block"]
    # The join would otherwise add this filter to one side only, preventing shuffle reuse.
    blocks = rows.filter(reduce(and_, map(isnotnull, timeline.keys))).repartition(
        *block_keys
    )

    def to_sortable_struct(names: Sequence[str]) -> Column:
        return struct(*dict.fromkeys([*timeline.order, *names]))

    key_window = Window.partitionBy(*timeline.keys).orderBy("block")
    block_window = timeline.window("block")
    block_neighbours = blocks.groupBy(*block_keys).agg(
        lag(F.max(to_sortable_struct(previous))).over(key_window).alias("_prev"),
        lead(F.min(to_sortable_struct(following))).over(key_window).alias("_next"),
    )
    in_block_cols, cross_block_cols = {}, {}
    for prefix, names, offset_fn in (
        ("prev", previous, lag),
        ("next", following, lead),
    ):
        is_boundary = isnull(f"{prefix}_{timeline.time}")
        for name in names:
            column = f"{prefix}_{name}"
            in_block_cols[column] = offset_fn(name).over(block_window)
            cross_block_cols[column] = when(
                is_boundary, col(f"_{prefix}.{name}")
            ).otherwise(col(column))
    joined = blocks.withColumns(in_block_cols).join(
        block_neighbours, block_keys, "left"
    )
    return joined.withColumns(cross_block_cols).select(*rows.columns, *cross_block_cols)


def collapse_runs(
    rows: DataFrame,
    timeline: Timeline,
    *,
    until: str,
    same: Sequence[str] = (),
    max_gap_ms: int | None = None,
    opens_run: Column | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge each maximal run of consecutive rows into one row (gaps and islands).

    A row spans from its time to `until`. It extends the previous run if the `same` columns match,
    the gap is at most `max_gap_ms`, and `opens_run` is false. The merged row is the run's first
    row, with the last row's `until` and the totals of the `sums` columns, which must be non-null.
    """
    break_conditions = [~col(name).eqNullSafe(col(f"_prev_{name}")) for name in same]
    if max_gap_ms is not None:
        break_conditions.append(col(timeline.time) - col(f"_prev_{until}") > max_gap_ms)
    is_first = col(f"_prev_{until}").isNull()
    # `_opens` marks confirmed run starts. A partition's first row is a provisional run start.
    starts_run = col("_opens") | (~is_first & reduce(or_, break_conditions, lit(False)))
    window = timeline.window("_part")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_cols = {
        "_is_last": lead(until).over(window).isNull(),
        **{f"_prev_{name}": lag(name).over(window) for name in (until, *same)},
        **{f"_through_{name}": F.sum(name).over(cumulative_window) for name in sums},
    }

    blocks = _with_blocks(rows, timeline)
    runs = blocks.withColumn("_opens", lit(False) if opens_run is None else opens_run)
    # Merge within each block first, then merge each key's boundary runs in one extra partition.
    for partition_col in (col("block"), when(~col("_at_seam"), col("block"))):
        flagged = (
            runs.withColumn("_part", partition_col)
            .withColumns(window_cols)
            .withColumns(
                {
                    "_opens": starts_run,
                    "_is_first": is_first,
                    "_leads": starts_run | is_first,
                }
            )
        )
        runs = _aggregate_runs(flagged, window, until, sums)
    return runs.select(*blocks.columns)


def _aggregate_runs(
    flagged: DataFrame, window: WindowSpec, until: str, sums: Sequence[str]
) -> DataFrame:
    """Return the first row of each run, updated with the run's end time and totals.

    These come from the next run's first row or the partition's last row, so no others are needed.
    """
    is_run_start = col("_leads")
    previous_run_cols = {
        "_until": when(is_run_start, col(f"_prev_{until}")).otherwise(col(until)),
        **{
            f"_upto_{name}": expr(f"_through_{name} - IF(_leads, {name}, 0)")
            for name in sums
        },
    }
    run_cols = {
        until: coalesce(lead("_until").over(window), until),
        "_at_seam": col("_is_first") | ~lead(is_run_start, default=False).over(window),
    }
    for name in sums:
        total_at_end = coalesce(lead(f"_upto_{name}").over(window), f"_through_{name}")
        run_cols[name] = total_at_end - col(f"_upto_{name}")
    return (
        flagged.filter(is_run_start | col("_is_last"))
        .withColumns(previous_run_cols)
        .withColumns(run_cols)
        .filter(is_run_start)
    )


def with_running_total(
    rows: DataFrame, timeline: Timeline, value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of `value` per key, up to and including the current row."""
    blocks = _with_blocks(rows, timeline)
    cumulative_sum = F.sum("_sum").over(
        Window.partitionBy(*timeline.keys).orderBy("block")
    )
    block_offsets = (
        blocks.groupBy(*timeline.keys, "block")
        .agg(F.sum(value).alias("_sum"))
        .select(
            *timeline.keys, "block", (cumulative_sum - col("_sum")).alias("_before")
        )
    )
    return (
        blocks.withColumn(name, F.sum(value).over(timeline.window("block")))
        .join(block_offsets, [*timeline.keys, "block"])
        .withColumn(name, col(name) + col("_before"))
        .drop("_before")
    )
