"""Detect stockouts: periods in which a provider had no available vehicle in a neighbourhood.

Empty polls are never enumerated. A stockout is the gap between two consecutive markers on a
neighbourhood's timeline, where a marker is a poll that found a vehicle there or a break in polling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from kerbflow.functions.clock import MINUTE_MS, millis_to_timestamp
from kerbflow.operators.ranking import number_rows
from kerbflow.operators.timelines import Timeline, with_neighbours
from kerbflow.storage import materialize

MAX_POLL_GAP_MS = 15 * MINUTE_MS
_POLL_TIMELINE = Timeline(("provider",))
_MARKER_TIMELINE = Timeline(("provider", "neghbor"), "millis", "side")


def find_stockouts(
    observations: DataFrame,
    neighbourhoods: DataFrame,
    max_gap_ms: int = MAX_POLL_GAP_MS,
) -> DataFrame:
    """Return each maximal run of a provider's polls with no available vehicle in a `neghbor`.

    `observations` must include their neighbourhood, and `neighbourhoods` lists all of them, served
    or not. A polling gap over `max_gap_ms` ends a run and leaves its `restocked_at` null.
    """
    supplied_in = when(col("available"), col("neghbor")).alias("neghbor")
    supply = materialize(
        observations.select("provider", "millis", supplied_in).distinct()
    )
    poll_times = with_neighbours(
        supply.select("provider", "millis").distinct(), _POLL_TIMELINE
    )
    polls = number_rows(poll_times, "provider", ["millis"], "poll_no")

    starts_session = ~(col("millis") - col("prev_millis") <= max_gap_ms).eqNullSafe(
        True
    )
    sides = array_compact(
        array(when(starts_session, -1), when(isnull("next_millis"), 1))
    )
    session_boundaries = (
        polls.withColumn("side", explode(sides))
        .withColumn("neghbor", neighbourhoods.agg(collect_set("neghbor")).scalar())
        .withColumn("neghbor", explode("neghbor"))
    )
    in_stock = (
        supply.dropna().join(polls, ["provider", "millis"]).withColumn("side", lit(0))
    )
    markers = in_stock.unionByName(session_boundaries).select(
        *_MARKER_TIMELINE.keys,
        *_MARKER_TIMELINE.order,
        _nearest_poll(-1, "prev_millis").alias("before"),
        _nearest_poll(1, "next_millis").alias("after"),
    )
    empty_poll_count = col("before.poll_no") - col("prev_after.poll_no") + 1
    return with_neighbours(
        markers, _MARKER_TIMELINE, ["after"], keep=empty_poll_count > 0
    ).select(
        *_MARKER_TIMELINE.keys,
        millis_to_timestamp("prev_after.millis").alias("first_poll"),
        millis_to_timestamp("before.millis").alias("last_poll"),
        empty_poll_count.alias("polls"),
        when(col("side") == 0, millis_to_timestamp("millis")).alias("restocked_at"),
    )


def _nearest_poll(direction: int, adjacent_millis_col: str) -> Column:
    """Return the nearest poll before (`direction` -1) or after (1) a marker.

    A marker's `side` places it just before (-1), at (0) or just after (1) its own poll.
    """
    current = struct("poll_no", "millis")
    poll_no = (col("poll_no") + direction).alias("poll_no")
    adjacent = struct(poll_no, col(adjacent_millis_col).alias("millis"))
    return when(col("side") == -direction, current).otherwise(adjacent)
