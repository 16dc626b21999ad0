"""Compute the minimum fleet needed to serve a day's rides, and assign rides to vehicles.

As in Vazifeh et al., "Addressing the minimum fleet problem in on-demand urban mobility" (2018),
each link from the end of one ride to the start of another saves a vehicle. A maximum bipartite
matching of ends to starts therefore minimizes the number of duties.

Each task solves the matching exactly for a bounded number of ends and starts. Larger days are
partitioned into spatial strips, then repartitioned along another direction, keeping existing links
intact, and matched again. This never increases the vehicle count, and repeats until convergence.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from math import cos, pi, sin, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from kerbflow.functions.clock import millis_to_date
from kerbflow.functions.geo import MEAN_EARTH_RADIUS_M
from kerbflow.operators.moves import ROLES
from kerbflow.operators.ranking import number_rows
from kerbflow.operators.sizing import with_join_hint
from kerbflow.storage import keeps_only_result, materialize, materialize_with_metrics

MAX_WALK_M = 500.0
LINKS_PER_TASK = 40_000
# Early stopping: a day converges after `_PATIENCE` consecutive iterations that each reduce its
# vehicle count by no more than the fraction `_LEAST_GAIN`.
_PATIENCE, _LEAST_GAIN = 3, 0.001
_GOLDEN_ANGLE = pi * (3 - sqrt(5))
_ENDS_PER_BLOCK = 128
_DAY_KEY = ["provider", "date"]


@keeps_only_result
def fewest_duties(
    rides: DataFrame, walk_m: float = MAX_WALK_M, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Assign each numbered ride a `duty` and zero-based `pos`, per provider and start `date`.

    A ride can follow another that ended by its start time and within `walk_m` of its start point.
    A duty's id is the trip id of its first ride. The result is optimal for days whose ends and
    starts fit in a single task.
    """
    dated_rides = materialize(rides.withColumn("date", millis_to_date("millis_start")))

    def select_endpoints(role: str) -> DataFrame:
        fields = (
            col(f"{name}_{role}").alias(name) for name in ("millis", "lat", "lon")
        )
        return dated_rides.select(*_DAY_KEY, struct("trip_id", *fields).alias(role))

    def match_group(strip: pa.Table) -> pa.Table:
        return _match_strip(strip, walk_m)

    # A link is either an end matched to the start that follows it, or an unmatched end or start.
    links = select_endpoints("start").unionByName(
        select_endpoints("end"), allowMissingColumns=True
    )
    converged_links = []
    large_days = (
        dated_rides.groupBy(*_DAY_KEY).count().filter(2 * col("count") > links_per_task)
    )
    active_days = materialize_with_metrics(
        large_days.selectExpr(*_DAY_KEY, "count AS vehicles", "0 AS idle_cuts")
    )
    for iteration in count():
        strips = links.withColumn("strip", lit(0))
        if active_days.count:
            strips = _assign_strips(links, iteration * _GOLDEN_ANGLE, links_per_task)
        links = materialize(
            strips.groupBy(*_DAY_KEY, "strip").applyInArrow(match_group, links.schema)
        )
        if active_days.count:
            active_days = materialize_with_metrics(
                _filter_improving_days(active_days.rows, links)
            )
        hinted_active_days = with_join_hint(active_days.rows, active_days.count)
        converged_links.append(links.join(hinted_active_days, _DAY_KEY, "anti"))
        if not active_days.count:
            break
        links = links.join(hinted_active_days, _DAY_KEY, "semi")
    return _resolve_duty_roots(reduce(DataFrame.union, converged_links))


def _assign_strips(links: DataFrame, angle: float, strip_size: int) -> DataFrame:
    """Order each day's links along `angle` and bucket them into strips of `strip_size` links."""
    endpoint = coalesce(*ROLES)
    projection = endpoint["lat"] * sin(angle) + endpoint["lon"] * cos(angle)
    keyed = links.withColumn("day", concat_ws("/", *_DAY_KEY))
    numbered = number_rows(
        keyed, "day", [projection, "start.trip_id", "end.trip_id"], "place"
    )
    return numbered.select(
        *links.columns, expr(f"(place - 1) div {strip_size:d} AS strip")
    )


def _filter_improving_days(days: DataFrame, links: DataFrame) -> DataFrame:
    has_improved = col("count") < (1 - _LEAST_GAIN) * col("vehicles")
    stalled_iterations = (
        when(has_improved, 0).otherwise(col("idle_cuts") + 1).alias("idle_cuts")
    )
    vehicle_counts = (
        links.filter(isnull("end")).groupBy(*_DAY_KEY).count().join(days, _DAY_KEY)
    )
    updated_days = vehicle_counts.select(
        *_DAY_KEY, col("count").alias("vehicles"), stalled_iterations
    )
    return updated_days.filter(col("idle_cuts") < _PATIENCE)


def _resolve_duty_roots(links: DataFrame) -> DataFrame:
    """Resolve each ride to the first in its duty by pointer jumping, doubling the hops per pass."""
    rides = links.filter(isnotnull("start")).selectExpr(
        *("provider", "start.trip_id", "date"),
        "coalesce(end.trip_id, start.trip_id) AS duty",
        "int(end IS NOT NULL) AS pos",
    )
    while True:
        ancestors = rides.selectExpr(
            "provider", "trip_id AS duty", "duty AS first", "pos AS steps"
        )
        joined = materialize_with_metrics(
            rides.join(ancestors, ["provider", "duty"]), further=F.max("steps")
        )
        rides = joined.rows.selectExpr(
            *rides.columns[:3], "first AS duty", "pos + steps AS pos"
        )
        if not joined.figures["further"]:
            return rides


def _match_strip(links: pa.Table, walk_m: float) -> pa.Table:
    """Rematch a strip's ends and starts into the minimum number of links."""
    sort_keys = [("millis", "ascending"), ("trip_id", "ascending")]
    sides = (links[role].combine_chunks().drop_null() for role in ROLES)
    starts, ends = (side.take(pc.sort_indices(side, sort_keys)) for side in sides)
    predecessors = find_maximum_matching(
        list(_iter_successor_bitsets(ends, starts, walk_m)), len(starts)
    )
    unmatched_ends = sorted(set(range(len(ends))) - set(predecessors))
    key_columns = {
        name: pa.repeat(links[name][0], len(starts) + len(unmatched_ends))
        for name in _DAY_KEY
    }
    padded_starts = pa.concat_arrays(
        [starts, pa.nulls(len(unmatched_ends), starts.type)]
    )
    return pa.table(
        key_columns
        | {
            "start": padded_starts,
            "end": ends.take(pa.array(predecessors + unmatched_ends, "int64")),
        }
    )


def _iter_successor_bitsets(
    ends: pa.StructArray, starts: pa.StructArray, walk_m: float
) -> Iterator[int]:
    """Yield, for each end, an integer bitset of the starts that can follow it."""

    def to_unit_vectors(points: pa.StructArray) -> np.ndarray:
        lat, lon = (
            np.radians(points.field(name).to_numpy()) for name in ("lat", "lon")
        )
        return np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    end_xyz = to_unit_vectors(ends)
    start_xyz = to_unit_vectors(starts)
    max_chord = 2 * sin(walk_m / MEAN_EARTH_RADIUS_M / 2)
    first_eligible = np.searchsorted(
        starts.field("millis"), ends.field("millis")
    ).tolist()
    for offset in range(0, len(ends), _ENDS_PER_BLOCK):
        deltas = (
            end_xyz[axis, offset : offset + _ENDS_PER_BLOCK, None] - start_xyz[axis]
            for axis in range(3)
        )
        in_range = np.packbits(
            sum(delta * delta for delta in deltas) <= max_chord**2,
            axis=1,
            bitorder="little",
        )
        for end, bits in enumerate(in_range, start=offset):
            yield int.from_bytes(bits, "little") >> first_eligible[
                end
            ] << first_eligible[end]


def find_maximum_matching(
    successor_bitsets: list[int], num_starts: int
) -> list[int | None]:
    """Return the index of the end matched to each start, or None, in a maximum matching.

    Each pass searches for an augmenting path from every unmatched end, visiting each start at most
    once. Later ends are matched first and prefer earlier starts, so the remaining unmatched ones
    are the easiest to match elsewhere.
    """
    predecessors, free_starts = [None] * num_starts, (1 << num_starts) - 1

    def augment(root: int) -> bool:
        nonlocal free_starts, unvisited
        path = []
        while True:
            successors = successor_bitsets[predecessors[path[-1]] if path else root]
            if candidates := successors & free_starts or successors & unvisited:
                lowest_bit = candidates & -candidates
                unvisited &= ~lowest_bit
                path.append(lowest_bit.bit_length() - 1)
                if lowest_bit & free_starts:
                    break
            elif path:
                path.pop()
            else:
                return False
        free_starts, end = free_starts ^ lowest_bit, root
        for start in path:
            predecessors[start], end = end, predecessors[start]
        return True

    unmatched, previous_unmatched = list(reversed(range(len(successor_bitsets)))), None
    while unmatched != previous_unmatched:
        unvisited, previous_unmatched = (1 << num_starts) - 1, unmatched
        unmatched = [end for end in previous_unmatched if not augment(end)]
    return predecessors
