"""Goal-directed search (ALT) using travel times to and from landmarks on a graph's boundary.

The time from a landmark, or the negated time to it, gives each node a feasible potential: no edge
increases it by more than the edge's travel time. The potential difference between two nodes is
therefore a lower bound on the time between them (Goldberg and Harrelson, "Computing the shortest
path: A* search meets graph theory", 2005).

A label is pruned if its lower bound exceeds the best known time at every target. Until a search
has reached all its targets, it uses estimated times, and labels that exceed them are only deferred.
Each search's targets are aggregated into one bound per potential, which avoids pairing every label
with every target.
"""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    every,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from kerbflow.operators.ranking import top_per_group
from kerbflow.storage import materialize

# Each landmark's direction from the map centre, as an (east, north) vector.
BEARINGS = {
    "N": (0, 1),
    "NE": (1, 1),
    "E": (1, 0),
    "SE": (1, -1),
    "S": (0, -1),
    "SW": (-1, -1),
    "W": (-1, 0),
    "NW": (-1, 1),
}
# Use several nodes per landmark, since the outermost one is often on a disconnected road.
LANDMARK_NODES = 4
# A target's initial time estimate is this multiple of its lower bound.
_STRETCH = 1.1
_UNREACHABLE_MS = 2**60

_NODE_KEY = ["profile", "node"]
_SEARCH_KEY = ["profile", "search"]
_VISIT_KEY = [*_SEARCH_KEY, "node"]


def select_landmark_nodes(nodes: DataFrame) -> DataFrame:
    """Return the `profile`, `landmark` and `node_id` of the outermost nodes along each bearing."""
    extents = (
        struct(
            lit(name).alias("landmark"),
            (east * col("lon") + north * col("lat")).alias("extent"),
        )
        for name, (east, north) in BEARINGS.items()
    )
    projected = nodes.select("profile", "node_id", inline(array(*extents)))
    order = [desc("extent"), "node_id"]
    outermost = top_per_group(projected, ["profile", "landmark"], order, LANDMARK_NODES)
    return outermost.select("profile", "landmark", "node_id")


def _potential(landmark: str, time: str, sign: int) -> Column:
    min_time = F.min(when(col("landmark") == landmark, col(time)))
    return (sign * coalesce(min_time, lit(_UNREACHABLE_MS))).alias(f"{landmark}_{time}")


def feasible_potentials(times: DataFrame, edges: DataFrame) -> DataFrame | None:
    """Return one column per feasible potential by `profile` and `node`, or None if there are none.

    `times` has `profile`, `node_id`, `landmark`, `from_ms` and `to_ms`, and may come from an older
    map. Each potential is validated against every edge and dropped if any edge violates its bound.
    Closed or slower streets therefore never invalidate a landmark, and new or faster streets never
    cause an optimal path to be missed.
    """
    nodes = edges.selectExpr("profile", "explode(array(src, dst)) AS node").distinct()
    directions = (("from_ms", 1), ("to_ms", -1))
    potentials = materialize(
        nodes.join(times.withColumnRenamed("node_id", "node"), _NODE_KEY, "left")
        .groupBy(*_NODE_KEY)
        .agg(
            *(
                _potential(landmark, *direction)
                for landmark in BEARINGS
                for direction in directions
            )
        )
    )
    names = potentials.drop(*_NODE_KEY).columns
    for end in ("src", "dst"):
        endpoint_potentials = potentials.select(*_NODE_KEY, struct(*names)).toDF(
            "profile", end, f"at_{end}"
        )
        edges = edges.join(endpoint_potentials, ["profile", end])
    violation_exprs = (
        expr(f"count_if(at_dst.{name} - at_src.{name} > time_ms)") for name in names
    )
    violation_counts = edges.agg(*violation_exprs).first()
    feasible = [
        name for name, count in zip(names, violation_counts, strict=True) if not count
    ]
    if feasible != names:
        message = (
            "Only %d of %d landmark times still fit the road graph. Measure them again."
        )
        logging.getLogger(__name__).warning(message, len(feasible), len(names))
    return potentials.select(*_NODE_KEY, *feasible) if feasible else None


@dataclass(frozen=True)
class Course:
    """Node potentials (`heights`) and target potentials (`aims`) with estimated times (`guess`)."""

    heights: DataFrame
    aims: DataFrame

    @classmethod
    def between(
        cls, potentials: DataFrame, origins: DataFrame, targets: DataFrame
    ) -> "Course":
        """Build a `Course` from origins and targets that have `profile`, `search` and `node`."""
        names = potentials.drop(*_NODE_KEY).columns
        max_potentials = struct(*(F.max(name).alias(name) for name in names)).alias(
            "start"
        )
        starts = (
            origins.join(potentials, _NODE_KEY)
            .groupBy(*_SEARCH_KEY)
            .agg(max_potentials)
        )
        lower_bound = greatest(
            lit(0), *(col(name) - col("start")[name] for name in names)
        )
        estimate = (lower_bound * _STRETCH).cast("bigint").alias("guess")
        target_estimates = (
            targets.join(potentials, _NODE_KEY)
            .join(starts, _SEARCH_KEY)
            .select(*_VISIT_KEY, *names, estimate)
        )
        return cls(potentials, materialize(target_estimates))

    def judge(self, candidates: DataFrame, labels: DataFrame) -> DataFrame:
        """Prune `candidates`, a subset of `labels`, and flag those within bounds as `on_course`.

        Labels that can at best tie a target's time are kept, since their path may be shorter.
        """
        names = self.heights.drop(*_NODE_KEY).columns
        target_time = coalesce("time_ms", "guess")
        upper_bounds = struct(
            *(F.max(target_time - col(name)).alias(name) for name in names)
        )
        search_bounds = (
            self.aims.join(labels.select(*_VISIT_KEY, "time_ms"), _VISIT_KEY, "left")
            .groupBy(*_SEARCH_KEY)
            .agg(
                upper_bounds.alias("latest"),
                every(isnotnull("time_ms")).alias("certain"),
            )
        )
        within_bounds = (
            col("time_ms") - col(name) <= col("latest")[name] for name in names
        )
        return (
            candidates.join(self.heights, _NODE_KEY)
            .join(search_bounds, _SEARCH_KEY)
            .withColumn("on_course", reduce(and_, within_bounds))
            .filter("on_course OR NOT certain")
            .select(*candidates.columns, "on_course")
        )

    @staticmethod
    def waiting(flagged: DataFrame) -> DataFrame:
        """Return labels to defer for one iteration. A search with none `on_course` defers none."""
        guided_searches = flagged.filter("on_course").select(*_SEARCH_KEY).distinct()
        return (
            flagged.filter("NOT on_course")
            .join(guided_searches, _SEARCH_KEY, "left_semi")
            .drop("on_course")
        )
