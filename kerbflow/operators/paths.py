"""Distributed shortest-path search over a road graph of any size, for many searches at once.

Paths are ranked by travel time, then by length. Remaining ties are broken by choosing the smallest
predecessor node at each step back from the goal.

The graph is partitioned into cells of nearby nodes. Each iteration expands the searches across the
cells they have just entered, so the number of iterations is roughly the number of cells on a path.
Tasks emit labels only at goals and cell boundaries, only improved labels are propagated, and
finished searches leave the working set. A cell's edges are sent only to the tasks that search it.

An unreachable goal would make its search traverse the whole graph. Such goals are filtered out
first using a condensed graph (`Outline`), in which one edge crosses an entire cell. If the graph
has travel times to and from landmarks, each search is also limited to cells towards its goals.
"""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    expr,
    floor,
    get,
    isnull,
    lit,
    pmod,
    reverse,
    size,
    try_element_at,
    xxhash64,
)

from kerbflow.operators.cell_search import LABEL_SCHEMA, cell_districts, search_cell
from kerbflow.operators.landmarks import Course, feasible_potentials
from kerbflow.operators.ranking import first_per_group, number_rows
from kerbflow.storage import materialize, materialize_with_metrics

CELL_NODES = 4096
SEARCHES_PER_TASK = 256

_SEARCH_KEY = ["profile", "search"]
_VISIT_KEY = [*_SEARCH_KEY, "node"]
_CELL_KEY = ["profile", "cell"]
_COORDINATE_BITS = 22


def _z_order_key() -> Column:
    """Interleave the bits of `_x` and `_y` into a Z-order key that preserves spatial locality."""
    bits = [
        f"shiftleft({axis} & {2**bit}, {bit + shift})"
        for bit in range(_COORDINATE_BITS)
        for shift, axis in enumerate(("_x", "_y"))
    ]
    return expr(" | ".join(bits))


@dataclass(frozen=True)
class CellGraph:
    """A partitioned graph: each `node` has a `cell`, and each edge a `cell` and `next_cell`."""

    nodes: DataFrame
    edges: DataFrame
    cell_nodes: int = CELL_NODES
    landmark_times: DataFrame | None = None

    @classmethod
    def of(
        cls, nodes: DataFrame, edges: DataFrame, cell_nodes: int = CELL_NODES
    ) -> "CellGraph":
        """Partition nodes (`node_id`, `lat`, `lon`) by Z-order into cells of `cell_nodes` nodes.

        Edges have `profile`, `src`, `dst`, a positive `time_ms` and `length_m`.
        """
        grid_cols = {
            axis: pmod(
                floor(col(name) / 360 * 2**_COORDINATE_BITS), 2**_COORDINATE_BITS
            )
            for axis, name in (("_x", "lon"), ("_y", "lat"))
        }
        keyed_nodes = nodes.withColumns(grid_cols).select(
            col("node_id").alias("node"), _z_order_key()
        )
        return cls._cut(keyed_nodes.toDF("node", "z"), edges, cell_nodes)

    @classmethod
    def _cut(cls, nodes: DataFrame, edges: DataFrame, cell_nodes: int) -> "CellGraph":
        numbered = number_rows(
            nodes.withColumn("map", lit(0)), "map", ["z", "node"], "place"
        )
        cells = materialize(
            numbered.selectExpr("node", f"(place - 1) div {cell_nodes:d} AS cell")
        )
        cell_edges = edges.join(cells.toDF("src", "cell"), "src")
        cell_edges = materialize(cell_edges.join(cells.toDF("dst", "next_cell"), "dst"))
        return cls(cells, cell_edges, cell_nodes)

    def reversed(self) -> "CellGraph":
        """Return the graph with every edge reversed and without landmarks."""
        swapped = ("dst AS src", "src AS dst", "next_cell AS cell", "cell AS next_cell")
        edges = self.edges.selectExpr("profile", *swapped, "time_ms", "length_m")
        return CellGraph(self.nodes, edges, self.cell_nodes)

    @cached_property
    def heights(self) -> DataFrame | None:
        """Feasible potentials from the landmark times, if any, validated once for all searches."""
        if self.landmark_times is None:
            return None
        return feasible_potentials(self.landmark_times, self.edges)

    @cached_property
    def outline(self) -> "Outline":
        """The condensed graph of districts and their edges, computed once for all searches."""
        by_cell = self.edges.select(*_CELL_KEY, "src", "dst").repartition(
            _partition_count(self.edges), *_CELL_KEY
        )
        schema = "profile string, node bigint, district bigint"
        districts = materialize(
            by_cell.groupBy(*_CELL_KEY).applyInArrow(cell_districts, schema)
        )
        mapped_edges = _map_nodes_to_districts(
            _map_nodes_to_districts(self.edges, districts, "src"), districts, "dst"
        )
        district_edges = materialize(
            mapped_edges.filter("src != dst").select("profile", "src", "dst").distinct()
        )
        endpoints = district_edges.selectExpr("explode(array(src, dst)) AS node")
        nodes = self.nodes.join(endpoints, "node", "left_semi").toDF("node", "z")
        unit_edges = district_edges.selectExpr("*", "1L AS time_ms", "0D AS length_m")
        return Outline(districts, CellGraph._cut(nodes, unit_edges, self.cell_nodes))


@dataclass(frozen=True)
class Outline:
    """A per-profile mapping from node to `district`, and a condensed `graph` of those districts.

    One node reaches another if and only if its district reaches the other's. Most of a road cell
    is a single district, so one cell of the condensed graph spans thousands of road cells.
    """

    districts: DataFrame
    graph: CellGraph


def _map_nodes_to_districts(
    rows: DataFrame, districts: DataFrame, column: str
) -> DataFrame:
    """Map the nodes in `column` to districts. A node without outgoing edges is its own district."""
    joined = rows.join(
        districts.withColumnRenamed("node", column), ["profile", column], "left"
    )
    return joined.withColumn(column, coalesce("district", column)).select(*rows.columns)


def _partition_count(rows: DataFrame) -> int:
    """Return an explicit shuffle partition count to stop Spark from coalescing partitions.

    Processing a cell costs far more than its size in bytes suggests.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def best_paths(
    graph: CellGraph, origins: DataFrame, goals: DataFrame, with_nodes: bool = False
) -> DataFrame:
    """Return `time_ms` and `length_m` of the best path to each goal from any origin of its search.

    Origins and goals have `profile`, a numeric `search` id and `node`. `with_nodes` adds the node
    sequence as `path`. Unreachable goals are dropped, and every search runs to completion
    regardless of path length.
    """
    requests = materialize(
        origins.select(*_VISIT_KEY, lit(False).alias("is_goal"))
        .unionByName(goals.select(*_VISIT_KEY, lit(True).alias("is_goal")))
        .distinct()
        .join(graph.nodes, "node")
    )
    origins, goals = (
        requests.filter(condition).drop("is_goal")
        for condition in ("NOT is_goal", "is_goal")
    )
    labels = _run_search(graph, origins, goals, with_nodes, scout=True)
    goal_labels = labels.join(goals, _VISIT_KEY, "left_semi").select(
        *_VISIT_KEY, "time_ms", "length_m", "leg"
    )
    return (
        _reconstruct_paths(goal_labels, labels)
        if with_nodes
        else goal_labels.drop("leg")
    )


def _run_search(
    graph: CellGraph, origins: DataFrame, goals: DataFrame, with_legs: bool, scout: bool
) -> DataFrame:
    """Return the final labels of all goals, plus the cell boundary labels if `with_legs` is set."""
    seeds = origins.selectExpr(
        "*", "0L AS time_ms", "0D AS length_m", "array(node) AS leg"
    )
    labels = materialize_with_metrics(
        _best_labels(_cross_cells(graph, seeds, goals, with_legs)),
        fresh=count_if("fresh"),
    )
    finished, heuristic = [], None
    if scout and labels.figures["fresh"]:
        goals = _reachable_goals(graph, origins, goals)
        if graph.heights is not None:
            heuristic = Course.between(graph.heights, origins, goals)
    while labels.figures["fresh"]:
        candidates = _prune_frontier(labels.rows, goals)
        frontier = materialize_with_metrics(
            heuristic.judge(candidates, labels.rows) if heuristic else candidates
        )
        active_searches = frontier.rows.select(*_SEARCH_KEY).distinct()
        final_labels = labels.rows.join(active_searches, _SEARCH_KEY, "left_anti")
        finished.append(
            materialize(
                final_labels
                if with_legs
                else final_labels.join(goals, _VISIT_KEY, "left_semi")
            )
        )
        existing = labels.rows.join(active_searches, _SEARCH_KEY, "left_semi")
        seeds = frontier.rows
        existing = existing.withColumn("fresh", lit(False))
        if heuristic:
            deferred = heuristic.waiting(frontier.rows)
            seeds = seeds.join(deferred, _VISIT_KEY, "left_anti")
            existing = existing.join(deferred, _VISIT_KEY, "left_anti").unionByName(
                deferred
            )
        new_labels = _cross_cells(graph, seeds, goals, with_legs).join(
            origins, _VISIT_KEY, "left_anti"
        )
        merged = _best_labels(existing.unionByName(new_labels))
        stale_tables = (labels, frontier)
        labels = materialize_with_metrics(merged, fresh=count_if("fresh"))
        for table in stale_tables:
            table.release()
    return reduce(DataFrame.unionByName, finished, labels.rows)


def _best_labels(labels: DataFrame) -> DataFrame:
    """Keep each node's best label. Existing labels win ties, so only improvements stay `fresh`."""
    return first_per_group(labels, _VISIT_KEY, ["time_ms", "length_m", "leg", "fresh"])


def _cross_cells(
    graph: CellGraph, seeds: DataFrame, goals: DataFrame, with_legs: bool
) -> DataFrame:
    """Expand seeds within their cells and return the labels. Hot cells are salted across tasks."""
    search_cells = seeds.select(*_CELL_KEY, "search").distinct()
    bucket_counts = search_cells.groupBy(*_CELL_KEY).agg(
        ceil(count("*") / SEARCHES_PER_TASK).alias("lanes")
    )
    requests = (
        seeds.select(
            *_VISIT_KEY, "cell", "time_ms", "length_m", get("leg", 1).alias("previous")
        )
        .unionByName(
            goals.join(search_cells, search_cells.columns, "left_semi"),
            allowMissingColumns=True,
        )
        .join(bucket_counts, _CELL_KEY)
        .withColumn("lane", pmod(xxhash64("search"), col("lanes")))
    )
    cell_edges = graph.edges.join(bucket_counts, _CELL_KEY)
    cell_edges = cell_edges.withColumn("lane", expr("explode(sequence(0, lanes - 1))"))

    def group_by_bucket(rows: DataFrame) -> GroupedData:
        # Both sides derive from `bucket_counts`. Re-aliasing avoids ambiguous column references.
        aliased = rows.toDF(*rows.columns).drop("lanes")
        return aliased.repartition(
            _partition_count(aliased), *_CELL_KEY, "lane"
        ).groupBy(*_CELL_KEY, "lane")

    return (
        group_by_bucket(requests)
        .cogroup(group_by_bucket(cell_edges))
        .applyInArrow(
            lambda cell_requests, edges: search_cell(cell_requests, edges, with_legs),
            LABEL_SCHEMA,
        )
    )


def _prune_frontier(labels: DataFrame, goals: DataFrame) -> DataFrame:
    """Keep the `fresh` labels that could still improve a path to a goal.

    Once a search has reached all its goals, only labels faster than its slowest goal qualify.
    """
    upper_bounds = (
        goals.select(*_VISIT_KEY)
        .join(labels, _VISIT_KEY, "left")
        .groupBy(*_SEARCH_KEY)
        .agg(expr("IF(count(time_ms) = count(*), max(time_ms), NULL) AS horizon"))
    )
    candidates = labels.filter("fresh").join(upper_bounds, _SEARCH_KEY)
    return candidates.filter("horizon IS NULL OR time_ms < horizon").drop("horizon")


def _reachable_goals(
    graph: CellGraph, origins: DataFrame, goals: DataFrame
) -> DataFrame:
    """Return the goals reachable from an origin of their search, using the condensed graph."""
    condensed = graph.outline
    origin_districts = materialize(
        _map_nodes_to_districts(
            origins[_VISIT_KEY], condensed.districts, "node"
        ).distinct()
    )
    goal_districts = goals.withColumn("goal", col("node"))
    goal_districts = materialize(
        _map_nodes_to_districts(goal_districts, condensed.districts, "node")
    )
    sources, targets = (
        materialize(df[_VISIT_KEY].distinct().join(condensed.graph.nodes, "node"))
        for df in (origin_districts, goal_districts)
    )
    reached = _run_search(
        condensed.graph, sources, targets, with_legs=False, scout=False
    )
    reachable = goal_districts.join(
        reached[_VISIT_KEY].union(origin_districts), _VISIT_KEY, "left_semi"
    )
    return materialize(reachable.withColumn("node", col("goal")).select(*goals.columns))


def _reconstruct_paths(goal_labels: DataFrame, labels: DataFrame) -> DataFrame:
    """Build each goal's full `path` by extending its `leg` backwards, one cell at a time.

    Unless it ends at an origin, a leg ends with its cell's entry node and that node's predecessor.
    The entry node's own leg starts with the same two nodes, which serve as the join key.
    """
    entry_legs = labels.selectExpr(
        *_SEARCH_KEY, "node AS entry", "get(leg, 1) AS before", "leg AS onward"
    )
    paths = goal_labels.withColumn("whole", lit(False))
    completed = []
    while True:
        join_cols = {
            "entry": try_element_at("leg", lit(-2)),
            "before": element_at("leg", -1),
        }
        extension = F.slice("onward", lit(3), size("onward"))
        extended = materialize_with_metrics(
            paths.withColumns(join_cols)
            .join(
                entry_legs.filter(size("onward") > 2),
                [*_SEARCH_KEY, "entry", "before"],
                "left",
            )
            .withColumn("whole", isnull("onward"))
            .withColumn("leg", coalesce(concat("leg", extension), "leg"))
            .select(*paths.columns),
            open=count_if(~col("whole")),
        )
        completed.append(extended.rows.filter("whole"))
        if not extended.figures["open"]:
            all_paths = reduce(DataFrame.unionByName, completed)
            return all_paths.withColumn("path", reverse("leg")).drop("leg", "whole")
        paths = extended.rows.filter("NOT whole")
