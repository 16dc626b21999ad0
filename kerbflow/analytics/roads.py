"""Routing on a road graph, as an alternative to an external router."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from kerbflow.functions.clock import DAY_MS, millis_to_date, hour_of_day, period_index
from kerbflow.operators.components import relabel, strong_components
from kerbflow.operators.landmarks import BEARINGS, select_landmark_nodes
from kerbflow.operators.lookup import salted_join
from kerbflow.operators.moves import from_endpoints, to_endpoints
from kerbflow.operators.nearest import nearest_site
from kerbflow.operators.paths import CELL_NODES, CellGraph, best_paths
from kerbflow.operators.polylines import segments_of
from kerbflow.operators.ranking import first_per_group
from kerbflow.session import run_concurrently
from kerbflow.sources.router_replies import PROFILES
from kerbflow.storage import materialize, materialize_with_metrics

MAX_SNAP_M = 500
_TRIP_KEY = ["provider", "trip_id"]
_ROUTE_KEY = [*_TRIP_KEY, "profile"]
_ENDPOINT_KEY = ["trip_id", "provider", "role"]
NODE_PAIR_KEY = ["profile", "origin", "destination"]


def path_to_edges(path: Column | str) -> Column:
    """Return the (`src`, `dst`) pairs of consecutive nodes on a path."""
    return segments_of(path).cast("array<struct<src: bigint, dst: bigint>>")


def _materialize_endpoints(trips: DataFrame) -> DataFrame:
    return materialize(to_endpoints(trips, _TRIP_KEY, ["lat", "lon"]))


class RoadNetwork:
    """A routable road graph for a set of travel profiles.

    An edge is valid if both its nodes exist, its travel time is positive, and its length is finite
    and non-negative. A profile's nodes are the endpoints of its valid edges.

    `landmarks` is a stored result of `landmark_times`. It prunes searches without affecting routes.
    """

    def __init__(
        self,
        nodes: DataFrame,
        edges: DataFrame,
        profiles: Sequence[str] = PROFILES,
        max_snap_m: float = MAX_SNAP_M,
        cell_nodes: int = CELL_NODES,
        landmarks: DataFrame | None = None,
    ) -> None:
        self.nodes, self.profiles = nodes, list(profiles)
        self._max_snap_m = max_snap_m
        self._cell_nodes = cell_nodes
        self._landmarks = landmarks
        valid_edges = edges.filter(col("profile").isin(self.profiles)).filter(
            "time_ms > 0 AND length_m >= 0 AND length_m < double('inf')"
        )
        for end in ("src", "dst"):
            valid_edges = valid_edges.join(
                nodes.select(col("node_id").alias(end)), end, "left_semi"
            )
        self.edges = materialize_with_metrics(valid_edges)

    @cached_property
    def graph(self) -> CellGraph:
        """The road graph partitioned into cells for routing, built lazily on first access."""
        cell_graph = CellGraph.of(self.nodes, self.edges.rows, self._cell_nodes)
        return replace(cell_graph, landmark_times=self._landmarks)

    def corners(self) -> DataFrame:
        """Return the `node_id`, `lat` and `lon` of the nodes in each `profile`."""
        profile_nodes = self.edges.rows.selectExpr(
            "profile", "explode(array(src, dst)) AS node_id"
        )
        return profile_nodes.distinct().join(self.nodes, "node_id")

    def snap(self, points: DataFrame, key: Sequence[str]) -> DataFrame:
        """Find the nearest in-range `node_id` and its distance `snap_m` per point and profile."""
        node_locations = (
            self.corners().groupBy("profile", "lat", "lon").agg(F.min("node_id"))
        )
        sites = node_locations.toDF("profile", "site_lat", "site_lon", "site_id")
        key = [*key, "profile"]
        nearest = nearest_site(
            self._per_profile(points), sites, key, self._max_snap_m, ["profile"]
        )
        return nearest.selectExpr(*key, "site_id AS node_id", "metres AS snap_m")

    def snap_trips(self, trips: DataFrame) -> DataFrame:
        """Snap both endpoints of every trip, returning nulls for endpoints with no node in range."""
        endpoints = _materialize_endpoints(trips)
        snapped = self._per_profile(endpoints).join(
            self.snap(endpoints, _ENDPOINT_KEY), [*_ENDPOINT_KEY, "profile"], "left"
        )
        return snapped.select(*_ROUTE_KEY, "role", "node_id", "snap_m")

    def between(self, pairs: DataFrame, with_nodes: bool = False) -> DataFrame:
        """Find the best path, if any, for each distinct `profile`, `origin` and `destination`."""
        targets = pairs.selectExpr("profile", "origin AS search", "destination AS node")
        origins = targets.withColumn("node", col("search"))
        paths = best_paths(self.graph, origins, targets, with_nodes)
        return paths.withColumnsRenamed({"search": "origin", "node": "destination"})

    def route(self, trips: DataFrame, with_nodes: bool = False) -> DataFrame:
        """Return `time_ms`, `length_m` and optionally `path` for each routable trip and profile."""
        pairs = self._node_pairs(trips)
        return salted_join(
            pairs, self.between(pairs, with_nodes), NODE_PAIR_KEY, _TRIP_KEY
        )

    def attach_routes(self, trips: DataFrame, with_lines: bool = False) -> DataFrame:
        """Add `route_m`, `time` and optionally `line`, matching the columns from an external router.

        The network must have a single profile. Unroutable trips are retained with nulls.
        """
        pairs = self._node_pairs(trips)
        routes = self.between(pairs, with_lines)
        if with_lines:
            vertex = struct("pos", struct("lon", "lat").alias("vertex"))
            routes = (
                routes.select("*", posexplode("path").alias("pos", "node_id"))
                .join(self.nodes, "node_id")
                .groupBy(*NODE_PAIR_KEY, "time_ms", "length_m")
                .agg(sort_array(collect_list(vertex))["vertex"].alias("line"))
            )
        trip_routes = salted_join(pairs, routes, NODE_PAIR_KEY, _TRIP_KEY).drop(
            *NODE_PAIR_KEY
        )
        return trips.join(trip_routes, _TRIP_KEY, "left").withColumnsRenamed(
            {"length_m": "route_m", "time_ms": "time"}
        )

    def street_load(self, trips: DataFrame) -> DataFrame:
        """Count trips per directed street, with their share of all trips that use any street."""
        pairs = self._node_pairs(trips).filter("origin != destination")
        route_counts = materialize_with_metrics(
            pairs.groupBy(*NODE_PAIR_KEY)
            .count()
            .join(self.between(pairs, with_nodes=True), NODE_PAIR_KEY),
            trips=F.sum("count"),
        )
        return (
            route_counts.rows.select(inline(path_to_edges("path")), "count")
            .groupBy("src", "dst")
            .agg(F.sum("count").alias("trips"))
            .withColumn("share", col("trips") / (route_counts.figures["trips"] or 1))
        )

    def time_to_vehicles(self, observations: DataFrame, hour: int = 12) -> DataFrame:
        """Compute travel time to the nearest vehicle available during `hour`, per UTC date and node.

        The time is null where no available vehicle is reachable.
        """
        available = observations.filter("located AND available").filter(
            hour_of_day("millis") == hour
        )
        locations = available.select(
            period_index("millis", DAY_MS).alias("search"), "lat", "lon"
        )
        vehicle_nodes = materialize(
            self.snap(locations.distinct(), locations.columns)
            .selectExpr("profile", "search", "node_id AS node")
            .distinct()
        )
        days = vehicle_nodes.agg(collect_set("search")).scalar()
        targets = (
            self.corners()
            .withColumn("days", days)
            .selectExpr("profile", "explode(days) AS search", "node_id AS node")
        )
        # Run one multi-source search per day on the reversed graph, starting from all vehicles.
        times = best_paths(self.graph.reversed(), vehicle_nodes, targets)
        return targets.join(times, targets.columns, "left").select(
            "profile",
            millis_to_date(col("search") * DAY_MS).alias("date"),
            col("node").alias("node_id"),
            "time_ms",
        )

    def landmark_times(self) -> DataFrame:
        """Compute travel times from (`from_ms`) and to (`to_ms`) each landmark, per profile and node.

        Times are null where no path exists. Each landmark requires a full graph search in both
        directions, so persist the result and reuse it until the map changes significantly.
        """
        profile_nodes = materialize(self.corners())
        search_id = xxhash64("landmark").alias("search")
        node_landmarks = profile_nodes.withColumn(
            "landmark", explode(lit(list(BEARINGS)))
        )
        origins, targets = (
            df.select("profile", search_id, col("node_id").alias("node"), "landmark")
            for df in (select_landmark_nodes(profile_nodes), node_landmarks)
        )
        graphs = (replace(self.graph, landmark_times=None), self.graph.reversed())
        searches = (partial(best_paths, graph, origins, targets) for graph in graphs)
        results = run_concurrently(profile_nodes.sparkSession, *searches)
        join_key = ["profile", "search", "node"]
        for name, times in zip(("from_ms", "to_ms"), results, strict=True):
            targets = targets.join(
                times.select(*join_key, col("time_ms").alias(name)), join_key, "left"
            )
        return targets.selectExpr(
            "profile", "node AS node_id", "landmark", "from_ms", "to_ms"
        )

    def components(self) -> DataFrame:
        """Return each node's strongly connected component, per profile."""
        all_nodes = materialize(
            self._per_profile(self.nodes).select(
                "profile", "node_id", monotonically_increasing_id().alias("label")
            )
        )
        edges = self.edges.rows
        for end, name in (("src", "a"), ("dst", "b")):
            edges = edges.join(all_nodes.toDF("profile", end, name), ["profile", end])
        labels = strong_components(materialize(edges.select("a", "b")))
        members = materialize(relabel(all_nodes, "label", labels))
        component_sizes = members.groupBy("profile", "label").agg(
            F.min("node_id").alias("component"), count("*").alias("nodes")
        )
        largest = first_per_group(
            component_sizes, ["profile"], [desc("nodes"), "component"]
        )
        return (
            members.join(component_sizes, ["profile", "label"])
            .join(largest.selectExpr("profile", "component AS main"), "profile")
            .selectExpr(
                "profile",
                "node_id",
                "component",
                "nodes",
                "component = main AS is_main",
            )
        )

    def _per_profile(self, df: DataFrame) -> DataFrame:
        return df.withColumn("profile", explode(lit(self.profiles)))

    def _node_pairs(self, trips: DataFrame) -> DataFrame:
        """Snap trips to `origin` and `destination` nodes while partitioning the graph concurrently."""

        def snap_endpoints() -> DataFrame:
            snapped = self.snap(_materialize_endpoints(trips), _ENDPOINT_KEY).drop(
                "snap_m"
            )
            renames = {"node_id_start": "origin", "node_id_end": "destination"}
            return materialize(
                from_endpoints(snapped, _ROUTE_KEY).dropna().withColumnsRenamed(renames)
            )

        return run_concurrently(trips.sparkSession, snap_endpoints, lambda: self.graph)[
            0
        ]
