"""Road graph jobs: routing without an external router, edge load and walking access."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from kerbflow.analytics.map_matching import extract_ride_hops, match_rides
from kerbflow.operators.trips import measure, of_type, select_published_columns
from kerbflow.plans.warehouse import Warehouse
from kerbflow.sources.router_replies import PROFILES
from kerbflow.storage import materialize


def route_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each trip endpoint to the nearest road node for the car, bike and foot profiles."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.roads(*PROFILES).snap_trips(warehouse.trips())


def route_shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the travel time and length of each trip's shortest path by car, bike and foot."""
    warehouse = Warehouse(spark, data_dir)
    routes = warehouse.roads(*PROFILES).route(warehouse.trips())
    return routes.select("provider", "trip_id", "profile", "time_ms", "length_m")


def route_path_geometry(
    spark: SparkSession, data_dir: str, profile: str = "car"
) -> DataFrame:
    """Return the sequence of nodes along each trip's shortest path."""
    warehouse = Warehouse(spark, data_dir)
    network = warehouse.roads(profile)
    return (
        network.route(warehouse.trips(), with_nodes=True)
        .select("provider", "trip_id", posexplode("path").alias("pos", "node_id"))
        .join(network.nodes, "node_id")
        .select("provider", "trip_id", "pos", "node_id", "lat", "lon")
    )


def road_routed_trips(
    spark: SparkSession, data_dir: str, profile: str = "car"
) -> DataFrame:
    """Return clean trips with distance, time and speed from the road graph, not an external router."""
    warehouse = Warehouse(spark, data_dir)
    trips = materialize(warehouse.trips("neghbor", "ward"))
    return select_published_columns(
        measure(warehouse.roads(profile).attach_routes(trips))
    )


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the road graph's connected components, which help explain unroutable trips."""
    return Warehouse(spark, data_dir).roads(*PROFILES).components()


def road_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's travel times to and from eight landmarks.

    When stored alongside the input tables, these guide the shortest-path search.
    """
    return Warehouse(spark, data_dir).roads(*PROFILES).landmark_times()


def road_edge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides routed over each street of the bike network, for lane planning."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.roads("bike").street_load(
        warehouse.trips().filter(of_type("trip"))
    )


def walk_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the walking time from each road node to an available vehicle at noon each day."""
    warehouse = Warehouse(spark, data_dir)
    walk_times = warehouse.roads("foot").time_to_vehicles(warehouse.observations())
    return walk_times.select("date", "node_id", col("time_ms").alias("walk_ms"))


def map_match_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match rides to the bike network for vehicles that stay in the feed while in use."""
    warehouse = Warehouse(spark, data_dir)
    return match_rides(
        extract_ride_hops(warehouse.observations()), warehouse.roads("bike")
    )
