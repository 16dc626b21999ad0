"""Pipeline stages from sightings to clean trips, each exposed as a standalone job."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from kerbflow.analytics.audit import StageLog
from kerbflow.analytics.spot_changes import infer_trip_endpoints
from kerbflow.functions.geodesic import with_geodesic
from kerbflow.operators.moves import (
    find_moves,
    flag_movements,
    from_endpoints,
    to_endpoints,
)
from kerbflow.operators.trips import (
    attach_lines,
    attach_routes,
    classify,
    filter_tagged_within_fence,
    measure,
)
from kerbflow.plans.warehouse import Warehouse
from kerbflow.sources.router_replies import ENDPOINT_COLUMNS
from kerbflow.sources.sightings import (
    VEHICLE_KEY,
    drop_numeric_ids,
    is_observation,
    normalize_sightings,
)

TRIP_KEY = ("provider", "trip_id")
_TIMESTAMP_COLUMNS = ("timestamp_start", "timestamp_end")
_BATTERY_COLUMNS = ("battery_start", "battery_end")


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sightings that have a vehicle ID, with normalized time and battery, and quality flags."""
    observations = Warehouse(spark, data_dir).observations()
    return observations.select(
        "sighting_id",
        *VEHICLE_KEY,
        "timestamp",
        "lat",
        "lon",
        "battery_pct",
        "available",
        "located",
    )


def legacy_id_filter(
    spark: SparkSession, data_dir: str, provider: str = "plimsy"
) -> DataFrame:
    """Drop observations with legacy numeric IDs for a provider that changed its ID scheme."""
    filtered = drop_numeric_ids(Warehouse(spark, data_dir).observations(), [provider])
    return filtered.select("sighting_id", *VEHICLE_KEY, "timestamp")


def observation_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each observation with its neighbourhood and ward."""
    warehouse = Warehouse(spark, data_dir)
    tagged = warehouse.zones("neghbor", "ward").tag(warehouse.observations())
    return tagged.select("sighting_id", "neghbor", "ward")


def movement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each observation is the start or end of a move."""
    flagged = flag_movements(Warehouse(spark, data_dir).observations())
    return flagged.select(
        col("seq").alias("sighting_id"), *VEHICLE_KEY, "is_start", "is_end", "role"
    )


def infer_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer all vehicle moves and assign trip IDs per provider."""
    moves = Warehouse(spark, data_dir).moves("battery")
    return moves.select(
        *TRIP_KEY, "bike_id", *_TIMESTAMP_COLUMNS, *ENDPOINT_COLUMNS, *_BATTERY_COLUMNS
    )


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot moves into one row per pick-up and one per drop-off."""
    point_columns = ["timestamp", "lat", "lon"]
    moves = Warehouse(spark, data_dir).moves("seq")
    return to_endpoints(moves, [*TRIP_KEY, "bike_id"], ["seq", *point_columns]).select(
        *TRIP_KEY, "role", col("seq").alias("sighting_id"), "bike_id", *point_columns
    )


def trip_ends_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer pick-ups and drop-offs from positions instead of vehicle IDs, and tag their zones."""
    warehouse = Warehouse(spark, data_dir)
    endpoints = infer_trip_endpoints(normalize_sightings(warehouse.table("sightings")))
    return warehouse.zones("neghbor", "ward").tag(endpoints)


def pivot_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot zone-tagged endpoints into one row per move, with both source sighting IDs."""
    zones = Warehouse(spark, data_dir).zones("neghbor", "ward")
    return from_endpoints(
        zones.tag(trip_endpoints(spark, data_dir)), [*TRIP_KEY, "bike_id"]
    )


def geofence_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which endpoints of each move are in the service area; a trip requires both."""
    moves, geofence = Warehouse(spark, data_dir).moves_and_zones()
    return geofence.tag_ends(moves).selectExpr(
        *TRIP_KEY,
        "inside_start AS start_inside",
        "inside_end AS end_inside",
        "inside_start AND inside_end AS kept",
    )


def classify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's duration, battery levels and type."""
    trips = Warehouse(spark, data_dir).trips()
    return trips.select(
        *TRIP_KEY, "bike_id", "duration_s", "duration_min", *_BATTERY_COLUMNS, "type"
    )


def geodesic_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each move's geodesic distance on the ellipsoid, in metres."""
    moves = with_geodesic(Warehouse(spark, data_dir).moves())
    return moves.select(*TRIP_KEY, col("straight_m").alias("metres"))


def fill_unrouted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance and speed per trip, falling back to the straight line for unrouted trips."""
    warehouse = Warehouse(spark, data_dir)
    routed = attach_routes(warehouse.trips(), warehouse.responses())
    return measure(routed, fill_unrouted=True).select(
        *TRIP_KEY, "basis", "distance", "speed_mph"
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input and output rows per provider for each stage from sightings to routed lines.

    Counts are collected as the stages run. Each move holds both of its endpoints, so the stages
    from endpoints through the geofence filter run in a single pass.
    """
    warehouse = Warehouse(spark, data_dir)
    start_time = time.monotonic()
    sightings = warehouse.table("sightings")
    observations = warehouse.observations()
    by_provider = normalize_sightings(sightings).groupBy("provider")
    input_counts = by_provider.agg(count("*"), count_if(is_observation())).collect()
    log = StageLog([row.provider for row in input_counts])
    elapsed_s = time.monotonic() - start_time
    log.record(
        "sightings", [row[1] for row in input_counts], len(sightings.columns), elapsed_s
    )
    log.record(
        "observations",
        [row[2] for row in input_counts],
        len(observations.columns),
        elapsed_s,
    )

    zones = warehouse.zones("inside", "neghbor", "ward")
    moves = find_moves(observations, ["battery"])
    endpoints = to_endpoints(moves, VEHICLE_KEY, ["timestamp", "lat", "lon", "battery"])
    tagged = zones.tag_ends(moves)
    stages = {
        "endpoints": (2, len(endpoints.columns)),
        "zones": (2, len(zones.tag(endpoints).columns)),
        "moves": (1, len(tagged.columns)),
        "fence": (
            expr("inside_start AND inside_end"),
            len(filter_tagged_within_fence(tagged, zones).columns),
        ),
    }
    trips = classify(filter_tagged_within_fence(log.run(tagged, stages), zones))
    routed = measure(attach_routes(trips, warehouse.responses()))
    routed = log.run(routed, {"routes": (1, len(routed.columns))})
    lines = attach_lines(routed, warehouse.responses())
    log.run(lines.select("provider"), {"lines": (1, len(lines.columns))})
    return log.table(spark).select(
        "provider", "stage_no", "stage", "rows_in", "rows_out"
    )
