"""Jobs that build requests for an external router and parse its stored responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from kerbflow.analytics.routing_requests import (
    LOCAL_ROUTER_URL,
    build_request_urls,
    find_unserved_requests,
)
from kerbflow.functions.geo import line_wkt
from kerbflow.plans.warehouse import Warehouse
from kerbflow.sources.router_replies import get_latest_route_details, get_latest_tracks


def route_requests(
    spark: SparkSession,
    data_dir: str,
    base_url: str = LOCAL_ROUTER_URL,
    profile: str = "car",
) -> DataFrame:
    """Build the router request URLs for each trip's route details and track."""
    return build_request_urls(Warehouse(spark, data_dir).trips(), base_url, profile)


def route_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract road distance (metres) and travel time (ms) from the latest JSON responses."""
    return get_latest_route_details(Warehouse(spark, data_dir).responses())


def route_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract track points from the latest GPX responses, in document order."""
    tracks = get_latest_tracks(Warehouse(spark, data_dir).responses())
    points = tracks.select("response_id", posexplode("line").alias("pos", "point"))
    return points.select("response_id", "pos", "point.lat", "point.lon")


def route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's route geometry as WKT, for loading into a spatial database."""
    lines = Warehouse(spark, data_dir).trips_with_lines()
    return lines.select(
        "provider",
        "trip_id",
        size("line").alias("vertices"),
        line_wkt(col("line")).alias("wkt"),
    )


def route_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct routes still to be fetched, so successful requests are not repeated."""
    warehouse = Warehouse(spark, data_dir)
    return find_unserved_requests(
        warehouse.trips(numbered=False), warehouse.responses()
    )
