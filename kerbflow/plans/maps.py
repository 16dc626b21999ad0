"""Jobs that build map layers from trips."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from kerbflow.analytics import maps
from kerbflow.operators.polylines import BoundingBox
from kerbflow.plans.warehouse import Warehouse
from kerbflow.sinks.outputs import geojson_coordinates, write_line_layer
from kerbflow.storage import scratch_folder, materialize_with_metrics

SPRING_FAIR = maps.Event(
    begins=datetime(2023, 4, 22, 14),
    ends=datetime(2023, 4, 23),
    grounds=BoundingBox(west=-38.592, south=44.360, east=-38.578, north=44.370),
)


def _write_layer(name: str, lines: DataFrame, output_dir: str | None) -> DataFrame:
    layer = materialize_with_metrics(lines)
    output_dir = output_dir or scratch_folder(lines.sparkSession, "outputs")
    write_line_layer(layer.rows, layer.count, output_dir, name)
    return layer.rows.drop("coordinates")


def street_segment_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count routed trips per street segment and write the result as GeoJSON."""
    segment_load = maps.compute_segment_load(
        Warehouse(spark, data_dir).trips_with_lines(numbered=False)
    )
    geometry = expr("array(array(lon_a, lat_a), array(lon_b, lat_b)) AS coordinates")
    return _write_layer(
        "street_segment_load", segment_load.select("*", geometry), output_dir
    )


def event_routes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    event: maps.Event = SPRING_FAIR,
) -> DataFrame:
    """Find routed trips that intersect an event's area during the event and write GeoJSON."""
    event_trips = maps.find_event_trips(
        Warehouse(spark, data_dir).trips_with_lines(), event
    ).select(
        "provider",
        "trip_id",
        "timestamp_start",
        "relation",
        size("line").alias("vertices"),
        geojson_coordinates("line"),
    )
    return _write_layer("event_routes", event_trips, output_dir)


def straight_line_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize straight trip lines into line counts per 250 m cell."""
    return maps.compute_line_density(Warehouse(spark, data_dir).trips(numbered=False))


def trip_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pick-ups and drop-offs per web map tile at zoom levels 10 to 18, for heat maps."""
    return maps.build_tile_pyramid(Warehouse(spark, data_dir).trips(numbered=False))


def route_ward_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance ridden within each ward, including trips that only pass through."""
    warehouse = Warehouse(spark, data_dir)
    lines = warehouse.trips_with_lines(numbered=False)
    return maps.compute_zone_mileage(lines, warehouse.zones("ward"), "ward")


def simplify_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify route lines with a 50 m tolerance to reduce the size of a map of all trips."""
    return maps.simplify_lines(Warehouse(spark, data_dir).trips_with_lines())
