"""Build and publish the standard trip reports for each provider."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, when
from pyspark.sql.types import StructType

from kerbflow.functions.clock import millis_to_date, millis_to_timestamp
from kerbflow.functions.geo import mercator_x, mercator_y
from kerbflow.operators.moves import ROLES
from kerbflow.operators.trips import of_type, select_published_columns
from kerbflow.session import run_concurrently
from kerbflow.sinks.outputs import WEB_MERCATOR, OutputFolder, geojson_coordinates
from kerbflow.sources.sightings import VEHICLE_KEY

# Sort keys for each CSV output.
TABLE_SORT_KEYS = {
    "clean_trips": ["trip_id"],
    "rejected_files": ["file_path"],
    "report_bike_details": ["bike_id"],
    "report_daily_trips": ["date"],
    "report_neighborhood_trips": ["neghbor_start", "neghbor_end"],
    "report_ward_trips": ["ward_start", "ward_end"],
    "trip_id_map": ["new_trip_id", "old_trip_id"],
}
# Coordinate reference system for each GeoJSON output. None means longitude/latitude in degrees.
LAYER_CRS = {"clean_bike_routes": None, "report_trip_lines_straight": WEB_MERCATOR}

# Pre-write validation hook. Receives an output's name and DataFrame, and raises to abort the run.
OutputCheck = Callable[[str, DataFrame], None]


def summarize_vehicles(trips: DataFrame) -> DataFrame:
    """Return each ridden vehicle's ride count, charge count (null if none) and first/last ride times."""
    ride_start = when(of_type("trip"), col("millis_start"))
    return (
        trips.filter(of_type("trip", "charge"))
        .groupBy(*VEHICLE_KEY)
        .agg(
            count(ride_start).alias("trips_count"),
            F.sum(when(of_type("charge"), 1)).alias("charges_count"),
            F.min(ride_start).alias("first"),
            F.max(ride_start).alias("last"),
        )
        .filter("trips_count > 0")
        .select(
            *VEHICLE_KEY,
            "trips_count",
            "charges_count",
            millis_to_timestamp("first").alias("min_date"),
            millis_to_timestamp("last").alias("max_date"),
            datediff(millis_to_date("last"), millis_to_date("first")).alias(
                "date_diff"
            ),
        )
    )


def count_daily_rides(trips: DataFrame) -> DataFrame:
    """Count rides per provider and UTC start `date`."""
    rides = trips.filter(of_type("trip"))
    return rides.groupBy(
        "provider", millis_to_date("millis_start").alias("date")
    ).count()


def with_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Join weather data on `date`, dropping days without a weather record."""
    return daily.join(weather, "date").select(
        *daily.columns, *weather.drop("date").columns
    )


def count_zone_pairs(
    trips: DataFrame, zone: str, keys: Sequence[str] = ("provider",)
) -> DataFrame:
    """Count trips per start and end zone pair, excluding trips where either zone is null."""
    zone_columns = [f"{zone}_{role}" for role in ROLES]
    return trips.dropna(subset=zone_columns).groupBy(*keys, *zone_columns).count()


def with_origin_share(
    pair_counts: DataFrame, zone: str, keys: Sequence[str] = ("provider",)
) -> DataFrame:
    """Add `percent`: each pair's count as a fraction of all trips from its start zone."""
    origin_total = F.sum("count").over(Window.partitionBy(*keys, f"{zone}_start"))
    return pair_counts.withColumn("percent", col("count") / origin_total)


def build_origin_destination_report(trips: DataFrame, zone: str) -> DataFrame:
    """Return per-provider origin-destination counts and shares for one zone kind and all trip types."""
    return with_origin_share(count_zone_pairs(trips, zone), zone)


def with_straight_lines(trips: DataFrame) -> DataFrame:
    """Add `coordinates`: each trip's endpoints in Web Mercator metres."""
    endpoints = [
        array(mercator_x(col(f"lon_{role}")), mercator_y(col(f"lat_{role}")))
        for role in ROLES
    ]
    return trips.withColumn("coordinates", array(*endpoints))


def build_route_layer(trips_with_lines: DataFrame) -> DataFrame:
    """Return each trip's routed path as `coordinates` in degrees."""
    return trips_with_lines.select("provider", "trip_id", geojson_coordinates("line"))


def build_summary_reports(trips: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
    """Build the four summary reports from measured trips, keyed by output name."""
    return {
        "report_bike_details": summarize_vehicles(trips),
        "report_daily_trips": with_weather(count_daily_rides(trips), weather),
        "report_neighborhood_trips": build_origin_destination_report(trips, "neghbor"),
        "report_ward_trips": build_origin_destination_report(trips, "ward"),
    }


def build_standard_reports(
    trips: DataFrame, weather: DataFrame
) -> dict[str, DataFrame]:
    """Build the summary reports and the straight-line trip layer."""
    lines = with_straight_lines(select_published_columns(trips))
    return {
        **build_summary_reports(trips, weather),
        "report_trip_lines_straight": lines,
    }


@dataclass(frozen=True)
class PublishResult:
    """Outputs written by `publish`, with their per-provider record counts and write durations."""

    folder: OutputFolder
    sources: dict[str, DataFrame]
    records: dict[str, dict[str, int]]
    seconds: dict[str, float]

    def read(self, name: str) -> DataFrame:
        """Read a published output back from its files."""
        return self.folder.read(name, self.sources[name].schema)

    def contents(self) -> list[tuple[str, Sequence[str], StructType]]:
        """Return each output's name, providers and schema, as recorded in a release."""
        return [
            (name, self.folder.providers, df.schema)
            for name, df in self.sources.items()
        ]


def publish(
    folder: OutputFolder,
    outputs: dict[str, DataFrame],
    check: OutputCheck | None = None,
) -> PublishResult:
    """Write outputs concurrently as CSV or GeoJSON, running the optional `check` before each write."""
    result = PublishResult(folder, outputs, {}, {})

    def write_output(name: str) -> None:
        if check:
            check(name, outputs[name])
        start_time = time.monotonic()
        if name in LAYER_CRS:
            result.records[name] = folder.write_lines(
                name, outputs[name], LAYER_CRS[name]
            )
        else:
            result.records[name] = folder.write_csv(
                name, outputs[name], TABLE_SORT_KEYS[name]
            )
        result.seconds[name] = time.monotonic() - start_time

    run_concurrently(folder.spark, *(partial(write_output, name) for name in outputs))
    return result
