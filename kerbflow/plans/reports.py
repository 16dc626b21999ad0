"""Jobs that publish the archive's clean trips and reports as files.

Each job writes to `output_dir` (a scratch directory by default) and returns the published data.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    zeroifnull,
)

from kerbflow.analytics import open_data, reports
from kerbflow.operators.trips import TRIP_COLUMNS, select_published_columns
from kerbflow.plans.warehouse import Warehouse
from kerbflow.sinks.outputs import OutputFolder, write_table
from kerbflow.sinks.releases import ReleaseStore
from kerbflow.storage import materialize, scratch_folder, materialize_with_metrics

# SQL expression for the number of trips represented by one record of each report.
_TRIPS_PER_RECORD = {
    "report_bike_details": "trips_count",
    "report_daily_trips": "count",
    "report_neighborhood_trips": "count",
    "report_ward_trips": "count",
    "report_trip_lines_straight": "1L",
}


def _publish_one(name: str, rows: DataFrame, output_dir: str | None) -> DataFrame:
    spark = rows.sparkSession
    folder = OutputFolder(spark, output_dir or scratch_folder(spark, "outputs"))
    return reports.publish(folder, {name: rows}).read(name)


def clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean trip file with each trip's zones, type, duration, distance and speed."""
    trips = select_published_columns(
        Warehouse(spark, data_dir).measured_trips("neghbor", "ward")
    )
    # Sorting reads its input twice, so materialize first to avoid recomputing the joins.
    return _publish_one("clean_trips", materialize(trips), output_dir)


def clean_bike_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the line layer of all routed trips and return one row per vertex."""
    layer = reports.build_route_layer(Warehouse(spark, data_dir).trips_with_lines())
    return (
        _publish_one("clean_bike_routes", layer, output_dir)
        .select("provider", "trip_id", posexplode("coordinates").alias("pos", "vertex"))
        .selectExpr(
            "provider", "trip_id", "pos", "vertex[0] AS lon", "vertex[1] AS lat"
        )
    )


def report_bike_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a report of each vehicle's rides, charges and usage period."""
    trips = Warehouse(spark, data_dir).trips(numbered=False)
    return _publish_one(
        "report_bike_details", reports.summarize_vehicles(trips), output_dir
    )


def report_daily_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily ride counts joined with each day's wind, rain and temperature."""
    warehouse = Warehouse(spark, data_dir)
    daily_rides = reports.count_daily_rides(warehouse.trips(numbered=False))
    report = reports.with_weather(daily_rides, warehouse.weather())
    return _publish_one("report_daily_trips", report, output_dir)


def report_neighborhood_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish origin-destination trip counts and shares by neighbourhood."""
    trips = Warehouse(spark, data_dir).trips("neghbor", numbered=False)
    report = reports.build_origin_destination_report(trips, "neghbor")
    return _publish_one("report_neighborhood_trips", report, output_dir)


def report_ward_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish origin-destination trip counts and shares by ward."""
    trips = Warehouse(spark, data_dir).trips("ward", numbered=False)
    return _publish_one(
        "report_ward_trips",
        reports.build_origin_destination_report(trips, "ward"),
        output_dir,
    )


def report_trip_lines_straight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a layer of straight trip lines in Web Mercator, with each trip's attributes."""
    trips = select_published_columns(
        Warehouse(spark, data_dir).measured_trips("neghbor", "ward")
    )
    layer = _publish_one(
        "report_trip_lines_straight", reports.with_straight_lines(trips), output_dir
    )
    return layer.selectExpr(
        "provider",
        "trip_id",
        "coordinates[0][0] AS x_start",
        "coordinates[0][1] AS y_start",
        "coordinates[1][0] AS x_end",
        "coordinates[1][1] AS y_end",
        "bike_id",
        "type",
        "duration",
        "distance",
        "speed_mph",
    )


def publish_open_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    least_vehicles: int = open_data.MIN_VEHICLES,
) -> DataFrame:
    """Publish open ridership data, generalized to at least `least_vehicles` vehicles per group."""
    trips = Warehouse(spark, data_dir).measured_trips(numbered=False)
    groups = materialize_with_metrics(
        open_data.build_anonymized_groups(trips, least_vehicles)
    )
    root = output_dir or scratch_folder(spark, "outputs")
    write_table(
        groups.rows, groups.count, root, "open_trips", ["level", *open_data.GROUP_KEY]
    )
    return groups.rows


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all five reports from the same trips as one release; return row and trip counts."""
    warehouse = Warehouse(spark, data_dir)
    trips = materialize_with_metrics(
        warehouse.measured_trips("neghbor", "ward").select(
            *TRIP_COLUMNS, "millis_start"
        ),
        providers=collect_set("provider"),
    )
    releases = ReleaseStore(spark, output_dir or scratch_folder(spark, "outputs"))
    providers = {
        *trips.figures["providers"],
        *(release.provider for release in releases.current()),
    }
    folder = releases.begin(sorted(providers))
    publication = reports.publish(
        folder, reports.build_standard_reports(trips.rows, warehouse.weather())
    )
    releases.commit(folder.release, publication.contents())
    expected_reports = (
        trips.rows.select("provider")
        .distinct()
        .withColumn("report", explode(lit(list(_TRIPS_PER_RECORD))))
        .withColumn("trips", lit(None).cast("bigint"))
    )
    report_dfs = [
        publication.read(name).selectExpr(
            "provider", f"'{name}' AS report", f"{weight} AS trips"
        )
        for name, weight in _TRIPS_PER_RECORD.items()
    ]
    return (
        reduce(DataFrame.unionByName, report_dfs, expected_reports)
        .groupBy("provider", "report")
        .agg(
            count("trips").alias("row_count"),
            zeroifnull(F.sum("trips")).alias("trips_covered"),
        )
    )
