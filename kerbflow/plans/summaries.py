"""Jobs that summarize the archive with approximate aggregates and samples."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import summaries
from kerbflow.plans.warehouse import Warehouse


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per neighbourhood for each day and trailing week."""
    warehouse = Warehouse(spark, data_dir)
    return summaries.estimate_active_vehicles(
        warehouse.zones("neghbor").tag(warehouse.observations())
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of trip duration, distance and speed per provider and trip type."""
    return summaries.estimate_trip_quantiles(
        Warehouse(spark, data_dir).measured_trips(numbered=False)
    )


def approx_crowded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells that account for a large share of parked vehicle observations."""
    return summaries.find_dense_cells(Warehouse(spark, data_dir).observations())


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted, reproducible sample of trips small enough for desktop tools."""
    trips = Warehouse(spark, data_dir).trips()
    return summaries.stratified_sample(
        trips.select("provider", "trip_id", "type", "bike_id", "timestamp_start")
    )
