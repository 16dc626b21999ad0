"""Vehicle and fleet jobs: location, utilization and service life."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import fleet, vehicles
from kerbflow.analytics.duties import fewest_duties
from kerbflow.analytics.stockouts import find_stockouts
from kerbflow.operators.trips import of_type
from kerbflow.operators.zones import zone_labels
from kerbflow.plans.warehouse import Warehouse
from kerbflow.sources.sightings import VEHICLE_KEY


def parking_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, neighbourhood and duration of each vehicle's parking stays."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.zones("neghbor").tag(vehicles.stays(warehouse.observations()))


def chained_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct rides by dropping GPS jitter and merging legs of vehicles reported mid-ride."""
    return vehicles.rides(Warehouse(spark, data_dir).trips())


def geofence_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period a vehicle spent outside the service region, and whether it returned."""
    warehouse = Warehouse(spark, data_dir)
    return vehicles.excursions(warehouse.observations(), warehouse.zones("inside"))


def fleet_positions_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vehicle's last known position and ward as of each midnight."""
    warehouse = Warehouse(spark, data_dir)
    positions = warehouse.zones("ward").tag(
        vehicles.midnight_positions(warehouse.observations())
    )
    return positions.select(
        "date", *VEHICLE_KEY, "sighting_id", "lat", "lon", "ward", "age_ms"
    )


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily time spent moving, parked and off the street."""
    return vehicles.daily_utilization(Warehouse(spark, data_dir).observations())


def charge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's distance and battery consumption between charges."""
    return vehicles.battery_cycles(Warehouse(spark, data_dir).measured_trips())


def fleet_size_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deployed vehicles and rides per vehicle for each provider, to check permit limits."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.compute_daily_fleet_size(
        warehouse.observations(), warehouse.trips(numbered=False)
    )


def ward_supply_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each provider distributes rentable vehicles across wards each day."""
    warehouse = Warehouse(spark, data_dir)
    labels = zone_labels(warehouse.polygons(), "ward")
    return fleet.compute_ward_supply(
        warehouse.observations(), warehouse.zones("ward"), labels
    )


def fleet_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle retention for cohorts defined by the week of first observation."""
    return fleet.compute_cohort_retention(Warehouse(spark, data_dir).observations())


def nearest_rival_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest available vehicle from another provider for each ride."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.find_nearest_competitors(warehouse.trips(), warehouse.observations())


def zone_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which a provider had no rentable vehicle in a neighbourhood."""
    warehouse = Warehouse(spark, data_dir)
    labels = (
        warehouse.polygons()
        .filter("layer = 'neighborhoods'")
        .selectExpr("label AS neghbor")
    )
    return find_stockouts(
        warehouse.zones("neghbor").tag(warehouse.observations()), labels
    )


def minimum_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule each day's rides into vehicle duties using the minimum number of vehicles."""
    return fewest_duties(Warehouse(spark, data_dir).trips().filter(of_type("trip")))
