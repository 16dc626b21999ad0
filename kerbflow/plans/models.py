"""Model fitting jobs. Predictive models train on data up to `cutoff` and score later data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics.reports import count_daily_rides, with_weather
from kerbflow.functions.clock import datetime_to_millis
from kerbflow.models import anomalies, hubs, ridership, rides
from kerbflow.operators.trips import classify, filter_within_fence
from kerbflow.operators.zones import zone_labels
from kerbflow.plans.warehouse import Warehouse

CUTOFF = datetime(2023, 5, 1)


def weather_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of wind, rain and temperature on each provider's daily ridership."""
    warehouse = Warehouse(spark, data_dir)
    daily_rides = count_daily_rides(warehouse.trips(numbered=False))
    return ridership.weather_effects(with_weather(daily_rides, warehouse.weather()))


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast hourly pick-ups per neighbourhood two weeks ahead."""
    warehouse = Warehouse(spark, data_dir)
    trips = warehouse.trips("neghbor", numbered=False)
    return ridership.forecast_pickups(
        trips, warehouse.weather(), datetime_to_millis(cutoff)
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each ride's duration, which the router's driving time does not reflect."""
    return rides.predict_durations(
        Warehouse(spark, data_dir).measured_trips(), datetime_to_millis(cutoff)
    )


def destination_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability of each destination ward for each ride, given its origin."""
    warehouse = Warehouse(spark, data_dir)
    labels = zone_labels(warehouse.polygons(), "ward")
    return rides.predict_destinations(
        warehouse.trips("ward"), labels, datetime_to_millis(cutoff)
    )


def charge_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that a trip was a charge, even for feeds without battery levels."""
    return rides.score_charging(
        Warehouse(spark, data_dir).trips(), datetime_to_millis(cutoff)
    )


def pickup_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that a parked vehicle is ridden within an hour, for rebalancing."""
    warehouse = Warehouse(spark, data_dir)
    moves, zones = warehouse.moves_and_zones("neghbor", numbered=False)
    trips = classify(filter_within_fence(moves, zones))
    examples = rides.pickup_examples(warehouse.observations(), zones, trips)
    return rides.predict_pickups(examples, datetime_to_millis(cutoff))


def parking_hub_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twenty parking hubs to minimize the distance from drop-offs to the nearest hub."""
    return hubs.place_hubs(Warehouse(spark, data_dir).trips(numbered=False))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per trip, to filter out GPS errors, shared ids and van moves."""
    warehouse = Warehouse(spark, data_dir)
    return anomalies.score_trips(warehouse.measured_trips(), warehouse.observations())
