"""Ridership jobs: dashboards, trends and origin-destination flows."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import demand, rebalancing
from kerbflow.plans.warehouse import Warehouse


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trip dashboard metrics by provider, trip type, weekday and hour."""
    return demand.build_trip_cube(
        Warehouse(spark, data_dir).measured_trips(numbered=False)
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net vehicle flow per neighbourhood during each day, to plan rebalancing."""
    return demand.compute_net_flow(
        Warehouse(spark, data_dir).trips("neghbor", numbered=False)
    )


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the nightly vehicle moves that rebalance each fleet with minimum total distance."""
    return rebalancing.plan_nightly_moves(
        Warehouse(spark, data_dir).trips(numbered=False)
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ridership, weekly change and market share per provider, and flag spikes."""
    return demand.compute_ridership_trend(
        Warehouse(spark, data_dir).trips(numbered=False)
    )


def operator_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect where and when an operator's van dropped off several vehicles at once."""
    return demand.detect_bulk_drop_offs(
        Warehouse(spark, data_dir).trips("neghbor", numbered=False)
    )


def route_circuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute street network detour statistics for each pair of neighbourhoods."""
    return demand.compute_detour_stats(
        Warehouse(spark, data_dir).measured_trips("neghbor", numbered=False)
    )


def top_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten busiest corridors between small areas per provider and week."""
    return demand.find_busiest_corridors(
        Warehouse(spark, data_dir).trips(numbered=False)
    )


def parking_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with high drop-off density, as candidates for parking bays."""
    return demand.find_drop_off_hotspots(
        Warehouse(spark, data_dir).trips(numbered=False)
    )


def fleet_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's stationary distribution under the observed trip patterns."""
    return demand.compute_stationary_distribution(
        Warehouse(spark, data_dir).trips(numbered=False)
    )


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the city into service areas that riders mostly stay within."""
    return demand.detect_service_areas(Warehouse(spark, data_dir).trips(numbered=False))
