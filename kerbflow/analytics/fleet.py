"""Supply analytics: fleet size, geographic distribution and vehicle retention per provider."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    first,
    lag,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from kerbflow.analytics.feed_health import count_vehicles_per_poll
from kerbflow.analytics.reports import count_daily_rides
from kerbflow.functions.clock import (
    MINUTE_MS,
    millis_to_date,
    period_index,
    millis_to_timestamp,
    week_start_date,
)
from kerbflow.operators.nearest import nearest_site
from kerbflow.operators.trips import of_type
from kerbflow.operators.zones import ZoneIndex
from kerbflow.sources.sightings import VEHICLE_KEY
from kerbflow.storage import materialize

_DAY_KEY = ["provider", "date"]


def compute_daily_fleet_size(observations: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute mean and peak poll size, vehicles and rides per vehicle by provider and UTC day."""
    date = millis_to_date("millis").alias("date")
    peak_sort_key = struct(-col("vehicles"), "millis")
    poll_stats = (
        count_vehicles_per_poll(observations)
        .groupBy("provider", date)
        .agg(
            count("*").alias("polls"),
            avg("vehicles").alias("mean_size"),
            F.max("vehicles").alias("peak_size"),
            millis_to_timestamp(min_by("millis", peak_sort_key)).alias("peak_at"),
        )
    )
    vehicle_counts = observations.groupBy("provider", date).agg(
        count_distinct("bike_id").alias("vehicles")
    )
    return (
        poll_stats.join(vehicle_counts, _DAY_KEY)
        .join(
            count_daily_rides(trips).withColumnRenamed("count", "trips"),
            _DAY_KEY,
            "left",
        )
        .fillna(0, "trips")
        .withColumn("trips_per_vehicle", col("trips") / col("vehicles"))
    )


def compute_ward_supply(
    observations: DataFrame, ward_index: ZoneIndex, ward_labels: Column
) -> DataFrame:
    """Compute each ward's share of a provider's available vehicles per UTC day, including zeros."""
    deduplicated = observations.groupBy(*VEHICLE_KEY, "millis").agg(
        *(max_by(name, "seq").alias(name) for name in ("lat", "lon", "available"))
    )
    ward_counts = (
        ward_index.tag(deduplicated.filter("available"))
        .groupBy("provider", millis_to_date("millis").alias("date"), "ward")
        .agg(
            count("*").alias("vehicle_polls"),
            count_distinct("bike_id").alias("vehicles"),
        )
    )
    # Exclude rows without a ward after aggregating, so that the ward lookup is evaluated only once.
    has_ward = col("ward").isNotNull()
    supply_entry = when(has_ward, struct("ward", struct("vehicle_polls", "vehicles")))
    ward_supply = try_element_at("by_ward", "ward")
    return (
        ward_counts.groupBy(*_DAY_KEY)
        .agg(
            map_from_entries(collect_list(supply_entry)).alias("by_ward"),
            F.sum(when(has_ward, col("vehicle_polls"))).alias("total"),
        )
        .filter("total > 0")
        .withColumn("wards", ward_labels)
        .withColumn("ward", explode("wards"))
        .withColumns(
            {
                name: zeroifnull(ward_supply[name])
                for name in ("vehicle_polls", "vehicles")
            }
        )
        .selectExpr(
            *_DAY_KEY,
            "ward",
            "vehicle_polls",
            "vehicles",
            "vehicle_polls / total AS share"
        )
    )


def compute_cohort_retention(observations: DataFrame) -> DataFrame:
    """Count vehicles seen and still in service, by first-seen week cohort and age in weeks."""
    vehicle_window = Window.partitionBy(*VEHICLE_KEY)
    cohort_key = ["provider", "cohort_week"]
    counts_by_age = (
        observations.select(*VEHICLE_KEY, week_start_date("millis").alias("week"))
        .distinct()
        .withColumns(
            {
                "cohort_week": F.min("week").over(vehicle_window),
                "last_week": F.max("week").over(vehicle_window),
            }
        )
        .groupBy(
            *cohort_key, (datediff("week", "cohort_week") / 7).cast("int").alias("age")
        )
        .agg(
            count("*").alias("seen"),
            count_if(expr("week = last_week")).alias("retired"),
        )
    )
    cohort_window = Window.partitionBy(*cohort_key).orderBy("age")
    remaining_weeks_window = cohort_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    # Backfill weeks without observations with the survivor count of the next observed week.
    return (
        counts_by_age.withColumns(
            {
                "first_age": lag("age", default=-1).over(cohort_window) + 1,
                "cohort_size": first("seen").over(cohort_window),
                "surviving": F.sum("retired").over(remaining_weeks_window),
            }
        )
        .withColumn("age_weeks", explode(sequence("first_age", "age")))
        .selectExpr(
            *cohort_key,
            "age_weeks",
            "cohort_size",
            "IF(age_weeks = age, seen, 0) AS seen",
            "surviving"
        )
    )


def find_nearest_competitors(
    trips: DataFrame,
    observations: DataFrame,
    max_distance_m: float = 500,
    max_age_ms: int = 5 * MINUTE_MS,
) -> DataFrame:
    """Find the nearest available competitor vehicle seen up to `max_age_ms` before each ride.

    Time buckets are as long as the lookback, so a ride's lookback spans the end of one bucket and
    the start of the next. Each ride is looked up once per eligible poll in those two buckets.
    """
    departure_key = ["millis_start", "provider", "lat", "lon"]
    rides = materialize(
        trips.filter(of_type("trip"))
        .withColumnsRenamed({"lat_start": "lat", "lon_start": "lon"})
        .select(*departure_key, "trip_id")
    )
    start_ms = col("millis_start")
    bucket = period_index(start_ms, max_age_ms)
    departures = rides.select(*departure_key).distinct()
    departures = departures.withColumn("slot", explode(array(bucket - 1, bucket)))
    available_vehicles = observations.filter("located AND available").select(
        col("lat").alias("site_lat"),
        col("lon").alias("site_lon"),
        col("provider").alias("rival"),
        period_index("millis", max_age_ms).alias("slot"),
        col("sighting_id").alias("site_id"),
        "millis",
    )
    is_in_lookback = col("millis").between(start_ms - max_age_ms, start_ms)
    competitors = nearest_site(
        departures,
        available_vehicles,
        departure_key,
        max_distance_m,
        on=["slot"],
        eligible=is_in_lookback & (col("rival") != col("provider")),
        momentary=True,
    )
    return rides.join(materialize(competitors), departure_key, "left").selectExpr(
        "provider", "trip_id", "metres AS rival_m", "site_id AS rival_sighting_id"
    )
