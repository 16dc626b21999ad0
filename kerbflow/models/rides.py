"""Ride-level prediction models, each trained on records that start before a cutoff time."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from kerbflow.analytics.vehicles import SHORTEST_LEG_M
from kerbflow.functions.clock import HOUR_MS, SECOND_MS, hour_of_day, period_index
from kerbflow.functions.geo import grid_cell
from kerbflow.models.fitting import (
    daily_cycle,
    linear_predictor,
    one_hot,
    probability,
    weekly_cycle,
)
from kerbflow.operators.ranking import first_per_group
from kerbflow.operators.trips import MAX_RIDE_MS, MIN_RIDE_MS, of_type
from kerbflow.operators.zones import ZoneIndex
from kerbflow.sources.sightings import VEHICLE_KEY
from kerbflow.storage import materialize, materialize_with_metrics

_TRIP_KEY = ("provider", "trip_id")
_TYPICAL_DETOUR_FACTOR = 1.3
_LOW_BATTERY_PCT = 25
_HOURS_PER_WEEK = 7 * 24


def predict_durations(measured_trips: DataFrame, cutoff_ms: int) -> DataFrame:
    """Predict each post-cutoff ride's duration (`predicted_s`) from distance, hour and provider.

    Fits a linear regression on log duration. A second fit downweights rides with large residuals,
    which shifts the estimate from the mean towards the median.
    """
    straight_km = col("straight_m") / 1000
    road_m = col("route_m")
    road_km = when(road_m > 0, road_m / 1000).otherwise(
        _TYPICAL_DETOUR_FACTOR * straight_km
    )
    is_train = col("millis_start") < cutoff_ms
    rides = materialize_with_metrics(
        measured_trips.filter(of_type("trip")).select(
            *_TRIP_KEY,
            "millis_start",
            "duration_s",
            log("duration_s").alias("label"),
            straight_km.alias("km"),
            road_km.alias("road_km"),
        ),
        past=count_if(is_train),
    )
    distance_features = [log1p("km"), log1p("km") ** 2, log1p("road_km")]
    is_stationary = col("km") < SHORTEST_LEG_M / 1000
    log_seconds = lit(0.0)
    if rides.figures["past"]:
        training = rides.rows.filter(is_train)
        features = [*distance_features, is_stationary, *daily_cycle("millis_start", 1)]
        features += one_hot(training, "provider")
        regression = LinearRegression(
            solver="normal", regParam=1e-3, weightCol="weight"
        )
        mean = linear_predictor(
            regression, training.withColumn("weight", lit(1.0)), features
        )
        weight = 1 / greatest(F.abs(col("label") - mean), lit(0.1))
        log_seconds = linear_predictor(
            regression, training.withColumn("weight", weight), features
        )
    min_s, max_s = (lit(limit / SECOND_MS) for limit in (MIN_RIDE_MS, MAX_RIDE_MS))
    seconds = least(greatest(exp(log_seconds), min_s), max_s)
    return rides.rows.filter(~is_train).select(
        *_TRIP_KEY, "duration_s", seconds.alias("predicted_s")
    )


def predict_destinations(
    trips: DataFrame, ward_labels: Column, cutoff_ms: int, smoothing: float = 30
) -> DataFrame:
    """Predict the `probability` that each post-cutoff ride ends in each ward.

    Uses hierarchical smoothing: the citywide destination distribution is the prior for the start
    ward, which is in turn the prior for the start grid cell within that ward. Each of these priors
    has the weight of `smoothing` rides.
    """
    rides = materialize(
        trips.filter(of_type("trip"))
        .dropna(subset=["ward_start", "ward_end"])
        .select(
            *_TRIP_KEY,
            "ward_start",
            grid_cell(50, "_start").alias("area"),
            "ward_end",
            (col("millis_start") < cutoff_ms).alias("is_past"),
        )
    )
    flows = rides.filter("is_past").groupBy("ward_start", "area", "ward_end").count()

    def count_arrivals(*origin_cols: str) -> DataFrame:
        by_destination = flows.groupBy(*origin_cols, "ward_end").agg(
            F.sum("count").alias("count")
        )
        counts = map_from_entries(collect_list(struct("ward_end", "count")))
        stats = struct(counts.alias("counts"), F.sum("count").alias("total"))
        return by_destination.groupBy(*origin_cols).agg(stats.alias("arrivals"))

    def update_prior(candidates: DataFrame, prior_weight: Column) -> DataFrame:
        observed = zeroifnull(try_element_at("arrivals.counts", "ward"))
        posterior = (observed + prior_weight * col("probability")) / (
            zeroifnull("arrivals.total") + prior_weight
        )
        return candidates.withColumn("probability", posterior).drop("arrivals")

    test_rides = rides.filter("NOT is_past")
    candidates = update_prior(
        test_rides.select("ward_start", "area")
        .distinct()
        .withColumns({"wards": ward_labels, "arrivals": count_arrivals().scalar()})
        .withColumns({"ward": explode("wards"), "probability": 1 / size("wards")}),
        prior_weight=size("wards"),
    )
    for origin_cols in (["ward_start"], ["ward_start", "area"]):
        candidates = update_prior(
            candidates.join(count_arrivals(*origin_cols), origin_cols, "left"),
            lit(smoothing),
        )
    return test_rides.join(materialize(candidates), ["ward_start", "area"]).selectExpr(
        *_TRIP_KEY, "ward", "ward = ward_end AS is_actual", "probability"
    )


def score_charging(trips: DataFrame, cutoff_ms: int) -> DataFrame:
    """Predict the `probability` that a trip was a charge from its duration, distance and hour.

    The model is trained on feeds that report battery levels, but doesn't use them as features, so
    it can also score feeds that omit them.
    """
    has_battery_levels = (
        col("battery_start").isNotNull() & col("battery_end").isNotNull()
    )
    split = (
        when(~has_battery_levels, "unlabelled")
        .when(col("millis_start") < cutoff_ms, "train")
        .otherwise("test")
    )
    # Binning loses no useful precision and lets the training rows be pre-aggregated.
    binned_cols = {
        "minutes": col("duration_min"),
        "hectometres": ceil(col("straight_m") / 100),
        "hour": hour_of_day("millis_start"),
    }
    examples = materialize(
        trips.filter(of_type("trip", "charge"))
        .withColumns(
            {"is_charge": when(has_battery_levels, of_type("charge")), "split": split}
        )
        .withColumns(binned_cols)
        .select(*_TRIP_KEY, "is_charge", "split", *binned_cols)
    )
    label = col("is_charge").alias("label")
    training = materialize(
        examples.filter("split = 'train'").groupBy(*binned_cols, label).count()
    )
    features = [
        log("minutes"),
        log1p(col("hectometres") / 10),
        *daily_cycle(col("hour") * HOUR_MS, 1),
    ]
    charge_prob = probability(training, features)
    return examples.select(
        *_TRIP_KEY, "is_charge", "split", charge_prob.alias("probability")
    )


def pickup_examples(
    observations: DataFrame, geofence: ZoneIndex, trips: DataFrame
) -> DataFrame:
    """Return each vehicle's first available observation per hour inside the geofence.

    The `picked_up` label is true if a ride started within an hour of the observation.
    """
    vehicle_hour_key = [*VEHICLE_KEY, "hour"]
    available = (
        geofence.tag(observations.filter("available"))
        .filter("inside")
        .withColumn("hour", period_index("millis", HOUR_MS))
    )
    # The label depends only on the last ride in the example's hour and the first in the next hour.
    start = col("millis_start")
    hour = period_index("millis_start", HOUR_MS)
    ride_starts = (
        trips.filter(of_type("trip"))
        .withColumn("hour", explode(array(hour, hour - 1)))
        .groupBy(*vehicle_hour_key)
        .agg(
            F.max(when(col("hour") == hour, start)).alias("last_this_hour"),
            F.min(when(col("hour") < hour, start)).alias("first_next_hour"),
        )
    )
    picked_up = expr(
        f"last_this_hour >= millis OR first_next_hour < millis + {HOUR_MS}"
    )
    return (
        first_per_group(available, vehicle_hour_key, ["millis", "seq"])
        .join(ride_starts, vehicle_hour_key, "left")
        .withColumn("picked_up", picked_up.eqNullSafe(True))
    )


def predict_pickups(zoned_examples: DataFrame, cutoff_ms: int) -> DataFrame:
    """Predict post-cutoff examples' pickup `probability` from hour, provider, zone and battery."""
    categorical_cols = ["provider", "neghbor"]
    binned_cols = {
        "week_hour": col("hour") % _HOURS_PER_WEEK,
        "low_battery": (col("battery_pct") < _LOW_BATTERY_PCT).eqNullSafe(True),
    }
    examples = materialize(
        zoned_examples.withColumns(
            {**binned_cols, "is_past": col("millis") < cutoff_ms}
        ).select("sighting_id", "picked_up", "is_past", *categorical_cols, *binned_cols)
    )
    label = col("picked_up").alias("label")
    training = materialize(
        examples.filter("is_past")
        .groupBy(*categorical_cols, *binned_cols, label)
        .count()
    )
    features = [
        *weekly_cycle(col("week_hour") * HOUR_MS, 2),
        col("low_battery"),
        *one_hot(training, *categorical_cols),
    ]
    pickup_prob = probability(training, features).alias("probability")
    return examples.filter("NOT is_past").select(
        "sighting_id", "picked_up", pickup_prob
    )
