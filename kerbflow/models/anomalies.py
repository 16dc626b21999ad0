"""Anomaly scoring for inferred trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from kerbflow.analytics.vehicles import SHORTEST_LEG_M
from kerbflow.functions.clock import DAY_MS, SECOND_MS, period_index
from kerbflow.functions.geo import great_circle_metres
from kerbflow.operators.moves import TRIP_HISTORY, trip_histories
from kerbflow.operators.timelines import with_neighbours
from kerbflow.operators.trips import MAX_RIDE_MS, of_type, was_charged
from kerbflow.sources.sightings import VEHICLE_KEY
from kerbflow.storage import materialize, materialize_with_metrics

# Upper bound on a ride's average straight-line speed, regardless of the provider's distribution.
_MAX_SPEED_M_PER_S = 9.0
# Prior weight of the global quartiles, expressed as a number of the provider's own rides.
_COMMON_NORM_RIDES = 30


def _soft_exceeds(value: Column, threshold: Column | float) -> Column:
    """Score from 0 to 1 whether `value` exceeds `threshold`: 0.5 when equal, 0.98 when double."""
    return 1 - 1 / (1 + F.pow(value / threshold, 6))


def _noisy_or(*probabilities: Column) -> Column:
    prob_none = lit(1.0)
    for prob in probabilities:
        prob_none = prob_none * (1 - zeroifnull(prob))
    return 1 - prob_none


def _id_conflicts(observations: DataFrame) -> DataFrame:
    """Return the share of polls with conflicting locations per vehicle and day, where nonzero."""
    has_conflict = (F.min("lat") < F.max("lat")) | (F.min("lon") < F.max("lon"))
    return (
        observations.filter("located")
        .groupBy(*VEHICLE_KEY, "millis")
        .agg(has_conflict.cast("int").alias("conflict"))
        .groupBy(*VEHICLE_KEY, period_index("millis", DAY_MS).alias("day"))
        .agg(avg("conflict").alias("conflict_share"))
        .filter("conflict_share > 0")
    )


def score_trips(measured_trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Give each trip an anomaly `score` from 0 (a real ride) to 1, with its top `reason` if >= 0.5.

    The score combines three signals, each also from 0 to 1:

    - `gps_fault`: the vehicle barely moved, moved too fast for its provider's rides, or jumped
      away and straight back;
    - `shared_id`: its id often appeared at multiple locations in a single poll that day;
    - `van_move`: it was missing for hours, came back charged, or was far too slow for the distance.

    A provider's baseline speeds are the quartiles of its own rides, which are robust to outliers.
    The fewer rides it has, the more they are shrunk towards the quartiles of all providers.
    """
    has_moved = col("straight_m") >= SHORTEST_LEG_M
    ride_speed = when(of_type("trip", "short_trip") & has_moved, col("pace"))
    quartiles = percentile_approx(ride_speed, [0.25, 0.75])
    enriched = materialize_with_metrics(
        measured_trips.withColumns(
            {
                "pace": greatest("straight_m", "route_m") / col("duration_s"),
                "charged": was_charged(),
                "day": period_index("millis_end", DAY_MS),
            }
        ),
        quartiles=quartiles,
    )
    trips = enriched.rows
    provider_weight = count(ride_speed) / (count(ride_speed) + _COMMON_NORM_RIDES)
    smoothed_quartiles = [
        provider_weight * zeroifnull(get(quartiles, i))
        + (1 - provider_weight) * lit(prior)
        for i, prior in enumerate(enriched.figures["quartiles"] or [None, None])
    ]
    baselines = materialize(
        trips.groupBy("provider").agg(array(*smoothed_quartiles).alias("usual"))
    )
    trips_with_neighbours = with_neighbours(
        trip_histories(trips),
        TRIP_HISTORY,
        previous=["millis_end", "lat_start", "lon_start", "type"],
        following=["lat_end", "lon_end", "type"],
    )

    def is_gps_bounce(first: str, second: str) -> Column:
        """Check whether two trips, given by column prefix, form a quick jump away and back."""
        coords = (
            f"{first}lat_start",
            f"{first}lon_start",
            f"{second}lat_end",
            f"{second}lon_end",
        )
        return (
            expr(f"""{first}millis_end = {second}millis_start
                AND {first}type = 'short_trip' AND {second}type = 'short_trip'""")
            & (great_circle_metres(*map(col, coords)) < SHORTEST_LEG_M / 5)
        )

    speed = col("pace")
    speed_q1 = get("usual", 0)
    speed_q3 = get("usual", 1)
    signals = {
        "gps_fault": _noisy_or(
            1 - _soft_exceeds(col("straight_m"), SHORTEST_LEG_M),
            _soft_exceeds(col("straight_m") / col("duration_s"), _MAX_SPEED_M_PER_S),
            _soft_exceeds(speed, 3 * speed_q3),
            when(is_gps_bounce("prev_", "") | is_gps_bounce("", "next_"), 0.9),
        ),
        "shared_id": _noisy_or(_soft_exceeds(col("conflict_share"), 0.1)),
        "van_move": _noisy_or(
            _soft_exceeds(col("duration_s"), MAX_RIDE_MS / SECOND_MS),
            when(col("charged"), 0.95),
            when(has_moved, 1 - _soft_exceeds(speed, speed_q1 / 3)),
        ),
    }
    top_signal = greatest(
        *(expr(f"struct({n} AS weight, '{n}' AS name)") for n in signals)
    )
    return (
        trips_with_neighbours.join(baselines, "provider", "left")
        .join(_id_conflicts(observations), [*VEHICLE_KEY, "day"], "left")
        .withColumns(signals)
        .withColumn("score", _noisy_or(*map(col, signals)))
        .withColumn("reason", when(col("score") >= 0.5, top_signal["name"]))
        .select("provider", "trip_id", "bike_id", "type", *signals, "score", "reason")
    )
