"""Anonymized ridership for publication, limited to trip groups with enough distinct vehicles."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, floor, lit, trunc

from kerbflow.functions.clock import millis_to_date, week_start_date
from kerbflow.operators.moves import ROLES
from kerbflow.operators.trips import of_type
from kerbflow.sources.sightings import VEHICLE_KEY
from kerbflow.storage import materialize

MIN_VEHICLES = 5
GROUP_KEY = ["period", "x_start", "y_start", "x_end", "y_end"]
# (period, cells per degree) pairs, ordered from finest to coarsest.
_GENERALIZATION_LEVELS = (("day", 100), ("week", 100), ("week", 50), ("month", 50))


def build_anonymized_groups(
    measured_trips: DataFrame, min_vehicles: int = MIN_VEHICLES
) -> DataFrame:
    """Aggregate rides by period, start cell and end cell at the finest `level` with enough vehicles.

    Each level groups only the rides suppressed at finer levels, so every ride is counted once and
    groups cannot be used for differencing attacks. Level 0 holds only the remaining ride count.
    """
    rides = measured_trips.filter(of_type("trip"))
    endpoint_columns = [f"{axis}_{role}" for role in ROLES for axis in ("lon", "lat")]
    remaining = materialize(
        rides.select(
            *VEHICLE_KEY, "millis_start", *endpoint_columns, "duration_min", "distance"
        )
    )
    day = millis_to_date("millis_start")
    periods = {
        "day": day,
        "week": week_start_date("millis_start"),
        "month": trunc(day, "month"),
    }
    publishable_groups = []
    for level, (period, cells_per_degree) in enumerate(_GENERALIZATION_LEVELS, start=1):
        key_exprs = [
            periods[period],
            *(floor(col(c) * cells_per_degree) for c in endpoint_columns),
        ]
        binned = remaining.withColumns(dict(zip(GROUP_KEY, key_exprs, strict=True)))
        groups = materialize(
            binned.groupBy(*GROUP_KEY)
            .agg(
                count_distinct(*VEHICLE_KEY).alias("vehicles"),
                count("*").alias("trips"),
                avg("duration_min").alias("mean_minutes"),
                avg("distance").alias("mean_distance"),
            )
            .filter(col("vehicles") >= min_vehicles)
            .drop("vehicles")
        )
        publishable_groups.append(groups.select(lit(level).alias("level"), "*"))
        remaining = materialize(
            binned.join(groups, GROUP_KEY, "left_anti").drop(*GROUP_KEY)
        )
    suppressed = remaining.agg(lit(0).alias("level"), count("*").alias("trips")).filter(
        "trips > 0"
    )
    return reduce(DataFrame.unionByName, publishable_groups).unionByName(
        suppressed, allowMissingColumns=True
    )
