"""Move detection from consecutive observations of a vehicle at different times and positions.

A move starts at the last observation at the old position and ends at the first one at the new
position. Any change of position counts, however small, and so does a null coordinate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from kerbflow.functions.clock import millis_to_timestamp
from kerbflow.functions.text import parse_numeric_id
from kerbflow.operators.ranking import number_rows
from kerbflow.operators.timelines import Timeline, split_skewed_days, with_neighbours
from kerbflow.sources.sightings import VEHICLE_KEY

VEHICLE_HISTORY = Timeline(VEHICLE_KEY, "millis", "seq")
TRIP_HISTORY = Timeline(VEHICLE_KEY, "millis_start")
ROLES = ("start", "end")
TRIPS_PER_BLOCK = 50_000


def _is_same_position(neighbour: str) -> Column:
    same_lat, same_lon = (
        col(name) == col(f"{neighbour}_{name}") for name in ("lat", "lon")
    )
    return (same_lat & same_lon).eqNullSafe(True)


def has_moved(neighbour: str = "prev") -> Column:
    """Return whether an observation and its 'prev' or 'next' neighbour form a move; never null."""
    time_changed = col("millis") != col(f"{neighbour}_millis")
    return time_changed.eqNullSafe(True) & ~_is_same_position(neighbour)


def vehicle_histories(observations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the key, time, position and `carry` columns, and assign blocks of bounded size."""
    columns = dict.fromkeys([*VEHICLE_KEY, "millis", "seq", "lat", "lon", *carry])
    return split_skewed_days(observations.select(*columns), VEHICLE_HISTORY)


def find_moves(observations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per move, with `_start` and `_end` columns for time, position and `carry`."""
    return as_moves(
        with_previous_observation(observations, carry, keep=has_moved()), carry
    )


def drop_stationary_observations(
    observations: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Drop observations with the same position as both of their neighbours on the same day.

    The remaining rows yield the same moves, even when each day is filtered separately.
    """
    histories = vehicle_histories(observations, carry)
    window = VEHICLE_HISTORY.window("block")
    neighbours = {
        f"{prefix}_{name}": offset_fn(name).over(window)
        for prefix, offset_fn in (("prev", lag), ("next", lead))
        for name in ("lat", "lon")
    }
    is_boundary = ~(_is_same_position("prev") & _is_same_position("next"))
    return (
        histories.withColumns(neighbours).filter(is_boundary).drop("block", *neighbours)
    )


def with_previous_observation(
    observations: DataFrame, carry: Sequence[str] = (), keep: Column | None = None
) -> DataFrame:
    """Add the previous observation as `prev_` columns, optionally filtering by `keep`."""
    histories = vehicle_histories(observations, carry)
    return with_neighbours(
        histories, VEHICLE_HISTORY, ["lat", "lon", *carry], keep=keep
    )


def as_moves(arrivals: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Convert rows from `with_previous_observation` into the moves that end at them."""
    attributes = ["millis", "lat", "lon", *carry]
    return arrivals.select(
        *VEHICLE_KEY,
        *(col(f"prev_{name}").alias(f"{name}_start") for name in attributes),
        *(col(name).alias(f"{name}_end") for name in attributes),
        millis_to_timestamp("prev_millis").alias("timestamp_start"),
        millis_to_timestamp("millis").alias("timestamp_end"),
    )


def number_moves(moves: DataFrame) -> DataFrame:
    """Add a 1-based `trip_id` per provider, by descending vehicle id (numeric first), then time."""
    order = [
        parse_numeric_id(col("bike_id")).desc_nulls_last(),
        desc("bike_id"),
        "millis_start",
    ]
    return number_rows(moves, "provider", order, "trip_id")


def trip_histories(numbered_moves: DataFrame) -> DataFrame:
    """Assign blocks by `trip_id` range. Ids are chronological per vehicle, so blocks are too."""
    return numbered_moves.withColumn("block", floor(col("trip_id") / TRIPS_PER_BLOCK))


def flag_movements(observations: DataFrame) -> DataFrame:
    """Add `is_start`, `is_end` and `role` to each observation. `role` is 'end' if both are true."""
    position_cols = ["lat", "lon"]
    histories = vehicle_histories(observations)
    return (
        with_neighbours(histories, VEHICLE_HISTORY, position_cols, position_cols)
        .withColumns({"is_start": has_moved("next"), "is_end": has_moved("prev")})
        .withColumn("role", when(col("is_end"), "end").when(col("is_start"), "start"))
    )


def to_endpoints(
    moves: DataFrame, keep: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Unpivot each move into two endpoint rows with the `keep` columns, `role` and `attributes`."""
    endpoint_structs = [
        struct(
            lit(role).alias("role"),
            *(col(f"{name}_{role}").alias(name) for name in attributes),
        )
        for role in ROLES
    ]
    return moves.select(*keep, inline(array(*endpoint_structs)))


def from_endpoints(endpoints: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot the two endpoint rows of each move into one row; the inverse of `to_endpoints`."""
    attributes = [name for name in endpoints.columns if name not in (*keys, "role")]
    return endpoints.groupBy(*keys).agg(
        *(
            F.max(when(col("role") == role, col(name))).alias(f"{name}_{role}")
            for name in attributes
            for role in ROLES
        )
    )
