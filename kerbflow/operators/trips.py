"""Build trips from moves within the service region, adding type, route, distance and speed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rint, size, try_divide, when

from kerbflow.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS, duration_text
from kerbflow.functions.geodesic import with_geodesic
from kerbflow.functions.text import battery_percent, quoted
from kerbflow.operators.lookup import salted_join
from kerbflow.operators.moves import ROLES
from kerbflow.operators.zones import ZoneIndex
from kerbflow.sources.router_replies import (
    ENDPOINT_COLUMNS,
    get_latest_responses,
    parse_route_details,
    parse_gpx_tracks,
)

# Trip classification thresholds and unit conversion factors for the published metrics.
MIN_RIDE_MS = 10 * MINUTE_MS
MAX_RIDE_MS = 2 * HOUR_MS
CHARGE_THRESHOLD_POINTS = 10
FEET_PER_METRE = 3.2808
FEET_PER_MILE = 5280
FEET_PER_MINUTE_AT_ONE_MPH = 88

# The columns of the clean trip file, in file order.
TRIP_COLUMNS = (
    "provider",
    "trip_id",
    *(
        f"{name}_{role}"
        for name in ("battery", "lat", "lon", "timestamp", "neghbor", "ward")
        for role in ("end", "start")
    ),
    "bike_id",
    "type",
    "duration",
    "duration_min",
    "distance",
    "time",
    "speed_mph",
)
_TRIP_NATURAL_KEY = ("bike_id", "millis_start")


def of_type(*types: str) -> Column:
    """Return a predicate matching trips of any of the given types."""
    return col("type").isin(*types)


def filter_within_fence(moves: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Keep moves with both endpoints strictly inside the geofence; add zones and `straight_m`."""
    return filter_tagged_within_fence(zones.tag_ends(moves), zones)


def filter_tagged_within_fence(tagged_moves: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Like `filter_within_fence`, for moves whose endpoints are already tagged by the index."""
    west, south, east, north = zones.extent
    inside = tagged_moves.filter("inside_start AND inside_end")
    return with_geodesic(
        inside.drop("inside_start", "inside_end"), east - west + north - south
    )


def was_charged() -> Column:
    """Return whether a classified trip's battery level rose by more than the charge threshold."""
    battery_delta = col("battery_pct_end") - col("battery_pct_start")
    # The epsilon stops floating-point error from turning a rise of exactly 10 points into a charge.
    return battery_delta > CHARGE_THRESHOLD_POINTS + 1e-9


def classify(moves: DataFrame, detect_charging: bool = True) -> DataFrame:
    """Add the duration columns and `type`: 'long_trip', 'short_trip', 'charge' or 'trip'.

    If `detect_charging` is set, battery strings are parsed into fractions. Otherwise they keep
    their raw values and no trip is classified as a charge.
    """
    elapsed_ms = col("millis_end") - col("millis_start")
    trip_type = when(elapsed_ms > MAX_RIDE_MS, "long_trip").when(
        elapsed_ms < MIN_RIDE_MS, "short_trip"
    )
    if detect_charging:
        moves = moves.withColumns(
            {
                f"battery_pct_{role}": battery_percent(f"battery_{role}")
                for role in ROLES
            }
        ).withColumns(
            {f"battery_{role}": col(f"battery_pct_{role}") / 100 for role in ROLES}
        )
        trip_type = trip_type.when(was_charged(), "charge")
    return moves.withColumns(
        {
            "duration": duration_text(elapsed_ms),
            "duration_s": elapsed_ms / SECOND_MS,
            "duration_min": rint(elapsed_ms / MINUTE_MS).cast("bigint"),
            "type": trip_type.otherwise("trip"),
        }
    )


def attach_routes(
    trips: DataFrame, responses: DataFrame, profile: str = "car"
) -> DataFrame:
    """Left join router responses on exact trip endpoints to add `route_m` and `time`."""
    routes = parse_route_details(
        get_latest_responses(responses, "json", profile).select(
            *ENDPOINT_COLUMNS, "body"
        )
    )
    # Spark greatly underestimates parsed response sizes and would broadcast millions of rows.
    routes = routes.withColumnRenamed("distance", "route_m").hint("merge")
    return salted_join(trips, routes, ENDPOINT_COLUMNS, _TRIP_NATURAL_KEY, "left")


def attach_lines(
    trips: DataFrame, responses: DataFrame, profile: str = "car"
) -> DataFrame:
    """Keep trips whose GPX track has at least two points, and add the track as `line`.

    Each track is parsed once, even if several trips share it. Unreferenced tracks are not parsed.
    """
    gpx_responses = get_latest_responses(responses, "gpx", profile).select(
        *ENDPOINT_COLUMNS, "body"
    )
    matched = gpx_responses.join(
        trips.select(*ENDPOINT_COLUMNS).distinct(), list(ENDPOINT_COLUMNS), "left_semi"
    )
    # Avoid a broadcast join: tracks are many times larger than their file sizes suggest.
    tracks = parse_gpx_tracks(matched).filter(size("line") >= 2).hint("merge")
    return salted_join(trips, tracks, ENDPOINT_COLUMNS, _TRIP_NATURAL_KEY)


def measure(routed_trips: DataFrame, fill_unrouted: bool = False) -> DataFrame:
    """Add `distance` in feet, `speed_mph`, and `basis`, which records how distance was derived.

    A 0 m route means both endpoints snapped to the same point on the road network, so it falls back
    to the straight-line distance. With `fill_unrouted`, so do missing and failed routes.
    """
    route = col("route_m")
    basis = (
        when(route.isNull(), "unrouted")
        .when(route == 0, "zero_route")
        .otherwise("routed")
    )
    use_straight_line = (route == 0) | (route.isNull() & lit(fill_unrouted))
    metres = when(use_straight_line, col("straight_m")).otherwise(route)
    speed = try_divide("distance", "duration_min") / FEET_PER_MINUTE_AT_ONE_MPH
    return routed_trips.withColumns(
        {"basis": basis, "distance": metres * FEET_PER_METRE}
    ).withColumn("speed_mph", speed)


def select_published_columns(
    trips: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the clean trip columns, followed by the end and start values of each extra column."""
    extras = [
        quoted(f"{name}_{role}") for name in extra_columns for role in ("end", "start")
    ]
    return trips.select(*TRIP_COLUMNS, *extras)
