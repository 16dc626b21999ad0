"""Build requests for an external routing service. Nothing in this module sends them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    format_string,
    lit,
    when,
    zeroifnull,
)

from kerbflow.errors import UsageError
from kerbflow.functions.text import coordinate_text
from kerbflow.sources.router_replies import (
    ENDPOINT_COLUMNS,
    PROFILES,
    get_latest_route_details,
    get_latest_tracks,
)

# Endpoint of a locally hosted router, and its query string format.
LOCAL_ROUTER_URL = "http://127.0.0.1:8989/route"
_QUERY_TEMPLATE = "?point=%s%%2C%s&point=%s%%2C%s&type=%s&instructions=false&vehicle=%s"
REQUEST_TYPES = ["json", "gpx"]


def build_request_urls(
    trips: DataFrame, base_url: str = LOCAL_ROUTER_URL, profile: str = "car"
) -> DataFrame:
    """Build two request URLs per trip: JSON for distance and duration, and GPX for the track."""
    if profile not in PROFILES:
        raise UsageError(
            f"Unknown profile {profile!r}; choose from {', '.join(PROFILES)}."
        )
    coordinates = [coordinate_text(col(name)) for name in ENDPOINT_COLUMNS]
    query = format_string(_QUERY_TEMPLATE, *coordinates, "req_type", lit(profile))
    return trips.withColumn("req_type", explode(lit(REQUEST_TYPES))).select(
        "provider", "trip_id", "req_type", concat(lit(base_url), query).alias("url")
    )


def find_unserved_requests(
    trips: DataFrame, responses: DataFrame, profile: str = "car"
) -> DataFrame:
    """Return the distinct requests for `trips` whose latest response is 'missing' or 'failed'."""
    request_key = [*ENDPOINT_COLUMNS, "req_type"]
    responses = responses.filter(col("vehicle") == profile)
    required = (
        trips.groupBy(*ENDPOINT_COLUMNS)
        .agg(count("*").alias("trips"))
        .withColumn("req_type", explode(lit(REQUEST_TYPES)))
    )
    with_distance = get_latest_route_details(responses).filter(
        col("distance").isNotNull()
    )
    served = with_distance.select(
        *ENDPOINT_COLUMNS, lit("json").alias("req_type")
    ).unionByName(
        get_latest_tracks(responses).select(
            *ENDPOINT_COLUMNS, lit("gpx").alias("req_type")
        )
    )
    attempts = responses.groupBy(*request_key).agg(
        count_distinct("response_id").alias("attempts")
    )
    return (
        required.join(served, request_key, "left_anti")
        .join(attempts, request_key, "left")
        .select(
            *request_key,
            "trips",
            zeroifnull("attempts").alias("attempts"),
            when(col("attempts").isNull(), "missing")
            .otherwise("failed")
            .alias("reason"),
        )
    )
