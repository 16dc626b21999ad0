"""Normalization of the sightings archive into typed observations.

An observation is one vehicle seen in one poll. Vehicles are keyed by (`provider`, `bike_id`),
matched exactly, and their observations are ordered by `millis`, then by the unique `seq`.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kerbflow.functions.clock import (
    HOUR_MS,
    epoch_to_millis,
    timestamp_to_micros,
    millis_to_timestamp,
)
from kerbflow.functions.text import battery_percent, finite_or_null, is_numeric_id

VEHICLE_KEY = ("provider", "bike_id")
# Maximum delay between poll and load for a sighting to count as on time.
ALLOWED_DELAY_MS = HOUR_MS


def normalize_sightings(sightings: DataFrame) -> DataFrame:
    """Normalize time units, coordinates and battery levels, and add `available` and `located`."""
    lat, lon = col("lat"), col("lon")
    has_valid_location = (
        (F.abs(lat) <= 85) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    )
    is_unavailable = col("is_reserved").eqNullSafe(1) | col("is_disabled").eqNullSafe(1)
    return sightings.withColumns(
        {
            "seq": col("sighting_id"),
            "millis": epoch_to_millis("last_updated"),
            "lat": finite_or_null(lat),
            "lon": finite_or_null(lon),
            "battery_pct": battery_percent("battery"),
            "available": ~is_unavailable,
            "located": has_valid_location.eqNullSafe(True),
        }
    ).withColumn("timestamp", millis_to_timestamp("millis"))


def is_observation() -> Column:
    """Return whether a normalized sighting has a vehicle ID and a valid timestamp."""
    return expr("bike_id IS NOT NULL AND millis IS NOT NULL")


def to_observations(sightings: DataFrame) -> DataFrame:
    """Normalize sightings and filter to valid observations, without deduplicating."""
    return normalize_sightings(sightings).filter(is_observation())


def _delay_micros() -> Column:
    return timestamp_to_micros("loaded_at") - col("millis") * 1000


def is_on_time() -> Column:
    """Return whether an observation was loaded at or after its poll, within the allowed delay."""
    return _delay_micros().between(0, ALLOWED_DELAY_MS * 1000)


def is_late() -> Column:
    """Return whether an observation was loaded more than the allowed delay after its poll."""
    return _delay_micros() > ALLOWED_DELAY_MS * 1000


def drop_numeric_ids(observations: DataFrame, providers: Collection[str]) -> DataFrame:
    """Drop observations with legacy all-numeric IDs for providers that changed their ID scheme."""
    is_legacy_id = col("provider").isin(list(providers)) & is_numeric_id(col("bike_id"))
    return observations.filter(~is_legacy_id)
