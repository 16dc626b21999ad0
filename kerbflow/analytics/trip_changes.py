"""Diff the trips of a release against the previous release."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from kerbflow.operators.trips import TRIP_COLUMNS

# Stable natural key. Trip ids shift whenever a late-arriving file adds or removes a trip.
TRIP_KEY = ["provider", "bike_id", "timestamp_start"]


def extract_trip_contents(trips: DataFrame) -> DataFrame:
    """Select each trip's key, its id and a `content` struct of its other standard columns.

    Content is cast to strings because battery columns are numeric in some releases and strings in
    others.
    """
    content_cols = [name for name in TRIP_COLUMNS if name not in (*TRIP_KEY, "trip_id")]
    content = struct(*(col(name).cast("string") for name in content_cols)).alias(
        "content"
    )
    return trips.select(*TRIP_KEY, "trip_id", content)


def trip_id_map(old: DataFrame, new: DataFrame) -> DataFrame:
    """Map old to new trip ids across two `extract_trip_contents` results, one row per trip.

    `change` is 'added' or 'removed' if the trip is on only one side, 'revised' if its content
    differs, 'renumbered' if only its id differs, and 'same' otherwise.
    """
    old, new = (
        trips.toDF(*TRIP_KEY, f"{prefix}_trip_id", f"{prefix}_content")
        for prefix, trips in (("old", old), ("new", new))
    )
    change_type = (
        when(isnull("old_trip_id"), "added")
        .when(isnull("new_trip_id"), "removed")
        .when(col("old_content") != col("new_content"), "revised")
        .when(col("old_trip_id") != col("new_trip_id"), "renumbered")
        .otherwise("same")
    )
    joined = old.join(new, TRIP_KEY, "full")
    return joined.select(
        *TRIP_KEY, "old_trip_id", "new_trip_id", change_type.alias("change")
    )
