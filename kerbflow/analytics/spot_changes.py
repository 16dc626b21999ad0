"""Infer pick-ups and drop-offs from positions alone, for feeds without stable vehicle ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, when

from kerbflow.functions.clock import MINUTE_MS, millis_to_timestamp
from kerbflow.operators.nearest import nearest_site
from kerbflow.operators.sizing import with_join_hint
from kerbflow.operators.timelines import Timeline, with_neighbours
from kerbflow.storage import materialize, materialize_with_metrics

MAX_POLL_GAP_MS = 15 * MINUTE_MS
DRIFT_M = 20


def infer_trip_endpoints(
    typed_sightings: DataFrame,
    max_gap_ms: int = MAX_POLL_GAP_MS,
    drift_m: float = DRIFT_M,
) -> DataFrame:
    """Return positions vacated (`role` 'start') or newly occupied ('end') between polls.

    A provider's consecutive polls are compared unless they are more than `max_gap_ms` apart. A
    vacated and a newly occupied position within `drift_m` of each other are treated as GPS drift
    of one parked vehicle and excluded.
    """
    positions = typed_sightings.filter("located AND millis IS NOT NULL")
    pair_key = ["provider", "earlier_poll"]
    millis = col("millis")
    polls = materialize(positions.select("provider", "millis").distinct())
    polls = with_neighbours(polls, Timeline(("provider",)))
    # Each poll belongs to up to two pairs, once as the earlier poll and once as the later one.
    pair_starts = (
        when(col("next_millis") - millis <= max_gap_ms, millis),
        when(millis - col("prev_millis") <= max_gap_ms, col("prev_millis")),
    )
    earlier_poll = explode(array_compact(array(*pair_starts))).alias("earlier_poll")
    paired = materialize_with_metrics(polls.select("provider", "millis", earlier_poll))
    changes = materialize(
        positions.join(
            with_join_hint(paired.rows, paired.count), ["provider", "millis"]
        )
        .groupBy(*pair_key, "lat", "lon")
        .agg(F.min(millis).alias("millis"), F.max(millis).alias("last_millis"))
        .filter("millis = last_millis")
        .selectExpr(*pair_key, "lat", "lon", "millis", "millis = earlier_poll AS gone")
    )
    drift_candidates = changes.selectExpr(
        *pair_key,
        "NOT gone AS gone",
        "0 AS site_id",
        "lat AS site_lat",
        "lon AS site_lon"
    )
    position_key = [*pair_key, "lat", "lon"]
    join_key = [*pair_key, "gone"]
    drift = nearest_site(
        changes, drift_candidates, position_key, drift_m, on=join_key, momentary=True
    )
    return changes.join(drift, position_key, "left_anti").select(
        "provider",
        millis_to_timestamp("millis").alias("timestamp"),
        when(col("gone"), "start").otherwise("end").alias("role"),
        "lat",
        "lon",
    )
