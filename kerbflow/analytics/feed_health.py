"""Feed health checks: outages, invalid rows and vehicle id changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
    struct,
    when,
)

from kerbflow.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    millis_to_date,
    period_index,
    millis_to_timestamp,
)
from kerbflow.functions.text import is_numeric_id
from kerbflow.operators.moves import to_endpoints
from kerbflow.operators.sizing import task_count
from kerbflow.operators.timelines import (
    Timeline,
    split_skewed_days,
    with_neighbours,
    with_running_total,
)
from kerbflow.sources.sightings import VEHICLE_KEY, is_late
from kerbflow.storage import materialize

MAX_POLL_GAP_MS = 15 * MINUTE_MS
_POLL_TIMELINE = Timeline(("provider",))


def count_vehicles_per_poll(observations: DataFrame) -> DataFrame:
    """Count the distinct `vehicles` in each poll, identified by provider and timestamp."""
    return observations.groupBy("provider", "millis").agg(
        count_distinct("bike_id").alias("vehicles")
    )


def find_outages(
    observations: DataFrame, moves: DataFrame, max_gap_ms: int = MAX_POLL_GAP_MS
) -> DataFrame:
    """Find gaps in each provider's polling and count the moves that span each gap.

    Moves start and end at polls, so the number in progress during a gap is a running sum of starts
    minus ends. This avoids a range join between moves and gaps.
    """
    active_delta = when(col("role") == "start", 1).otherwise(-1)
    move_deltas = (
        to_endpoints(moves, ["provider"], ["millis"])
        .groupBy("provider", "millis")
        .agg(F.sum(active_delta).alias("change"))
    )
    polls = count_vehicles_per_poll(observations).join(
        move_deltas, ["provider", "millis"], "left"
    )
    polls = split_skewed_days(materialize(polls.fillna(0)), _POLL_TIMELINE)
    polls = with_running_total(polls, _POLL_TIMELINE, "change", "moves_across")
    gap_ms = col("next_millis") - col("millis")
    return with_neighbours(polls, _POLL_TIMELINE, keep=gap_ms > max_gap_ms).select(
        "provider",
        millis_to_timestamp("millis").alias("gap_start"),
        millis_to_timestamp("next_millis").alias("gap_end"),
        gap_ms.alias("gap_ms"),
        col("vehicles").alias("vehicles_before"),
        "moves_across",
    )


def compute_daily_quality(typed_sightings: DataFrame) -> DataFrame:
    """Compute data quality metrics per provider and UTC day.

    Counts null ids, invalid positions, duplicates, conflicting positions and late rows.
    """
    is_located = col("located")
    has_id = col("bike_id").isNotNull()
    lat = when(is_located, col("lat"))
    lon = when(is_located, col("lon"))
    # Repartition first: the grouping key is nearly unique, so map-side aggregation would only make
    # each scan task hold its entire input split.
    timestamp_stats = (
        typed_sightings.filter(col("millis").isNotNull())
        .select(
            *VEHICLE_KEY, "millis", "lat", "lon", "located", is_late().alias("is_late")
        )
        .repartition(task_count(typed_sightings), *VEHICLE_KEY, "millis")
        .groupBy(*VEHICLE_KEY, "millis")
        .agg(
            count("*").alias("rows"),
            count_if(~is_located).alias("unlocated"),
            ((F.min(lat) < F.max(lat)) | (F.min(lon) < F.max(lon))).alias("conflict"),
            count_if("is_late").alias("late"),
        )
    )
    observation_metrics = {
        "unlocated": col("unlocated"),
        "repeats": col("rows") - 1,
        "conflicts": col("conflict").eqNullSafe(True).cast("bigint"),
        "late": col("late"),
    }
    return timestamp_stats.groupBy(
        "provider", millis_to_date("millis").alias("date")
    ).agg(
        F.sum("rows").alias("sightings"),
        F.sum(when(has_id, 0).otherwise(col("rows"))).alias("null_ids"),
        *(
            F.sum(when(has_id, metric).otherwise(0)).alias(name)
            for name, metric in observation_metrics.items()
        ),
    )


def detect_id_changes(
    observations: DataFrame, max_gap_ms: int = MAX_POLL_GAP_MS
) -> DataFrame:
    """Match each numeric id to the new id first seen at its last location within `max_gap_ms`.

    Only one-to-one matches are returned. Candidates are counted in sliding windows rather than
    enumerated, since many ids can disappear and appear at one depot at the same time.
    """
    is_old = is_numeric_id(col("bike_id"))
    sighting = struct("millis", "seq", "lat", "lon")
    location_key = ["provider", "lat", "lon"]
    id_events = (
        observations.filter("located")
        .groupBy(*VEHICLE_KEY)
        .agg(when(is_old, F.max(sighting)).otherwise(F.min(sighting)).alias("seen"))
        .select(*VEHICLE_KEY, "seen.*")
        .groupBy(*location_key, "millis")
        .agg(
            count_if(is_old).alias("old_ids"),
            count_if(~is_old).alias("new_ids"),
            F.max(when(is_old, struct("bike_id", "millis"))).alias("old"),
            F.max(when(~is_old, struct("bike_id", "millis"))).alias("new"),
        )
    )
    # Partition each location's history into time buckets. Rows near a boundary are replicated to
    # the adjacent bucket so that its window frames are complete.
    bucket_ms = max(HOUR_MS, max_gap_ms)
    millis = col("millis")
    overlapping_buckets = sequence(
        period_index(millis - max_gap_ms, bucket_ms),
        period_index(millis + max_gap_ms, bucket_ms),
    )
    bucket_window = Window.partitionBy(*location_key, "slice").orderBy("millis")
    lookahead = bucket_window.rangeBetween(1, max_gap_ms)
    lookback = bucket_window.rangeBetween(-max_gap_ms, -1)
    candidate_pairs = (
        id_events.withColumn("slice", explode(overlapping_buckets))
        .withColumns(
            {
                "successor": when(
                    F.sum("new_ids").over(lookahead) == 1, F.max("new").over(lookahead)
                ),
                "forerunner": when(
                    F.sum("old_ids").over(lookback) == 1, F.max("old").over(lookback)
                ),
            }
        )
        .filter(col("slice") == period_index(millis, bucket_ms))
        .selectExpr(
            "provider",
            """inline(array(
                named_struct('old', IF(old_ids = 1, old, NULL), 'new', successor),
                named_struct('old', forerunner, 'new', IF(new_ids = 1, new, NULL))))""",
        )
        .dropna()
    )
    return (
        candidate_pairs.groupBy("provider", "old", "new")
        .count()
        .filter(col("count") == 2)
        .select(
            "provider",
            col("old.bike_id").alias("old_id"),
            col("new.bike_id").alias("new_id"),
            millis_to_timestamp("old.millis").alias("old_last_seen"),
            millis_to_timestamp("new.millis").alias("new_first_seen"),
        )
    )
