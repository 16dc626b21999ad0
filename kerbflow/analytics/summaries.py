"""Compact summaries of very large tables: sketches, heavy hitters and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    greatest,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from kerbflow.functions.clock import millis_to_date
from kerbflow.functions.geo import grid_cell
from kerbflow.operators.ranking import top_per_group
from kerbflow.sources.sightings import VEHICLE_KEY
from kerbflow.storage import materialize, materialize_with_metrics

# A theta sketch keeps the 2^14 smallest hashes: exact up to that many vehicles, then ~0.8% error.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def estimate_active_vehicles(
    zoned_observations: DataFrame, zone_col: str = "neghbor"
) -> DataFrame:
    """Estimate daily and trailing 7-day distinct vehicle counts per zone and UTC day.

    The weekly estimate merges seven daily sketches, so the observations are scanned only once.
    """
    week_window = (
        Window.partitionBy(zone_col).orderBy(unix_date("date")).rangeBetween(-6, 0)
    )
    return (
        zoned_observations.filter(col(zone_col).isNotNull())
        .groupBy(zone_col, millis_to_date("millis").alias("date"))
        .agg(
            count("*").alias("observations"),
            theta_sketch_agg(xxhash64(*VEHICLE_KEY), _SKETCH_BITS).alias("day"),
        )
        .withColumn("week", theta_union_agg("day", _SKETCH_BITS).over(week_window))
        .select(
            zone_col,
            "date",
            "observations",
            theta_sketch_estimate("day").alias("vehicles_1d"),
            theta_sketch_estimate("week").alias("vehicles_7d"),
        )
    )


def estimate_trip_quantiles(
    measured_trips: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of duration, distance and speed per provider and trip type."""
    group_key = ["provider", "type"]
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        measured_trips.unpivot(
            group_key, ["duration_min", "distance", "speed_mph"], "measure", "value"
        )
        .filter(col("value").isNotNull())
        .groupBy(*group_key, "measure")
        .agg(
            count("*").alias("n"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("value", fractions, _QUANTILE_ACCURACY).alias("estimate"),
        )
        .select(
            *group_key, "measure", "n", inline(arrays_zip("percentile", "estimate"))
        )
        .select(*group_key, "measure", "percentile", "n", "estimate")
    )


def find_dense_cells(
    observations: DataFrame, min_share: float = 0.0045, cells_per_degree: int = 1_000
) -> DataFrame:
    """Return the grid cells that contain at least `min_share` of all located observations.

    There are far fewer cells than observations, so map-side aggregation of every cell costs no
    more than a sketch would, and `estimate` is exact.
    """
    cell_counts = materialize_with_metrics(
        observations.filter("located")
        .select(inline(array(grid_cell(cells_per_degree))))
        .groupBy("cell_x", "cell_y")
        .agg(count("*").alias("estimate")),
        total=F.sum("estimate"),
    )
    total = lit(cell_counts.figures["total"]).cast("bigint")
    return cell_counts.rows.filter(col("estimate") >= min_share * total).withColumn(
        "total", total
    )


def stratified_sample(trips: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Sample up to `size` trips per provider and type, adding each trip's sampling `weight`.

    The trips with the smallest hashes are selected, so the sample is deterministic.
    """
    stratum_key = ["provider", "type"]
    trips = materialize(trips)
    sample_hash = xxhash64(lit(seed), "provider", "trip_id")
    weight = greatest(count("*") / size, lit(1.0))
    weights = trips.groupBy(*stratum_key).agg(weight.alias("weight"))
    sampled = top_per_group(trips, stratum_key, [sample_hash, "trip_id"], size)
    return sampled.join(weights, stratum_key).select(*trips.columns, "weight")
