"""Demand analytics: ridership by time and location, and its effect on fleet distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    struct,
    try_divide,
)

from kerbflow.analytics.reports import count_daily_rides
from kerbflow.functions.clock import (
    DAY_MS,
    HOUR_MS,
    day_of_week,
    hour_of_day,
    period_index,
    millis_to_timestamp,
    week_start_date,
)
from kerbflow.functions.geo import encode_cell_id, grid_cell, decode_cell_id
from kerbflow.operators.communities import find_communities
from kerbflow.operators.components import symmetrize_edges, connected_components
from kerbflow.operators.markov import steady_state
from kerbflow.operators.medians import exact_medians
from kerbflow.operators.moves import to_endpoints
from kerbflow.operators.ranking import top_per_group
from kerbflow.operators.trips import FEET_PER_MILE, of_type
from kerbflow.storage import materialize, materialize_with_metrics

# Grid resolutions for area-to-area flows (about 500 m) and for parking hotspots (about 50 m).
AREA_CELLS_PER_DEGREE = 200
HOTSPOT_CELLS_PER_DEGREE = 2_000

_CUBE_DIMENSIONS = ("provider", "type", "weekday", "hour")


def build_trip_cube(measured_trips: DataFrame) -> DataFrame:
    """Build a cube of trip metrics by provider, type, weekday and hour; null means all values."""
    facts = materialize(
        measured_trips.select(
            "provider",
            "type",
            day_of_week("millis_start").alias("weekday"),
            hour_of_day("millis_start").alias("hour"),
            col("provider").alias("owner"),
            "bike_id",
            "duration_min",
            "distance",
            "speed_mph",
        )
    )
    # Pre-aggregate per vehicle, since the cube expands every input row into 16 grouping sets.
    totals = (
        facts.groupBy(*_CUBE_DIMENSIONS, "owner", "bike_id")
        .agg(
            count("*").alias("trips"),
            F.sum("duration_min").alias("minutes"),
            F.sum("distance").alias("feet"),
        )
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            F.sum("trips").alias("trips"),
            count_distinct("owner", "bike_id").alias("vehicles"),
            (F.sum("minutes") / F.sum("trips")).alias("mean_minutes"),
            (F.sum("feet") / FEET_PER_MILE).alias("miles"),
        )
    )
    speeds = facts
    for dimension in _CUBE_DIMENSIONS:
        speeds = speeds.withColumn(dimension, explode(array(dimension, lit(None))))
    group_key = struct(*_CUBE_DIMENSIONS)
    medians = exact_medians(
        speeds.select(group_key.alias("group"), col("speed_mph").alias("value"))
    )
    return totals.join(medians, group_key == col("group"), "left").select(
        *totals.columns, col("median").alias("median_mph")
    )


def compute_net_flow(trips: DataFrame, zone_col: str = "neghbor") -> DataFrame:
    """Compute hourly departures, arrivals and net flow since midnight per provider and zone."""
    endpoints = to_endpoints(
        trips.filter(of_type("trip", "short_trip")), ["provider"], [zone_col, "millis"]
    )
    day_window = Window.partitionBy(
        "provider", zone_col, period_index("hour", DAY_MS)
    ).orderBy("hour")
    return (
        endpoints.filter(col(zone_col).isNotNull())
        .groupBy(
            "provider",
            zone_col,
            (period_index("millis", HOUR_MS) * HOUR_MS).alias("hour"),
        )
        .agg(
            count_if(col("role") == "start").alias("departures"),
            count_if(col("role") == "end").alias("arrivals"),
        )
        .withColumn(
            "running_net", F.sum(col("arrivals") - col("departures")).over(day_window)
        )
        .withColumn("hour", millis_to_timestamp("hour"))
    )


def compute_ridership_trend(trips: DataFrame) -> DataFrame:
    """Compute gap-filled daily rides per provider, with weekly trend, share and a spike flag."""
    provider_window = Window.partitionBy("provider").orderBy("date")
    prior_week_window = provider_window.rowsBetween(-7, -1)
    ride_count = col("trips")
    daily_counts = (
        count_daily_rides(trips)
        .withColumn(
            "until", coalesce(date_sub(lead("date").over(provider_window), 1), "date")
        )
        .selectExpr(
            "provider", "count", "posexplode(sequence(date, until)) AS (idle, date)"
        )
        .selectExpr("provider", "date", "IF(idle = 0, count, 0) AS trips")
    )
    week_ago_count = lag(ride_count, 7).over(provider_window)
    return daily_counts.withColumns(
        {
            "mean_7d": avg(ride_count).over(provider_window.rowsBetween(-6, 0)),
            "week_change": ride_count - week_ago_count,
            "share": try_divide(
                ride_count, F.sum(ride_count).over(Window.partitionBy("date"))
            ),
            "spike": week_ago_count.isNotNull()
            & (7 * ride_count > 2 * F.sum(ride_count).over(prior_week_window)),
        }
    )


def compute_detour_stats(
    measured_trips: DataFrame, min_distance_m: float = 200
) -> DataFrame:
    """Compute the ratio of road distance to straight-line distance per neighbourhood pair."""
    pair_cols = ["neghbor_start", "neghbor_end"]
    rides = materialize(
        measured_trips.filter(of_type("trip") & (col("route_m") > 0))
        .dropna(subset=pair_cols)
        .select(struct(*pair_cols).alias("group"), "route_m", "straight_m")
    ).filter(col("straight_m") >= min_distance_m)
    totals = rides.groupBy("group").agg(
        count("*").alias("trips"),
        (F.sum("route_m") / F.sum("straight_m")).alias("circuity"),
    )
    medians = exact_medians(
        rides.withColumn("value", try_divide("route_m", "straight_m"))
    )
    return totals.join(medians, "group").selectExpr(
        "group.*", "trips", "circuity", "median AS median_ratio"
    )


def _count_area_flows(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Count trips, as `weight`, from each origin cell `a` to each destination cell `b`."""
    return trips.groupBy(
        *group_cols,
        grid_cell(AREA_CELLS_PER_DEGREE, "_start").alias("a"),
        grid_cell(AREA_CELLS_PER_DEGREE, "_end").alias("b"),
    ).agg(count("*").alias("weight"))


def find_busiest_corridors(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` origin-destination pairs of distinct cells per provider and week."""
    rides = trips.filter(of_type("trip")).withColumn(
        "week", week_start_date("millis_start")
    )
    corridors = _count_area_flows(rides, "provider", "week").filter("a != b")
    top_corridors = top_per_group(
        corridors, ["provider", "week"], [desc("weight"), "a", "b"], top_n
    )
    return top_corridors.selectExpr(
        "provider",
        "week",
        "rank",
        "a.cell_x AS x_start",
        "a.cell_y AS y_start",
        "b.cell_x AS x_end",
        "b.cell_y AS y_end",
        "weight AS trips",
    )


def find_drop_off_hotspots(
    trips: DataFrame, share_denominator: int = 2_000
) -> DataFrame:
    """Cluster adjacent dense grid cells into drop-off hotspots.

    A dense cell has at least two drop-offs and at least 1 / `share_denominator` of all drop-offs.
    """
    cell_counts = materialize_with_metrics(
        trips.filter(of_type("trip"))
        .groupBy(grid_cell(HOTSPOT_CELLS_PER_DEGREE, "_end").alias("a"))
        .agg(count("*").alias("ends")),
        ends=F.sum("ends"),
    )
    drop_offs = col("ends")
    dense_cells = cell_counts.rows.filter(
        (drop_offs >= 2)
        & (drop_offs * share_denominator >= (cell_counts.figures["ends"] or 0))
    )
    # The cell itself and half of its neighbours; the other half are covered by symmetry.
    neighbours = [
        expr(f"struct(a.cell_x + {dx} AS cell_x, a.cell_y + {dy} AS cell_y)")
        for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    ]
    edges = dense_cells.select("a", explode(array(*neighbours)).alias("b")).join(
        dense_cells.select(col("a").alias("b")), "b", "left_semi"
    )
    # At most `share_denominator` cells can be dense, which bounds the window partition size.
    hotspot_window = Window.partitionBy("label")
    return (
        dense_cells.join(
            connected_components(_to_graph_edges(edges)),
            encode_cell_id(col("a")) == col("node"),
        )
        .withColumn("corner", F.min("a").over(hotspot_window))
        .select(
            "a.*",
            "ends",
            col("corner.cell_x").alias("hotspot_x"),
            col("corner.cell_y").alias("hotspot_y"),
            F.sum("ends").over(hotspot_window).alias("hotspot_ends"),
        )
    )


def _to_graph_edges(cell_pairs: DataFrame) -> DataFrame:
    return cell_pairs.withColumns(
        {name: encode_cell_id(col(name)) for name in ("a", "b")}
    )


def _with_node_cell(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("cell", decode_cell_id(col("node")))


def compute_stationary_distribution(
    trips: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each fleet's stationary distribution over grid cells.

    Vehicles follow the observed trip flows with probability `damping`, and otherwise move to a
    random cell.
    """
    flows = _to_graph_edges(
        _count_area_flows(trips.filter(of_type("trip")), "provider")
    )
    shares = steady_state(flows.withColumnRenamed("provider", "walk"), damping)
    return _with_node_cell(shares).selectExpr(
        "walk AS provider", "cell.*", "departures", "share"
    )


def detect_service_areas(trips: DataFrame, initial_block_size: int = 5) -> DataFrame:
    """Group grid cells into communities that riders mostly stay within.

    Communities are initialized as square blocks of `initial_block_size` cells per side.
    """
    flows = _count_area_flows(trips.filter(of_type("trip", "short_trip"))).filter(
        "a != b"
    )
    flows = materialize(flows)
    block_coords = [
        floor(col(f"a.{axis}") / initial_block_size).alias(axis)
        for axis in ("cell_x", "cell_y")
    ]
    initial_labels = symmetrize_edges(flows).select(
        encode_cell_id(col("a")).alias("node"),
        encode_cell_id(struct(*block_coords)).alias("label"),
    )
    communities = find_communities(_to_graph_edges(flows), initial_labels.distinct())
    return _with_node_cell(communities).selectExpr(
        "cell.*", "degree", "label AS community"
    )


def detect_bulk_drop_offs(trips: DataFrame) -> DataFrame:
    """Find events where several of a provider's vehicles reappear at once in one neighbourhood."""
    return (
        trips.filter(of_type("long_trip", "charge") & col("neghbor_end").isNotNull())
        .groupBy("provider", "timestamp_end", col("neghbor_end").alias("neghbor"))
        .agg(
            # No distinct count is needed: a vehicle ends at most one move per timestamp.
            count("*").alias("vehicles"),
            avg("lat_end").alias("lat"),
            avg("lon_end").alias("lon"),
            (avg("duration_s") / 3600).alias("mean_hours_away"),
            count_distinct("neghbor_start").alias("origins"),
        )
        .filter("vehicles >= 2")
    )
