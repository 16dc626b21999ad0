"""Map matching for vehicles that remain in the feed during a ride.

Implements the hidden Markov model of Newson and Krumm (2009). Each GPS fix has a candidate point on
every nearby street, and closer candidates have a higher emission probability. A transition between
candidates is more likely the closer its road distance is to the straight-line distance of the fixes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    collect_list,
    cos,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    radians,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kerbflow.analytics.roads import NODE_PAIR_KEY, RoadNetwork, path_to_edges
from kerbflow.analytics.vehicles import SHORTEST_LEG_M
from kerbflow.functions.clock import SECOND_MS, millis_to_timestamp
from kerbflow.functions.geo import METRES_PER_DEGREE, great_circle_metres, grid_cell
from kerbflow.operators.lookup import salted_join
from kerbflow.operators.moves import ROLES, find_moves, to_endpoints
from kerbflow.operators.sizing import with_join_hint
from kerbflow.operators.timelines import Timeline, with_neighbours, with_running_total
from kerbflow.operators.trips import MIN_RIDE_MS
from kerbflow.operators.viterbi import min_cost_chains
from kerbflow.sources.router_replies import ENDPOINT_COLUMNS
from kerbflow.sources.sightings import VEHICLE_KEY
from kerbflow.storage import materialize, materialize_with_metrics

MAX_SPEED_M_PER_S = 12
# Typical distance from a GPS fix to its street. The candidate search radius is three times this.
POSITION_ERROR_M = 70
# Typical difference between a hop's road distance and its straight-line distance.
DETOUR_M = 150

_GPS_FIX_COLUMNS = ("millis", "lat", "lon")
_RIDE_KEY = [*VEHICLE_KEY, "ride_millis"]
_HOP_KEY = [*_RIDE_KEY, "hop_no", "millis_end"]
_HOPS_PER_BLOCK = 4096
_STEPS_PER_TASK = 400_000


def _with_block_id(hops: DataFrame) -> DataFrame:
    return hops.withColumn("block", expr(f"hop_no div {_HOPS_PER_BLOCK}"))


def extract_ride_hops(observations: DataFrame) -> DataFrame:
    """Extract ride hops: brief moves at a plausible speed, in sequences of two or more.

    `ride_millis` is the ride's start time and `hop_no` is the zero-based hop index. Rides are never
    split by duration, even for a vehicle ID that appears to move continuously.
    """
    start = col("millis_start")
    end = col("millis_end")
    metres = col("hop_m")
    hops = (
        find_moves(observations.filter("located"))
        .withColumn("hop_m", great_circle_metres(*map(col, ENDPOINT_COLUMNS)))
        .filter(end - start < MIN_RIDE_MS)
        .filter(
            metres.between(
                SHORTEST_LEG_M, (end - start) / SECOND_MS * MAX_SPEED_M_PER_S
            )
        )
    )
    # Consecutive hops must match on position and time, which is rare when many vehicles share an ID.
    hops = hops.withColumns(
        {
            role: struct(*(col(f"{c}_{role}").alias(c) for c in _GPS_FIX_COLUMNS))
            for role in ROLES
        }
    )
    continues_ride = expr("prev_end <=> start")
    timeline = Timeline(VEHICLE_KEY, "millis_start")
    chained_hops = with_neighbours(
        hops,
        timeline,
        ["end"],
        ["start"],
        keep=continues_ride | expr("end = next_start"),
    )
    numbered_hops = materialize(
        chained_hops.withColumns(
            {"opens": (~continues_ride).cast("int"), "one": lit(1)}
        )
    )
    numbered_hops = with_running_total(numbered_hops, timeline, "opens", "ride_no")
    numbered_hops = materialize(
        with_running_total(materialize(numbered_hops), timeline, "one", "hop_no")
    )
    rides = numbered_hops.filter("opens = 1").selectExpr(
        *VEHICLE_KEY, "ride_no", "millis_start AS ride_millis", "hop_no AS first_hop"
    )
    return (
        salted_join(numbered_hops, rides, [*VEHICLE_KEY, "ride_no"], ["hop_no"])
        .withColumn("hop_no", col("hop_no") - col("first_hop"))
        .select(*_HOP_KEY, "hop_m", *ENDPOINT_COLUMNS)
    )


def match_rides(
    hops: DataFrame,
    network: RoadNetwork,
    position_error_m: float = POSITION_ERROR_M,
    detour_m: float = DETOUR_M,
) -> DataFrame:
    """Return one row per street (`src`, `dst`) on each ride's most likely path, indexed by `pos`.

    `network` must have a single profile. `reached_by` is the time of the first observation on or
    after the street, and `offset_m` is that observation's distance from its matched street. A hop
    with no nearby street or no connecting route produces one row with a null street.
    """
    hops = materialize(hops)
    fixes = to_endpoints(hops, [*_HOP_KEY, "hop_m"], ["lat", "lon"])
    transitions = _build_candidate_transitions(
        _find_candidate_points(fixes, network, 3 * position_error_m), network
    )
    initial_offset = when(col("hop_no") == 0, col("start.offset_m"))
    squared_error = F.pow(zeroifnull(initial_offset), 2) + F.pow("end.offset_m", 2)
    cost = (
        squared_error / (2 * position_error_m**2)
        + F.abs(col("road_m") - col("hop_m")) / detour_m
    )
    lattice = transitions.select(
        *_HOP_KEY,
        col("hop_no").alias("stage"),
        xxhash64("start.src", "start.dst").alias("source"),
        xxhash64("end.src", "end.dst").alias("target"),
        cost.alias("cost"),
        *(struct(f"{role}.src", f"{role}.dst").alias(role) for role in ROLES),
        "end.offset_m",
        "stays",
        *NODE_PAIR_KEY,
    )
    matched_hops = materialize(min_cost_chains(lattice, _RIDE_KEY))
    unmatched_hops = hops.select(*_HOP_KEY).join(matched_hops, _HOP_KEY, "left_anti")
    ride_streets = _expand_matched_streets(matched_hops, network).unionByName(
        unmatched_hops, allowMissingColumns=True
    )
    ride_streets = materialize(_with_block_id(ride_streets).withColumn("one", lit(1)))
    timeline = Timeline(tuple(_RIDE_KEY), "millis_end", "in_hop")
    return with_running_total(ride_streets, timeline, "one", "place").select(
        *VEHICLE_KEY,
        millis_to_timestamp("ride_millis").alias("ride_start"),
        (col("place") - 1).cast("int").alias("pos"),
        "street.*",
        millis_to_timestamp("millis_end").alias("reached_by"),
        "offset_m",
    )


def _find_candidate_points(
    fixes: DataFrame, network: RoadNetwork, radius_m: float
) -> DataFrame:
    """Project each hop's endpoints onto nearby streets, returning `start` and `end` arrays."""
    radius_deg = radius_m / METRES_PER_DEGREE
    streets = network.edges.rows.filter("src != dst").groupBy("profile", "src", "dst")
    streets = streets.agg(F.min("length_m").alias("length_m"))
    for end in ("src", "dst"):
        renames = {"node_id": end, "lat": f"lat_{end}", "lon": f"lon_{end}"}
        streets = streets.join(network.nodes.withColumnsRenamed(renames), end)
    margins = {
        "lon": radius_deg / greatest(cos(radians("lat_src")), lit(0.05)),
        "lat": radius_deg,
    }
    for cell, axis in (("cell_x", "lon"), ("cell_y", "lat")):
        low = least(f"{axis}_src", f"{axis}_dst") - margins[axis]
        high = greatest(f"{axis}_src", f"{axis}_dst") + margins[axis]
        streets = streets.withColumn(
            cell,
            explode(
                sequence(floor(low * (1 / radius_deg)), floor(high * (1 / radius_deg)))
            ),
        )
    street_index = materialize_with_metrics(streets)

    # Use a local equirectangular projection in metres, centred on the GPS fix.
    metres_per_lon_degree = f"{METRES_PER_DEGREE}D * cos(radians(lat))"
    candidate = expr(
        "struct(src, dst, along * length_m AS from_src_m, length_m, offset_m)"
    )
    return (
        fixes.select("*", inline(array(grid_cell(1 / radius_deg))))
        .join(
            with_join_hint(street_index.rows, street_index.count), ["cell_x", "cell_y"]
        )
        .selectExpr(
            "*",
            f"(lon_src - lon) * {metres_per_lon_degree} AS x",
            f"(lat_src - lat) * {METRES_PER_DEGREE}D AS y",
            f"(lon_dst - lon_src) * {metres_per_lon_degree} AS dx",
            f"(lat_dst - lat_src) * {METRES_PER_DEGREE}D AS dy",
            "least(greatest(try_divide(-x * dx - y * dy, dx * dx + dy * dy), 0), 1) AS along",
            "hypot(x + along * dx, y + along * dy) AS offset_m",
        )
        .filter(col("offset_m") <= radius_m)
        .groupBy(*_HOP_KEY, "hop_m", "profile")
        .agg(
            *(
                collect_list(when(col("role") == role, candidate)).alias(role)
                for role in ROLES
            )
        )
    )


def _build_candidate_transitions(
    candidates: DataFrame, network: RoadNetwork
) -> DataFrame:
    """Return all routable start-to-end candidate transitions per hop, with distance `road_m`.

    A hop has hundreds of transitions but few distinct nodes, so only node pairs are routed. The
    transitions are exploded after repartitioning by ride, in the task that selects the best path.
    """
    node_exprs = (
        "array_distinct(start.dst) AS origins",
        "array_distinct(end.src) AS destinations",
    )
    hops = materialize_with_metrics(
        candidates.selectExpr(
            "*", *node_exprs, "monotonically_increasing_id() AS hop_id"
        ),
        steps=F.sum(size("start").cast("bigint") * size("end")),
    )
    pairs = hops.rows.selectExpr("*", "posexplode(origins) AS (i, origin)")
    pairs = pairs.selectExpr("*", "posexplode(destinations) AS (j, destination)")
    pairs = pairs.selectExpr(
        "hop_id", *NODE_PAIR_KEY, "i * size(destinations) + j AS pair_no"
    )
    routes = network.between(pairs).select(*NODE_PAIR_KEY, "length_m")
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        (hops.figures["steps"] or 0) // _STEPS_PER_TASK + 1, parallelism
    )
    sorted_pairs = sort_array(collect_list(struct("pair_no", "length_m")))
    lengths = salted_join(pairs, routes, NODE_PAIR_KEY, ["hop_id"], "left").groupBy(
        "hop_id"
    )
    lengths = lengths.agg(sorted_pairs["length_m"].alias("lengths"))
    node_distance_sql = """lengths[(array_position(origins, origin) - 1) * size(destinations)
        + array_position(destinations, destination) - 1]"""
    road_distance_sql = f"IF(stays, 0, start.length_m + {node_distance_sql}) - start.from_src_m + end.from_src_m"
    return (
        hops.rows.join(lengths.hint("merge"), "hop_id")
        .repartition(num_partitions, *_RIDE_KEY)
        .withColumn("start", explode("start"))
        .withColumn("end", explode("end"))
        .selectExpr(
            "*",
            "start.dst AS origin",
            "end.src AS destination",
            "start.src = end.src AND start.dst = end.dst"
            " AND start.from_src_m <= end.from_src_m AS stays",
        )
        .withColumn("road_m", expr(road_distance_sql))
        .filter(col("road_m").isNotNull())
    )


def _expand_matched_streets(matched_hops: DataFrame, network: RoadNetwork) -> DataFrame:
    start, end = map(col, ROLES)
    # A hop's first street duplicates the previous hop's last, except at the start or after a break.
    first_street = when(~col("prev_end").eqNullSafe(start), array(start))
    remaining_streets = when(~col("stays"), array_append(path_to_edges("path"), end))
    hops = with_neighbours(
        _with_block_id(matched_hops), Timeline(tuple(_RIDE_KEY), "millis_end"), ["end"]
    )
    return (
        salted_join(
            hops,
            network.between(matched_hops, with_nodes=True),
            NODE_PAIR_KEY,
            _HOP_KEY,
            "left",
        )
        .withColumn(
            "streets", flatten(array_compact(array(first_street, remaining_streets)))
        )
        .select(*_HOP_KEY, "offset_m", posexplode("streets").alias("in_hop", "street"))
    )
