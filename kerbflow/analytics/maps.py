"""Map layers derived from trips: street loads, rasters, tiles and event extracts."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from kerbflow.functions.clock import datetime_to_millis
from kerbflow.functions.geo import (
    great_circle_metres,
    mercator_x,
    mercator_y,
    tile_x,
    tile_y,
)
from kerbflow.operators.moves import ROLES, to_endpoints
from kerbflow.operators.polylines import (
    BoundingBox,
    simplified_vertex_indices,
    in_box,
    segments_of,
    intersects_box,
    with_cells_crossed,
)
from kerbflow.operators.trips import of_type
from kerbflow.operators.zones import ZoneIndex
from kerbflow.storage import materialize


@dataclass(frozen=True)
class Event:
    """An event's bounding box and UTC time range, from `begins` (inclusive) to `ends` (exclusive)."""

    begins: datetime
    ends: datetime
    grounds: BoundingBox


def compute_segment_load(trips_with_lines: DataFrame) -> DataFrame:
    """Count trips and distinct providers per undirected street segment."""

    def to_undirected(segment: Column) -> Column:
        endpoints = segment["a"], segment["b"]
        return struct(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))

    # Sort first to deduplicate a line's segments without comparing every pair.
    sorted_segments = sort_array(transform(segments_of("line"), to_undirected))
    distinct_segments = expr(
        "filter(segments, (s, i) -> i = 0 OR s != segments[i - 1])"
    )
    return (
        trips_with_lines.select("provider", sorted_segments.alias("segments"))
        .select("provider", inline(distinct_segments))
        .filter("a != b")
        .groupBy(
            *(col(end)[c].alias(f"{c}_{end}") for end in "ab" for c in ("lon", "lat"))
        )
        .agg(count("*").alias("trips"), count_distinct("provider").alias("providers"))
    )


def compute_line_density(trips: DataFrame, cell_m: float = 250) -> DataFrame:
    """Count the straight trip lines that cross, and that start in, each Web Mercator raster cell."""
    start, end = (
        (
            mercator_x(col(f"lon_{role}")) / cell_m,
            mercator_y(col(f"lat_{role}")) / cell_m,
        )
        for role in ROLES
    )
    lines = trips.select(*start, *end).toDF("x1", "y1", "x2", "y2")
    return (
        with_cells_crossed(lines, (col("x1"), col("y1")), (col("x2"), col("y2")))
        .groupBy("cell_x", "cell_y")
        .agg(
            count("*").alias("lines"),
            expr("count_if(cell_x = floor(x1) AND cell_y = floor(y1)) AS starts"),
        )
    )


def find_event_trips(trips_with_lines: DataFrame, event: Event) -> DataFrame:
    """Return routed trips that overlap the event's area and time, with their spatial `relation`."""
    starts_inside = in_box(element_at("line", 1), event.grounds)
    ends_inside = in_box(element_at("line", -1), event.grounds)
    relation = (
        when(starts_inside & ends_inside, "within")
        .when(starts_inside, "from")
        .when(ends_inside, "to")
        .otherwise("through")
    )
    return trips_with_lines.filter(
        ~of_type("long_trip")
        & (col("millis_start") < datetime_to_millis(event.ends))
        & (col("millis_end") >= datetime_to_millis(event.begins))
        & intersects_box("line", event.grounds)
    ).withColumn("relation", relation)


def build_tile_pyramid(trips: DataFrame, zooms: range = range(10, 19)) -> DataFrame:
    """Count ride starts and ends per provider and web map tile, rolling up from the highest zoom."""
    max_zoom = max(zooms)
    counts = (
        to_endpoints(trips.filter(of_type("trip")), ["provider"], ["lat", "lon"])
        .groupBy(
            "provider",
            tile_x(col("lon"), max_zoom).alias("x"),
            tile_y(col("lat"), max_zoom).alias("y"),
        )
        .agg(*(count_if(col("role") == role).alias(f"{role}s") for role in ROLES))
    )
    tile_columns = [
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}") for axis in "xy"
    ]
    return (
        counts.withColumn("zoom", explode(lit(list(zooms))))
        .groupBy("provider", "zoom", *tile_columns)
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )


def compute_zone_mileage(
    trips_with_lines: DataFrame, zones: ZoneIndex, kind: str
) -> DataFrame:
    """Sum the `metres` ridden per provider and zone. The zone is null on borders or outside all zones.

    Each distinct segment is split at zone borders, and each part is assigned to its midpoint's zone.
    """
    endpoint_columns = ["x1", "y1", "x2", "y2"]
    length = great_circle_metres(*map(col, ("y1", "x1", "y2", "x2")))
    segments = materialize(
        trips_with_lines.filter(of_type("trip"))
        .select("provider", inline(segments_of("line")))
        .filter("a != b")
        .selectExpr(
            "provider", "a.lon AS x1", "a.lat AS y1", "b.lon AS x2", "b.lat AS y2"
        )
        .groupBy("provider", *endpoint_columns)
        .agg((count("*") * length).alias("metres"))
    )
    subsegments = (
        segments.join(
            _find_border_intersections(
                segments.select(*endpoint_columns).distinct(), zones, kind
            ),
            endpoint_columns,
            "left",
        )
        .withColumn(
            "cuts", expr("concat(array(0D), coalesce(cuts, array()), array(1D))")
        )
        .select("*", inline(segments_of("cuts")))
        .selectExpr(
            "provider",
            "(b - a) * metres AS metres",
            "x1 + (a + b) / 2 * (x2 - x1) AS lon",
            "y1 + (a + b) / 2 * (y2 - y1) AS lat",
            "filter(shared, s -> (a + b) / 2 BETWEEN s.first AND s.last).label AS bordering",
        )
    )
    on_border = array_contains("bordering", col(kind)).eqNullSafe(True)
    return (
        zones.tag(subsegments)
        .groupBy("provider", when(~on_border, col(kind)).alias(kind))
        .agg(F.sum("metres").alias("metres"))
        .filter("metres > 0.001")
    )


def _find_border_intersections(
    segments: DataFrame, zones: ZoneIndex, kind: str
) -> DataFrame:
    """Find border crossings (`cuts`) and overlaps (`shared`) as fractions along each segment."""
    scale = zones.cells_per_degree
    a, b = ((col(f"x{end}") * scale, col(f"y{end}") * scale) for end in "12")
    extent = BoundingBox(*(bound * scale for bound in zones.extent))

    def cross_product_sql(end: int) -> str:
        return f"(x2 - x1) * (edge.y{end} - y1) - (y2 - y1) * (edge.x{end} - x1) AS side{end}"

    def projection_sql(end: int) -> str:
        return f"""try_divide((x2 - x1) * (edge.x{end} - x1) + (y2 - y1) * (edge.y{end} - y1),
            (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS along{end}"""

    is_collinear = "side1 = side2"
    return (
        zones.with_borders(with_cells_crossed(segments, a, b, extent), kind)
        .selectExpr(
            "*",
            cross_product_sql(1),
            cross_product_sql(2),
            projection_sql(1),
            projection_sql(2),
        )
        .filter("least(side1, side2) <= 0 AND greatest(side1, side2) >= 0")
        .selectExpr(
            *segments.columns,
            f"""explode(IF({is_collinear}, array(along1, along2),
                array(along1 + (along2 - along1) * try_divide(side1, side1 - side2)))) AS cut""",
            f"""IF({is_collinear},
                struct(least(along1, along2) AS first, greatest(along1, along2) AS last, label),
                NULL) AS stretch""",
        )
        .groupBy(*segments.columns)
        .agg(
            expr("sort_array(collect_set(IF(cut > 0 AND cut < 1, cut, NULL))) AS cuts"),
            collect_set("stretch").alias("shared"),
        )
    )


def simplify_lines(trips_with_lines: DataFrame, tolerance_m: float = 50) -> DataFrame:
    """Simplify each trip's line to `tolerance_m`, returning vertices with their original indices."""
    retained_vertices = expr(
        "transform(places, place -> struct(place AS pos, line[place] AS vertex))"
    )
    return (
        trips_with_lines.withColumn(
            "places", simplified_vertex_indices("line", tolerance_m)
        )
        .select("provider", "trip_id", inline(retained_vertices))
        .select("provider", "trip_id", "pos", "vertex.*")
    )
