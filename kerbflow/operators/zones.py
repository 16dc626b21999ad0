"""Point-in-polygon labelling as an equi-join on grid cells.

Uses ray casting: a point is inside a ring if an eastward ray crosses the ring an odd number of
times. For each cell, the index stores only nearby edges, plus the crossing parity that all other
edges contribute to every point in the cell. Most cells have no edges, so the lookup alone resolves
their points. The join preserves the row count and needs no shuffle unless the layers are huge.

The parity of distant edges is computed without scanning them. Edges entirely east of a cell's grid
column form chains, and a ray crosses a chain an odd number of times if and only if exactly one of
its endpoints is north of the ray. Each such endpoint belongs to an edge that exits the column to
the east.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    floor,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from kerbflow.operators.sizing import with_join_hint
from kerbflow.storage import materialize

# Maps each output column to its source layer. `inside` is true within the first feature of the
# geofence; the others hold the label of the first feature that contains the point.
ZONE_LAYERS = {"inside": "fence", "neghbor": "neighborhoods", "ward": "wards"}

# A budget of (edge, cell) pairs determines the grid resolution and bounds the index size.
_MIN_BUDGET = 10_000
_BUDGET_PER_EDGE = 12
_BUDGET_PER_TASK = 100_000
BROADCAST_BUDGET = 2_000_000

_CELL_KEY = ["cell_x", "cell_y"]

# Orient edges northwards so that adjacent zones evaluate a shared boundary consistently.
_RINGS_AS_EDGES = """
    transform(
        transform(rings, ring -> filter(
            transform(ring, p -> named_struct('x', get(p, 0), 'y', get(p, 1))),
            p -> abs(p.x) + abs(p.y) < 1e100D)),
        corners -> zip_with(corners, slice(corners, 2, size(corners)) || slice(corners, 1, 1),
            (p, q) -> IF(p.y <= q.y,
                named_struct('x1', p.x, 'y1', p.y, 'x2', q.x, 'y2', q.y),
                named_struct('x1', q.x, 'y1', q.y, 'x2', p.x, 'y2', p.y))))
"""
# Positive if the point lies west of the edge `e`, which runs northwards from (x1, y1) to (x2, y2).
_SIDE = "((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
# A point on an edge makes the crossing count null, which fails the check for both shells and holes.
_CONTAINS_POINT = f"""
    forall(polygon.rings, ring -> IF(ring.is_hole, 0, 1) <=> aggregate(
        ring.edges,
        ring.far_parity,
        (crossings, e) -> crossings + IF(e.exit_y > {{y}}, 1, 0) + CASE
            WHEN {{y}} < e.y1 OR {{y}} > e.y2 THEN 0
            WHEN {_SIDE} > 0 THEN IF({{y}} < e.y2, 1, 0)
            WHEN {_SIDE} < 0 OR {{x}} < least(e.x1, e.x2) OR {{x}} > greatest(e.x1, e.x2) THEN 0
        END
    ) % 2)
"""
_FIRST_MATCH = f"""
    IF(get({{polygons}}, 0).fills_cell,
       get({{polygons}}, 0),
       get(filter({{polygons}}, polygon -> {_CONTAINS_POINT}), 0))
"""


@dataclass(frozen=True)
class ZoneIndex:
    """Spatial index of polygon layers, keyed by grid cell. Build one with `index_zones`."""

    cells: DataFrame
    kinds: tuple[str, ...]
    cells_per_degree: float
    # Bounding box of all polygons: (west, south, east, north).
    extent: tuple[float, float, float, float]
    size_bound: int
    broadcast_limit: int

    def tag(self, points: DataFrame, suffix: str = "") -> DataFrame:
        """Add one column per zone kind for the point given by `lon` and `lat`.

        `suffix` applies to both the coordinate columns and the output columns. Boundary points and
        null coordinates are treated as outside.
        """
        x, y = f"lon{suffix}", f"lat{suffix}"
        cells = self.cells.toDF(*(f"_{name}" for name in self.cells.columns))
        join_cond = [
            floor(col(x) * self.cells_per_degree) == col("_cell_x"),
            floor(col(y) * self.cells_per_degree) == col("_cell_y"),
        ]
        labels = []
        for kind in self.kinds:
            match = expr(_FIRST_MATCH.format(polygons=f"_{kind}", x=x, y=y))
            label = match.isNotNull() if kind == "inside" else match["label"]
            labels.append(label.alias(f"{kind}{suffix}"))
        return points.join(self._sized(cells), join_cond, "left").select(
            *points.columns, *labels
        )

    def tag_ends(self, moves: DataFrame) -> DataFrame:
        """Add the zones of both endpoints of each move, as `_start` and `_end` columns."""
        return self.tag(self.tag(moves, "_start"), "_end")

    def with_borders(self, df: DataFrame, kind: str) -> DataFrame:
        """Join on `cell_x` and `cell_y` to add each boundary `edge` in the cell and its `label`."""
        borders = expr(
            f"""flatten(transform({kind}, polygon -> transform(
                flatten(polygon.rings.edges), edge -> struct(edge, polygon.label AS label))))"""
        )
        cells = self.cells.select(*_CELL_KEY, inline(borders))
        return df.join(self._sized(cells), _CELL_KEY)

    def _sized(self, cells: DataFrame) -> DataFrame:
        return with_join_hint(cells, self.size_bound, self.broadcast_limit)


def zone_labels(polygons: DataFrame, kind: str) -> Column:
    """Return a sorted array of the distinct labels for a zone kind, as a scalar subquery."""
    non_empty = polygons.filter(
        (col("layer") == ZONE_LAYERS[kind]) & (size(flatten("rings")) > 0)
    )
    return non_empty.agg(sort_array(collect_set("label"))).scalar()


def index_zones(
    polygons: DataFrame, *kinds: str, broadcast_limit: int = BROADCAST_BUDGET
) -> ZoneIndex:
    """Build a spatial index for the given zone kinds, which must be keys of `ZONE_LAYERS`."""
    layer = col("layer")
    is_eligible = (layer != ZONE_LAYERS["inside"]) | (col("feature_no") == 0)
    outlines = polygons.filter(
        layer.isin([ZONE_LAYERS[kind] for kind in kinds]) & is_eligible
    )
    outlines = outlines.withColumn("rings", expr(_RINGS_AS_EDGES))
    stats = (
        outlines.selectExpr("explode(rings) AS ring")
        .selectExpr(f"inline(array_append(ring, {_bounding_box('ring')}))")
        .selectExpr(
            "count(*) AS boxes",
            "sum(abs(x2 - x1) * (y2 - y1)) AS area",
            "sum(abs(x2 - x1) + (y2 - y1)) AS span",
            "array(min(x1), min(y1), max(x2), max(y2)) AS extent",
        )
        .first()
    )
    budget = max(_MIN_BUDGET, _BUDGET_PER_EDGE * stats.boxes)
    cells_per_degree = _finest_grid(stats, budget)
    if budget > _BUDGET_PER_TASK:
        outlines = outlines.repartition(budget // _BUDGET_PER_TASK + 1)
    return ZoneIndex(
        cells=materialize(_polygons_by_cell(outlines, kinds, cells_per_degree)),
        kinds=kinds,
        cells_per_degree=cells_per_degree,
        extent=tuple(bound or 0.0 for bound in stats.extent),
        size_bound=budget,
        broadcast_limit=broadcast_limit,
    )


def _bounding_box(edges: str) -> str:
    """Return SQL for the bounding box of an edge array, as a south-west to north-east edge."""
    return f"""named_struct(
        'x1', array_min({edges}.x1 || {edges}.x2), 'y1', array_min({edges}.y1),
        'x2', array_max({edges}.x1 || {edges}.x2), 'y2', array_max({edges}.y2))"""


def _finest_grid(stats: Row, budget: int) -> float:
    """Return the most cells per degree within budget, as a power of two to avoid rounding error."""
    scale = 2.0**16
    while (
        stats.span
        and stats.area * scale**2 + 2 * stats.span * scale + 4 * stats.boxes > budget
    ):
        scale /= 2
    return scale


def _polygons_by_cell(
    outlines: DataFrame, kinds: tuple[str, ...], scale: float
) -> DataFrame:
    def to_cell(coordinate: str) -> str:
        return f"floor({coordinate} * {scale}D)"

    west = to_cell("least(e.x1, e.x2)")
    east = to_cell("greatest(e.x1, e.x2)")
    south, north = to_cell("e.y1"), to_cell("e.y2")
    # `exit_y` is the y coordinate of the edge's endpoint east of the grid column, if any.
    column_rings_sql = f"""transform(rings, ring -> transform(
        filter(ring, e -> {west} <= cell_x AND cell_x <= {east}),
        e -> named_struct('x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2,
                          'exit_y', IF(cell_x < {east}, IF(e.x1 > e.x2, e.y1, e.y2), NULL))))"""
    cell_rings_sql = f"""filter(
        transform(rings, (ring, ring_no) -> named_struct(
            'is_hole', ring_no > 0,
            'far_parity', size(filter(ring, e -> e.exit_y IS NOT NULL AND {south} > cell_y)) % 2,
            'edges', filter(ring, e -> {south} <= cell_y AND cell_y <= {north}))),
        ring -> ring.far_parity = 1 OR size(ring.edges) > 0)"""

    def collect_candidates(layer: str) -> Column:
        fills_cell = expr("size(rings) = 1 AND size(rings[0].edges) = 0").alias(
            "fills_cell"
        )
        entry = struct("feature_no", "polygon_no", "label", fills_cell, "rings")
        is_candidate = (col("layer") == layer) & expr("NOT get(rings, 0).is_hole")
        return sort_array(collect_list(when(is_candidate, entry)))

    polygon_columns = ["layer", "feature_no", "polygon_no", "label"]
    return (
        outlines.selectExpr("*", f"{_bounding_box('get(rings, 0)')} AS box")
        .selectExpr(
            "*",
            f"explode(sequence({to_cell('box.x1')}, {to_cell('box.x2')})) AS cell_x",
        )
        .selectExpr(*polygon_columns, "box", "cell_x", f"{column_rings_sql} AS rings")
        .selectExpr(
            "*",
            f"explode(sequence({to_cell('box.y1')}, {to_cell('box.y2')})) AS cell_y",
        )
        .selectExpr(*polygon_columns, *_CELL_KEY, f"{cell_rings_sql} AS rings")
        .groupBy(*_CELL_KEY)
        .agg(*(collect_candidates(ZONE_LAYERS[kind]).alias(kind) for kind in kinds))
    )
