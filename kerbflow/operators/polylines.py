"""Geometry operations on polylines (arrays of `lon`, `lat` vertices) and their segments."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)

from kerbflow.functions.geo import mercator_x, mercator_y


class BoundingBox(NamedTuple):
    """An axis-aligned rectangle."""

    west: float
    south: float
    east: float
    north: float


def segments_of(line: Column | str) -> Column:
    """Return the consecutive vertex pairs (`a`, `b`) of a line, which must not be empty."""
    num_segments = size(line) - 1
    return zip_with(
        F.slice(line, 1, num_segments),
        F.slice(line, 2, num_segments),
        lambda a, b: struct(a.alias("a"), b.alias("b")),
    )


def in_box(vertex: Column, box: BoundingBox) -> Column:
    """Return whether a vertex lies inside a bounding box or on its boundary."""
    return vertex["lon"].between(box.west, box.east) & vertex["lat"].between(
        box.south, box.north
    )


def intersects_box(line: Column | str, box: BoundingBox) -> Column:
    """Return whether any segment of a line intersects a bounding box, including its boundary."""

    def segment_intersects(segment: Column) -> Column:
        (x1, y1), (x2, y2) = (
            (segment[end]["lon"], segment[end]["lat"]) for end in "ab"
        )
        overlaps_x = (least(x1, x2) <= box.east) & (greatest(x1, x2) >= box.west)
        overlaps_y = (least(y1, y2) <= box.north) & (greatest(y1, y2) >= box.south)
        cross_products = [
            (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            for x in (box.west, box.east)
            for y in (box.south, box.north)
        ]
        return (
            overlaps_x
            & overlaps_y
            & (least(*cross_products) <= 0)
            & (greatest(*cross_products) >= 0)
        )

    return exists(segments_of(line), segment_intersects)


def with_cells_crossed(
    segments: DataFrame,
    a: tuple[Column, Column],
    b: tuple[Column, Column],
    within: BoundingBox | None = None,
) -> DataFrame:
    """Explode each segment into one row per unit grid cell (`cell_x`, `cell_y`) it intersects.

    `a` and `b` are the (x, y) endpoints. A cell includes its west and south edges. Cell indices are
    clamped to `within`, which limits the rows generated by outlier coordinates.
    """

    def clamp_cell(cell_expr: str, axis: int) -> Column:
        if not within:
            return expr(cell_expr)
        low, high = (floor(lit(limit)) for limit in within[axis::2])
        return least(greatest(expr(cell_expr), low), high)

    endpoints = [struct(x.alias("x"), y.alias("y")) for x, y in (a, b)]
    slope = "(_east.y - _west.y) / (_east.x - _west.x)"

    def interpolate_y(x: str) -> str:
        return f"IF({x} >= _east.x, _east.y, _west.y + ({x} - _west.x) * {slope})"

    # The first and last grid columns use the endpoints, so vertical segments need no slope.
    entry_y = f"floor(IF(cell_x = _first, _west.y, {interpolate_y('cell_x')}))"
    # For a rising segment, exclude the exit point, which belongs to the next grid column.
    exit_y = f"""CASE WHEN cell_x = _last THEN floor(_east.y)
        WHEN _east.y > _west.y THEN greatest(ceil({interpolate_y("cell_x + 1")} - 1), {entry_y})
        ELSE floor({interpolate_y("cell_x + 1")}) END"""
    y_cells = sequence(clamp_cell(entry_y, 1), clamp_cell(exit_y, 1))
    return (
        segments.withColumns(
            {"_west": least(*endpoints), "_east": greatest(*endpoints)}
        )
        .withColumn("_first", clamp_cell("floor(_west.x)", 0))
        .withColumn("_last", clamp_cell("floor(_east.x)", 0))
        .withColumn("cell_x", explode(sequence("_first", "_last")))
        .withColumn("cell_y", explode(y_cells))
        .drop("_west", "_east", "_first", "_last")
    )


def simplified_vertex_indices(line: Column | str, tolerance_m: float) -> Column:
    """Return the vertex indices kept by Douglas-Peucker, with tolerance in Web Mercator metres."""

    @arrow_udf("array<int>")
    def simplify(xs: pa.Array, ys: pa.Array) -> pa.Array:
        sizes = xs.value_lengths().to_numpy()
        line_offsets = np.concatenate([[0], np.cumsum(sizes)])
        points = xs.flatten().to_numpy(False) + 1j * ys.flatten().to_numpy(False)
        kept_indices = np.flatnonzero(
            _douglas_peucker(points, line_offsets, tolerance_m)
        )
        local_indices = kept_indices - np.repeat(line_offsets[:-1], sizes)[kept_indices]
        return pa.ListArray.from_arrays(
            np.searchsorted(kept_indices, line_offsets), local_indices.astype(np.int32)
        )

    return simplify(
        transform(line, lambda vertex: mercator_x(vertex["lon"])),
        transform(line, lambda vertex: mercator_y(vertex["lat"])),
    )


def _douglas_peucker(
    points: np.ndarray, line_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep in concatenated lines, vectorized across unresolved spans."""
    keep_mask = np.zeros(len(points), bool)
    keep_mask[line_offsets[:-1]] = keep_mask[line_offsets[1:] - 1] = True
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        kept_indices = np.flatnonzero(keep_mask)
        next_kept = np.searchsorted(kept_indices, pending)
        origin = points[kept_indices[next_kept - 1]]
        offset = points[pending] - origin
        chord = points[kept_indices[next_kept]] - origin
        with np.errstate(all="ignore"):
            projection = np.nan_to_num((offset / chord).real, posinf=0, neginf=0).clip(
                0, 1
            )
            error = np.nan_to_num(np.abs(offset - projection * chord), nan=np.inf)
        _, span_starts, span_ids = np.unique(
            next_kept, return_index=True, return_inverse=True
        )
        farthest = np.lexsort((-error, span_ids))[span_starts]
        should_split = error[farthest] > tolerance
        keep_mask[pending[farthest[should_split]]] = True
        pending = pending[should_split[span_ids] & ~keep_mask[pending]]
    return keep_mask
