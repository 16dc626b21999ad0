"""Brute-force reference implementations of the geometry and graph algorithms used by the jobs."""

import json
import math
from fractions import Fraction
from itertools import pairwise


def _classify_point_in_ring(point: tuple, ring: list) -> str:
    x, y = map(Fraction, point)
    crossings = 0
    for (x1, y1), (x2, y2) in pairwise(
        [tuple(map(Fraction, vertex)) for vertex in ring]
    ):
        is_collinear = (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
        if (
            is_collinear
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return "on"
        crossings += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return "in" if crossings % 2 else "out"


def find_zone(point: tuple, geojson: str, label_key: str) -> str | None:
    """Return the label of the first feature containing a (lon, lat) point, in exact arithmetic."""
    for feature in json.loads(geojson)["features"]:
        geom = feature["geometry"] or {"type": "MultiPolygon", "coordinates": []}
        polygons = (
            [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
        )
        for shell, *holes in filter(None, polygons):
            if _classify_point_in_ring(point, shell) == "in" and all(
                _classify_point_in_ring(point, hole) == "out" for hole in holes
            ):
                value = feature["properties"][label_key]
                return None if value is None else str(value)
    return None


def find_shortest_paths(origins: set, edges: list[tuple]) -> dict:
    """Map each reachable node to (time, length, path back to an origin), using Bellman-Ford."""
    best = {node: (0, 0.0, [node]) for node in origins}
    improved = True
    while improved:
        improved = False
        for src, dst, time_ms, length_m in edges:
            if src in best:
                candidate = (
                    best[src][0] + time_ms,
                    best[src][1] + length_m,
                    [dst, *best[src][2]],
                )
                if dst not in best or candidate < best[dst]:
                    best[dst], improved = candidate, True
    return best


def find_reachable_nodes(start: int, edges: list[tuple]) -> set:
    """Return the nodes reachable from `start` along directed edges, including `start`."""
    visited, frontier = {start}, {start}
    while frontier:
        frontier = {dst for src, dst in edges if src in frontier} - visited
        visited |= frontier
    return visited


def mercator(lon: float, lat: float) -> complex:
    """Project a point to Web Mercator metres, returned as x + iy."""
    northing = math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
    return 6_378_137 * complex(math.radians(lon), northing)


def distance_to_segment(point: complex, a: complex, b: complex) -> float:
    fraction = 0 if a == b else min(max(((point - a) / (b - a)).real, 0), 1)
    return abs(point - a - fraction * (b - a))


def douglas_peucker(
    points: list[complex], tolerance: float, offset: int = 0
) -> list[int]:
    """Return the indices of the points retained by Douglas-Peucker simplification."""
    distances = [
        distance_to_segment(point, points[0], points[-1]) for point in points[1:-1]
    ]
    if not distances or max(distances) <= tolerance:
        return [offset, offset + len(points) - 1]
    split = distances.index(max(distances)) + 1
    left_indices = douglas_peucker(points[: split + 1], tolerance, offset)
    return left_indices + douglas_peucker(points[split:], tolerance, offset + split)[1:]
