"""Tests for line geometry: rasterization, per-zone mileage and simplification."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from kerbflow.analytics.maps import Event
from kerbflow.operators.polylines import BoundingBox, with_cells_crossed
from kerbflow.plans import maps
from tests import odd_city
from tests.brute_force import douglas_peucker, mercator, find_zone
from tests.support import make_df, haversine, collect_sorted, run_reference_sql


def load_route_lines(data_dir) -> dict[tuple, list[tuple]]:
    lines = defaultdict(list)
    for row in (
        run_reference_sql("clean_bike_routes", data_dir).sort_by("pos").to_pylist()
    ):
        lines[row["provider"], row["trip_id"]].append((row["lon"], row["lat"]))
    return lines


def test_rasterization_is_exact_for_segments_through_grid_corners(spark):
    coordinates = [-2, -0.5, 0, 2]
    segments = list(product(coordinates, repeat=4))
    expected = {
        (
            x1,
            y1,
            x2,
            y2,
            math.floor(Fraction(x1) + t * Fraction(x2 - x1)),
            math.floor(Fraction(y1) + t * Fraction(y2 - y1)),
        )
        for x1, y1, x2, y2 in segments
        for t in (Fraction(step, 240) for step in range(241))
    }
    segments_df = make_df(spark, segments, "x1 double, y1 double, x2 double, y2 double")
    cells_df = with_cells_crossed(
        segments_df, (col("x1"), col("y1")), (col("x2"), col("y2"))
    )
    assert collect_sorted(cells_df) == sorted(expected)


def test_ward_mileage_matches_exact_segment_clipping(spark, odd_dir):
    edges = [
        e
        for e in run_reference_sql("ring_edges", odd_dir).to_pylist()
        if e["layer"] == "wards"
    ]
    boundaries = [
        [Fraction(edge[name]) for name in ("x1", "y1", "x2", "y2")] for edge in edges
    ]
    trip_types = {
        (t["provider"], t["trip_id"]): t["type"]
        for t in run_reference_sql("classify_trips", odd_dir).to_pylist()
    }
    expected = Counter()
    for (provider, trip_id), line in load_route_lines(odd_dir).items():
        for a, b in pairwise(line if trip_types[provider, trip_id] == "trip" else []):
            x, y = map(Fraction, a)
            dx, dy = Fraction(b[0]) - x, Fraction(b[1]) - y
            split_fractions = {Fraction(0), Fraction(1)}
            for x1, y1, x2, y2 in boundaries:
                if cross := dx * (y2 - y1) - dy * (x2 - x1):
                    split_fractions.add(
                        min(
                            max(
                                ((x1 - x) * (y2 - y1) - (y1 - y) * (x2 - x1)) / cross, 0
                            ),
                            1,
                        )
                    )
            for t_start, t_end in pairwise(sorted(split_fractions)):
                midpoint = (
                    x + dx * (t_start + t_end) / 2,
                    y + dy * (t_start + t_end) / 2,
                )
                ward = find_zone(midpoint, odd_city.LAYERS["wards"], "ward")
                expected[provider, ward] += haversine(*a[::-1], *b[::-1]) * float(
                    t_end - t_start
                )
    actual = {
        (p, ward): metres
        for p, ward, metres in collect_sorted(maps.route_ward_mileage(spark, odd_dir))
    }
    assert {ward for _, ward in actual} == {"1", "10", None}
    assert actual == pytest.approx(+expected)


def test_simplified_routes_match_douglas_peucker(spark, city_dir):
    expected = [
        (*trip_key, pos, *line[pos])
        for trip_key, line in load_route_lines(city_dir).items()
        for pos in douglas_peucker([mercator(*vertex) for vertex in line], 50)
    ]
    assert collect_sorted(maps.simplify_routes(spark, city_dir)) == sorted(expected)


def test_custom_event_routes_are_exported_as_geojson_layer(spark, odd_dir, tmp_path):
    south, west = odd_city.grid_to_lat_lon(2.25, -0.5)
    north, east = odd_city.grid_to_lat_lon(2.75, 8.5)
    event = Event(
        datetime(2023, 3, 12),
        datetime(2023, 3, 13),
        BoundingBox(west, south, east, north),
    )
    routes_df = maps.event_routes(spark, odd_dir, str(tmp_path), event)
    (part_file,) = (tmp_path / "output=event_routes").glob("part-*")
    features = [
        feature["properties"]
        for feature in json.loads(part_file.read_text())["features"]
    ]
    assert [(f["provider"], f["trip_id"]) for f in features] == collect_sorted(
        routes_df, "provider", "trip_id"
    )
    assert {feature["relation"] for feature in features} == {"through"}


def test_rasterization_clamps_to_bounding_box_including_vertical_segments(spark):
    segments = list(product([-6, -0.5, 1, 6], repeat=4))

    def get_clamped_cell(start: float, end: float, step: int) -> int:
        coordinate = Fraction(start) + Fraction(step, 840) * Fraction(end - start)
        return min(max(math.floor(coordinate), -2), 2)

    expected = {
        (x1, y1, x2, y2, get_clamped_cell(x1, x2, step), get_clamped_cell(y1, y2, step))
        for x1, y1, x2, y2 in segments
        for step in range(841)
    }
    segments_df = make_df(spark, segments, "x1 double, y1 double, x2 double, y2 double")
    endpoints = (col("x1"), col("y1")), (col("x2"), col("y2"))
    assert collect_sorted(
        with_cells_crossed(segments_df, *endpoints, BoundingBox(-2, -2, 2, 2))
    ) == sorted(expected)
