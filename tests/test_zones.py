"""Test map layer parsing, point-in-polygon labelling and nearest-site search."""

import json
import math
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from kerbflow.operators import nearest
from kerbflow.operators.nearest import nearest_site
from kerbflow.operators.zones import index_zones
from kerbflow.plans.warehouse import Warehouse
from kerbflow.sources.layers import layer_polygons, ring_positions
from tests import odd_city
from tests.brute_force import find_zone
from tests.support import (
    assert_same_rows,
    make_df,
    haversine,
    physical_plan,
    collect_sorted,
    run_reference_sql,
)


def polygons(spark, **layers):
    return layer_polygons(
        make_df(spark, layers.items(), "layer string, geojson string")
    )


def make_wards_geojson(*shapes) -> str:
    features = [
        {
            "properties": {"ward": ward_id},
            "geometry": {"type": "Polygon", "coordinates": rings},
        }
        for ward_id, rings in enumerate(shapes)
    ]
    return json.dumps({"type": "FeatureCollection", "features": features})


def make_star_ring(rng, x, y, radius, num_vertices):
    """Build a star-shaped ring with integer vertices, so many grid points lie on its boundary."""
    ring = []
    for i in range(num_vertices):
        angle = 2 * math.pi * i / num_vertices
        distance = radius * rng.uniform(0.4, 1)
        ring.append(
            [
                x + round(distance * math.cos(angle)),
                y + round(distance * math.sin(angle)),
            ]
        )
    return (ring + ring[:1])[:: rng.choice([1, -1])]


def test_geojson_files_and_layer_table_yield_same_positions(
    spark, odd_dir, tmp_path: Path
):
    for name, geojson in odd_city.LAYERS.items():
        (tmp_path / f"{name}.geojson").write_text(
            json.dumps(json.loads(geojson), indent=1)
        )
    positions_df = ring_positions(Warehouse(spark, str(tmp_path)).polygons())
    assert_same_rows(
        positions_df.toArrow(), run_reference_sql("layer_positions", odd_dir)
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "join"), [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_labels_match_exact_ray_casting(spark, broadcast_limit, join):
    rng = random.Random(3)
    layer = make_wards_geojson(
        [make_star_ring(rng, -4, 0, 12, 17), make_star_ring(rng, -4, 0, 3, 5)],
        [make_star_ring(rng, 5, 3, 9, 11)],
        [[[0, 0], [4, 0], [4, 4], [2, 2], [0, 4], [0, 0]]],
        [],
    )
    points = [(x / 2, y / 2) for x in range(-30, 30) for y in range(-24, 25, 2)]
    points += [(rng.uniform(-16, 15), rng.uniform(-12, 12)) for _ in range(1000)]
    index = index_zones(
        polygons(spark, wards=layer), "ward", broadcast_limit=broadcast_limit
    )
    tagged_df = index.tag(make_df(spark, points, "lon double, lat double"))
    assert join in physical_plan(tagged_df)
    assert collect_sorted(tagged_df) == [
        (*point, find_zone(point, layer, "ward")) for point in sorted(points)
    ]


def test_geofence_uses_only_first_feature(spark):
    coords = [
        odd_city.grid_to_lat_lon(0, 0),
        odd_city.grid_to_lat_lon(9, 0),
        odd_city.grid_to_lat_lon(15, 15),
        (None, None),
    ]
    points_df = make_df(spark, [*coords, (1e300, -1e300)], "lat double, lon double")
    geofence = index_zones(polygons(spark, **odd_city.LAYERS), "inside")
    assert [row.inside for row in geofence.tag(points_df).collect()] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_missing_or_invalid_layer_matches_no_points(spark):
    index = index_zones(polygons(spark, fence="not json"), "inside", "ward")
    assert collect_sorted(
        index.tag(make_df(spark, [(0, 0)], "lat double, lon double"))
    ) == [(0, 0, False, None)]


@pytest.mark.parametrize(
    "sites_per_cell", [1000, 1], ids=["one search", "narrowing cells"]
)
def test_nearest_site_matches_brute_force_including_antimeridian_and_pole(
    spark, sites_per_cell
):
    rng = random.Random(4)

    def sample_points(count, stddev):
        cluster = [
            (44.35 + rng.gauss(0, stddev), rng.gauss(0, stddev)) for _ in range(count)
        ]
        antimeridian = [(lat, lon % 360 - 180) for lat, lon in cluster]
        polar = [
            (90 - abs(rng.gauss(0, stddev)), rng.uniform(-180, 180)) for _ in cluster
        ]
        return cluster + antimeridian + polar

    sites = [(i, *coords) for i, coords in enumerate(sample_points(150, 0.002) * 2)]
    points = [(i, *coords) for i, coords in enumerate(sample_points(60, 0.008))]
    expected = []
    for point_id, lat, lon in points:
        distance_m, site_id = min(
            (haversine(lat, lon, y, x), n) for n, y, x in sites if y > 44.349
        )
        if distance_m <= 500:
            expected.append((point_id, site_id, pytest.approx(distance_m)))
    sites_df = make_df(spark, sites, "site_id int, site_lat double, site_lon double")
    nearest_df = nearest_site(
        make_df(spark, points, "point int, lat double, lon double"),
        sites_df.withColumn("northern", col("site_lat") > 44.349),
        ["point"],
        500,
        eligible=col("northern"),
        sites_per_cell=sites_per_cell,
    )
    assert 0 < len(expected) < len(points)
    assert collect_sorted(nearest_df, "point", "site_id", "metres") == expected


def test_nearest_site_prunes_candidates_in_dense_cluster(spark, monkeypatch):
    rng = random.Random(5)
    original_closest = nearest._closest
    pair_counts = []

    def sample_points(count: int, stddev: float) -> list[tuple]:
        return [
            (n, 44 + rng.gauss(0, stddev), rng.gauss(0, stddev)) for n in range(count)
        ]

    def record_pair_count(candidates_df, *args):
        pair_counts.append(candidates_df.count())
        return original_closest(candidates_df, *args)

    monkeypatch.setattr(nearest, "_closest", record_pair_count)
    sites = sample_points(10_000, 0.0001)
    points = sample_points(100, 0.001)
    nearest_df = nearest_site(
        make_df(spark, points, "point int, lat double, lon double"),
        make_df(spark, sites, "site_id int, site_lat double, site_lon double"),
        ["point"],
        500,
    )
    expected = [
        (p[0], min(sites, key=lambda s: haversine(*p[1:], *s[1:]))[0]) for p in points
    ]
    assert collect_sorted(nearest_df, "point", "site_id") == expected
    assert pair_counts[0] < 0.03 * len(sites) * len(points)


def test_per_snapshot_search_matches_brute_force_and_prunes_candidates(spark):
    rng = random.Random(6)

    def sample_points(count: int, stddev: float) -> list[tuple]:
        cluster = [
            (44 + rng.gauss(0, stddev), rng.gauss(0, stddev)) for _ in range(count)
        ]
        antimeridian = [(lat, lon % 360 - 180) for lat, lon in cluster]
        polar = [
            (90 - abs(rng.gauss(0, stddev)), rng.uniform(-180, 180)) for _ in cluster
        ]
        return [
            (*loc, rng.randrange(3), rng.choice("ab"))
            for loc in cluster + antimeridian + polar
        ]

    sites = [(i, *site) for i, site in enumerate(sample_points(600, 0.0005) * 2)]
    points = [(i, *point) for i, point in enumerate(sample_points(50, 0.004))]
    expected = []
    for point_id, lat, lon, poll, owner in points:
        eligible = (site for site in sites if site[3] == poll and site[4] != owner)
        distance_m, site_id = min(
            (haversine(lat, lon, *site[1:3]), site[0]) for site in eligible
        )
        if distance_m <= 500:
            expected.append((point_id, site_id, pytest.approx(distance_m)))
    points_df = make_df(
        spark, points, "point int, lat double, lon double, poll int, owner string"
    )
    site_schema = (
        "site_id int, site_lat double, site_lon double, poll bigint, rival string"
    )
    sites_df = make_df(spark, sites, site_schema)
    is_competitor = col("rival") != col("owner")
    nearest_df = nearest_site(
        points_df, sites_df, ["point"], 500, ["poll"], is_competitor, momentary=True
    )
    assert 0 < len(expected) < len(points)
    assert collect_sorted(nearest_df, "point", "site_id", "metres") == expected
    assert nearest.find_candidate_sites(
        sites_df, points_df, 500, ["poll"], is_competitor
    ).count() < 4 * len(points)
