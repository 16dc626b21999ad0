"""Generate a small city dataset full of edge cases.

All data is synthetic, including the corrupted files and routing responses.
"""

import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

PROVIDER_FOLDERS = {
    "brisko": "met-brisko-bikes",
    "dovvle": "met-dovvle-scooters",
    "plimsy": "met-plimsy-scooters",
    "zuvello": "met-zuvello-scooters",
    "quiet, co": "met-quiet-bikes",
}
SHARED_ID = "00000000-0000"
VEHICLES = {
    "brisko": ["b1", "B1", " b1", "", 'say "hi",\nthere', "é", "\U0001f6b2", "Ａ"],
    "dovvle": ["d1", *[SHARED_ID] * 6],
    "plimsy": ["9", "10", "010", "1234567890123456789", "٣", "12\n", None],
    "zuvello": ["7", "z\\"],
}
EPOCH = datetime(1970, 1, 1)
# These periods cover a US daylight saving transition, a city fair, and a month boundary.
BUSY_PERIOD_STARTS = [
    datetime(2023, 3, 11, 23),
    datetime(2023, 4, 22, 13),
    datetime(2023, 4, 22, 21),
    datetime(2023, 4, 30, 22),
]
STEPS_S = [
    0,
    30,
    150,
    300,
    300,
    300,
    300,
    599,
    600,
    600,
    900,
    900,
    1800,
    1801,
    7200,
    7201,
]
DELAYS_S = [5] * 20 + [0, 1800, 3600, 3601, -1, 90_000]
BATTERY_VALUES = ["10%", "20%", "21%", "55", "87.5%", "100%%", "n/a", "", "7.%", None]
INVALID_COORDINATES = [
    (None, None),
    (44.36, None),
    (0.0, 0.0),
    (91.0, 181.0),
    (math.nan, math.inf),
]


def grid_to_lat_lon(column: float, row: float) -> tuple[float, float]:
    """Convert a city grid position to a (lat, lon) pair that is exact in floating point."""
    return 44.34375 + row / 256, -38.609375 + column / 256


def make_ring(*vertices: tuple[float, float]) -> list[list[float]]:
    return [list(grid_to_lat_lon(*vertex))[::-1] for vertex in (*vertices, vertices[0])]


def make_box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_feature_collection(label_key: str, *features: tuple) -> str:
    """Build GeoJSON from (label, polygon, ...) tuples, where each polygon is a list of rings."""

    def make_geometry(polygons: list) -> dict | None:
        if len(polygons) > 1:
            return {"type": "MultiPolygon", "coordinates": polygons}
        return {"type": "Polygon", "coordinates": polygons[0]} if polygons else None

    geojson_features = [
        {
            "type": "Feature",
            "properties": {label_key: label},
            "geometry": make_geometry(polygons),
        }
        for label, *polygons in features
    ]
    return json.dumps({"type": "FeatureCollection", "features": geojson_features})


LAYERS = {
    "fence": make_feature_collection(
        "note",
        (None, [make_ring((-1, -1), (9, -1), (9, 9), (4, 7), (-1, 9))]),
        ("workshop", [make_box(8, 8, 20, 20)]),
    ),
    "neighborhoods": make_feature_collection(
        "lname",
        ("Planned",),
        ('Tarn, "Old" Side', [make_box(-1, -1, 4, 4.5), make_box(1, 1, 2.5, 2.5)]),
        (None, [make_box(7.5, -1, 9, 0.5)]),
        ("Île ", [make_box(3, -1, 9, 4.5)], [make_box(-1, 7.5, 1, 9)]),
        ("North", [make_ring((-1, 4.5), (-1, 7), (4.5, 7), (4.5, 4.5))]),
        ("North", [make_box(4.5, 4.5, 9, 9)]),
    ),
    "wards": make_feature_collection(
        "ward",
        (1, [make_ring((-1, -1), (9, -1), (9, 9))]),
        (10, [make_ring((-1, -1), (9, 9), (-1, 9)), make_box(0.5, 4.5, 1.5, 5.5)]),
        (2, [make_box(30, 30, 31, 31)]),
    ),
    "notes": '{"type": "Feature"}',
}


def _sightings(rng: random.Random) -> list[dict]:
    rows = []

    def add_sighting(provider, bike_id, event_time, position, delay_s=5, **overrides):
        millis = (event_time - EPOCH) // timedelta(milliseconds=1)
        rows.append(
            {
                "provider": provider,
                "bike_id": bike_id,
                "last_updated": millis if provider == "zuvello" else millis // 1000,
                "lat": position[0],
                "lon": position[1],
                "is_reserved": rng.choice([0] * 8 + [1, None]),
                "is_disabled": rng.choice([0] * 8 + [1, 2]),
                "battery": rng.choice(BATTERY_VALUES) if provider == "brisko" else None,
                "loaded_at": event_time + timedelta(seconds=delay_s),
                **overrides,
            }
        )

    for (provider, ids), start in product(VEHICLES.items(), BUSY_PERIOD_STARTS):
        for bike_id in ids:
            event_time, position = start, grid_to_lat_lon(3, 2)
            for _ in range(22):
                if rng.random() < 0.55:
                    position = grid_to_lat_lon(rng.randint(0, 9), rng.randint(0, 8))
                reported_position = (
                    rng.choice(INVALID_COORDINATES) if rng.random() < 0.05 else position
                )
                add_sighting(
                    provider,
                    bike_id,
                    event_time,
                    reported_position,
                    rng.choice(DELAYS_S),
                )
                extra_ms = rng.choice([0, 250]) if provider == "zuvello" else 0
                event_time += timedelta(
                    seconds=rng.choice(STEPS_S), milliseconds=extra_ms
                )

    base_time = datetime(2023, 3, 28, 20)
    for half_hours in range(150):
        position = grid_to_lat_lon(1 + half_hours // 60, 0)
        add_sighting(
            "dovvle", "idler", base_time + timedelta(minutes=30 * half_hours), position
        )
    id_change_cases = [("71", 0, 1), ("new-a", 900, 1), ("72", 0, 2), ("new-b", 901, 2)]
    id_change_cases += [
        ("73", 0, 3),
        ("74", 100, 3),
        ("new-c", 300, 3),
        ("75", 3500, 4),
        ("new-d", 3700, 4),
    ]
    for bike_id, seconds, column in id_change_cases:
        add_sighting(
            "plimsy",
            bike_id,
            base_time + timedelta(seconds=seconds),
            grid_to_lat_lon(column, 0.5),
        )
    for epoch in (-1, -(2**63), 253_402_300_800_000):
        add_sighting(
            "brisko", "b1", base_time, grid_to_lat_lon(0, 0), last_updated=epoch
        )
    rng.shuffle(rows)
    return [
        {"sighting_id": sighting_id, **row}
        for sighting_id, row in enumerate(rows, start=-5)
    ]


def _make_entry(
    provider: str, bike_index: int, position: tuple, rng: random.Random
) -> dict:
    entry = {
        "bike_id": f"v{bike_index}",
        "lat": position[0],
        "lon": position[1],
        "is_reserved": 0,
    }
    if provider == "brisko":
        entry |= {
            "jump_ebike_battery_level": rng.choice(BATTERY_VALUES),
            "name": "Möwe",
        }
        entry |= {"jump_vehicle_type": "bike", "Lat": 1}
    elif provider == "dovvle":
        entry |= {
            "is_disabled": True,
            "range": rng.choice([12, None, 2.5]),
            "tags": [1, "a"],
        }
        entry |= {
            "uris": {"web": f"u{rng.random():.1f}", "apps": {"ios": False}, "none": {}}
        }
    elif provider == "plimsy":
        entry |= {
            "lat": f"{position[0]}00",
            "lon": str(position[1]),
            "is_disabled": "false",
        }
        entry |= rng.choice(
            [{}] * 6 + [{"lat": "n/a"}, {"bike_id": None}, {"bike_id": ""}]
        )
    else:
        entry = {
            "bikeId": bike_index,
            "lat": position[0],
            "lon": position[1],
            "isReserved": 1,
            "isDisabled": 3,
        }
    return entry


def _make_feed_files(rng: random.Random, tracks: dict) -> list[dict]:
    files = {}
    for provider in VEHICLES:
        folder = f"{PROVIDER_FOLDERS[provider]}/{PROVIDER_FOLDERS[provider].rpartition('-')[2]}"
        names = [f"poll_{n}" for n in range(7)] + [
            "poll_7T10:00:00",
            "poll_8 [100%]{a,b}*?#",
        ]
        names += ["_hidden", "with space+%41", "é", "copy"]
        for poll, name in enumerate(names):
            seconds = 1_682_200_000 + 900 * min(poll, 11)
            positions = [
                grid_to_lat_lon(rng.randint(0, 9), rng.randint(0, 8)) for _ in range(4)
            ]
            bikes = [
                _make_entry(provider, n, position, rng)
                for n, position in enumerate(positions)
            ]
            for index, position in enumerate(positions):
                tracks[provider, index].append((seconds, poll, position))
            uses_millis = provider == "zuvello"
            epoch_field = (
                {"lastUpdated": seconds * 1000 + poll}
                if uses_millis
                else {"last_updated": seconds}
            )
            body = {**epoch_field, "data": {"bikes": bikes + bikes[:1]}}
            files[f"{folder}/{name}.json"] = json.dumps(
                body, indent=1 if poll == 3 else None
            )
    folder = "met-brisko-bikes/bikes"
    valid_body = files[f"{folder}/poll_0.json"]
    edge_case_bodies = [
        None,
        "",
        valid_body[:-5],
        valid_body + " trailing",
        f"[{valid_body}]",
        "<html></html>",
        '{"data": {"bikes": []}}',
        '{"last_updated": "1682200000", "lastUpdated": 1682200000, "data": {"bikes": []}}',
        '{"last_updated": 1682200000.5, "data": {"bikes": []}}',
        '{"last_updated": -1, "data": {"bikes": []}}',
        '{"last_updated": null, "lastUpdated": 1682200000, "data": {"bikes": []}}',
        '{"last_updated": 1682200000, "data": {"bikes": {}}}',
        '{"last_updated": 1682200000, "data": {"bikes": [{}, 3]}}',
        '{"last_updated": 1682200000, "data": {"bikes": [null]}}',
        '{"last_updated": 1682200000, "data": {"bikes": [{}]}}',
    ]
    files |= {
        f"{folder}/odd_{index}.json": body
        for index, body in enumerate(edge_case_bodies)
    }
    # File names over filesystem limits: 260 bytes, 300 characters, and beyond the max path length.
    for index, name in enumerate(["é" * 130, "x" * 300, "ü" * 5_000], start=1):
        files[f"{folder}/{name}.json"] = valid_body.replace(
            "1682200000", f"168229{index}000"
        )
    invalid_paths = [
        f"{folder}/a.json.tmp",
        f"{folder}/old/a.json",
        "met-brisko-bikes/scooters/a.json",
    ]
    files |= dict.fromkeys(
        [*invalid_paths, f"{folder}/a.JSON", "met-trial/bikes/a.json", "a.json"],
        valid_body,
    )
    return [
        {
            "file_path": path,
            "stored_at": datetime(2023, 5, rng.randint(15, 18)),
            "body": body,
        }
        for path, body in files.items()
    ]


def gpx(*points: tuple) -> str:
    track_points = "".join(f'<trkpt lat="{lat}" lon="{lon}"/>' for lat, lon in points)
    return f"<gpx><trk><trkseg>{track_points}</trkseg></trk></gpx>"


def _make_route_responses(rng: random.Random, tracks: dict) -> list[dict]:
    rows = []
    for track in tracks.values():
        for (_, _, start), (seconds, _, end) in pairwise(sorted(track)):
            if start == end or not all(
                x is not None and math.isfinite(x) for x in start + end
            ):
                continue
            corner = (start[0], end[1])
            midpoint = (start[0] + 1 / 8192, (start[1] + end[1]) / 2)
            paths = [
                {"distance": rng.choice([0, 950.5, 1800, 2400]), "time": 60_000}
            ] * 2
            bodies = {
                "json": [json.dumps({"paths": paths})] * 6
                + [None, '{"paths": []}', "busy"],
                "gpx": [gpx(start, midpoint, corner, end)] * 5
                + [
                    gpx(start, end, start, end),
                    gpx(start),
                    gpx(start, ("x", 1)),
                    gpx(end)[:-3],
                ],
            }
            for req_type, _ in product(bodies, range(rng.choice([0, 1, 1, 1, 2]))):
                fetch_delay = timedelta(hours=rng.choice([-1, 0, 0, 5, 5, 48, 48.001]))
                response = {
                    "response_id": len(rows),
                    **dict(
                        zip(
                            ("lat_start", "lon_start", "lat_end", "lon_end"),
                            start + end,
                        )
                    ),
                    "vehicle": rng.choice(["car"] * 9 + ["bike"]),
                    "req_type": req_type,
                    "fetched_at": EPOCH + timedelta(seconds=seconds) + fetch_delay,
                    "body": rng.choice(bodies[req_type]),
                }
                rows += [response] * rng.choice([1, 1, 1, 2])
    return rows


def _make_road_network(rng: random.Random) -> tuple[list[dict], list[dict]]:
    nodes = {
        100 * x + y: grid_to_lat_lon(x + 0.25, y + 0.125)
        for x in range(8)
        for y in range(7)
    }
    nodes |= {
        9000: nodes[0],
        9001: grid_to_lat_lon(8, 8),
        9002: grid_to_lat_lon(8, 8.5),
        9003: grid_to_lat_lon(3, 3),
    }
    streets = [
        (a, a + step)
        for a in nodes
        for step in (1, 100)
        if a + step in nodes and a < 9000
    ]
    streets += [(0, 0), (1, 12345), (9000, 1), (9001, 9002)]
    edges = []
    for profile, (a, b) in product(("car", "bike", "foot", "boat"), streets):
        for src, dst in ((a, b), (b, a)):
            for _ in range(rng.choice([0, 1, 1, 2] if profile == "car" else [1, 1, 2])):
                edges.append(
                    {
                        "src": src,
                        "dst": dst,
                        "profile": profile,
                        "length_m": rng.choice(
                            [300.0] * 20 + [310.5, 0.0, -1.0, math.nan]
                        ),
                        "time_ms": rng.choice([1000] * 20 + [2000, 2000, 0, None]),
                    }
                )
    return [
        {"node_id": n, "lat": lat, "lon": lon} for n, (lat, lon) in nodes.items()
    ], edges


def _make_weather_records() -> list[dict]:
    readings = [
        ("3/11/2023", 3.0, 0.0, 40.0),
        ("03/12/2023", math.nan, None, 41.0),
        ("4/22/2023", 5.0, 0.25, math.inf),
        ("04/22/2023", 6.0, 0.0, 60.0),
        ("5/1/2023", 1.0, 0.0, 70.0),
        ("2/30/2023", 1.0, 1.0, 1.0),
        ("4/30/2023 ", 1.0, 1.0, 1.0),
        ("4/23/23", 1.0, 1.0, 1.0),
        (None, None, None, None),
    ]
    common_fields = {"station": "X1", "station_name": 'FIELD, "ZZ"'}
    common_fields |= dict.fromkeys(
        ("latitude", "longitude", "elevation", "snow", "snwd"), 0.0
    )
    common_fields |= {f"wt0{weather_type}": 1 for weather_type in (1, 2, 3, 4, 6, 8)}
    columns = ("obs_date", "awnd", "prcp", "tmax")
    return [
        dict(zip(columns, reading)) | common_fields
        for reading in readings + readings[:1]
    ]


def write_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all input tables of the edge-case dataset as Parquet files."""
    rng = random.Random(seed)
    sightings = _sightings(rng)
    tracks = defaultdict(list)
    for row in sightings:
        seconds = row["last_updated"] / (1000 if row["provider"] == "zuvello" else 1)
        if 0 < seconds < 2e9:
            position = (row["lat"], row["lon"])
            tracks[row["provider"], row["bike_id"]].append(
                (seconds, row["sighting_id"], position)
            )
    nodes, edges = _make_road_network(rng)
    tables = {
        "sightings": sightings,
        "feed_files": _make_feed_files(rng, tracks),
        "route_responses": _make_route_responses(rng, tracks),
        "providers": [
            {"provider": name, "folder": folder}
            for name, folder in PROVIDER_FOLDERS.items()
        ],
        "map_layers": [
            {"layer": name, "geojson": geojson} for name, geojson in LAYERS.items()
        ],
        "daily_weather": _make_weather_records(),
        "road_nodes": nodes,
        "road_edges": edges,
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
