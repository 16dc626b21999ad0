"""Test landmark travel times and landmark-guided path search against brute-force references."""

import random
from itertools import product
from pathlib import Path

import pytest

from kerbflow.analytics.roads import RoadNetwork
from kerbflow.operators import paths
from kerbflow.operators.landmarks import BEARINGS, LANDMARK_NODES, feasible_potentials
from kerbflow.plans import roads
from kerbflow.plans.warehouse import Warehouse
from tests.brute_force import find_shortest_paths
from tests.support import make_df, collect_sorted

SIDE, CELL_NODES = 12, 16
# A square grid, plus one node beyond its north-east corner with no incoming edges.
SPUR_NODE_ID = SIDE**2
NODE_POSITIONS = {n: (n // SIDE, n % SIDE) for n in range(SPUR_NODE_ID)} | {
    SPUR_NODE_ID: (SIDE, SIDE)
}
# This spacing aligns each cell with a square block of the grid.
GRID_STEP_DEGREES = 360 / 2**18
EDGE_SCHEMA = "profile string, src bigint, dst bigint, time_ms bigint, length_m double"
LANDMARK_TIMES_SCHEMA = (
    "profile string, node_id bigint, landmark string, from_ms bigint, to_ms bigint"
)


@pytest.fixture(scope="module")
def streets() -> list[tuple]:
    """Return grid edges with few distinct times and lengths, so that many paths tie."""
    rng = random.Random(3)
    edges = [
        (a, b)
        for a, b in product(range(SPUR_NODE_ID), repeat=2)
        if sum(abs(p - q) for p, q in zip(NODE_POSITIONS[a], NODE_POSITIONS[b])) == 1
    ]
    edges.append((SPUR_NODE_ID, SPUR_NODE_ID - 1))
    return [(*edge, rng.choice([10, 10, 20]), rng.choice([1.0, 2.0])) for edge in edges]


@pytest.fixture(scope="module")
def times(streets) -> list[tuple]:
    reversed_edges = [(dst, src, *cost) for src, dst, *cost in streets]
    rows = []
    for name, (east, north) in BEARINGS.items():
        ranked_nodes = sorted(
            NODE_POSITIONS,
            key=lambda n: -north * NODE_POSITIONS[n][0] - east * NODE_POSITIONS[n][1],
        )
        trees = [
            find_shortest_paths(set(ranked_nodes[:LANDMARK_NODES]), edges)
            for edges in (streets, reversed_edges)
        ]
        rows += [
            ("car", n, name, *(tree.get(n, [None])[0] for tree in trees))
            for n in NODE_POSITIONS
        ]
    return sorted(rows)


def make_nodes_df(spark):
    rows = [
        (n, (y + 0.5) * GRID_STEP_DEGREES, (x + 0.5) * GRID_STEP_DEGREES)
        for n, (y, x) in NODE_POSITIONS.items()
    ]
    return make_df(spark, rows, "node_id bigint, lat double, lon double")


def make_edges_df(spark, streets):
    return make_df(spark, [("car", *street) for street in streets], EDGE_SCHEMA)


def assert_routes_match(spark, streets, landmark_times, od_pairs):
    tables = make_nodes_df(spark), make_edges_df(spark, streets)
    network = RoadNetwork(
        *tables,
        cell_nodes=CELL_NODES,
        landmarks=make_df(spark, landmark_times, LANDMARK_TIMES_SCHEMA),
    )
    trees = {a: find_shortest_paths({a}, streets) for a in {a for a, _ in od_pairs}}
    routes = [(a, b, trees[a].get(b)) for a, b in od_pairs]
    expected = sorted(
        ("car", a, b, *route[:2], route[2][::-1]) for a, b, route in routes if route
    )
    schema = "profile string, origin bigint, destination bigint"
    pairs_df = make_df(spark, [("car", *pair) for pair in od_pairs], schema)
    assert collect_sorted(network.between(pairs_df, with_nodes=True)) == expected
    assert len(network.graph.heights.columns) == 2 + 2 * len(BEARINGS)


def test_stored_landmark_times_are_loaded_and_match_brute_force(
    spark, tmp_path: Path, streets, times
):
    make_nodes_df(spark).write.parquet(f"{tmp_path}/road_nodes.parquet")
    make_edges_df(spark, streets).write.parquet(f"{tmp_path}/road_edges.parquet")
    roads.road_landmarks(spark, str(tmp_path)).write.parquet(
        f"{tmp_path}/road_landmarks.parquet"
    )
    assert (
        collect_sorted(
            Warehouse(spark, str(tmp_path)).roads("car").graph.landmark_times
        )
        == times
    )


def test_stale_landmarks_give_exact_paths_and_tie_breaks_after_road_closures(
    spark, streets, times
):
    # Only the top row still connects the two halves, so most heuristic travel times are too low.
    def is_open(a: int, b: int) -> bool:
        return {NODE_POSITIONS[a][1], NODE_POSITIONS[b][1]} != {5, 6} or NODE_POSITIONS[
            a
        ][0] == SIDE - 1

    rng = random.Random(4)
    od_pairs = {
        (rng.randrange(SPUR_NODE_ID), rng.randrange(SPUR_NODE_ID)) for _ in range(200)
    }
    od_pairs |= {(7, 7), (0, SPUR_NODE_ID), (SPUR_NODE_ID, 0)}
    assert_routes_match(spark, [s for s in streets if is_open(*s[:2])], times, od_pairs)


def test_search_along_grid_boundary_visits_only_boundary_cells(
    spark, monkeypatch, streets, times
):
    seed_nodes = set()
    original_cross_cells = paths._cross_cells

    def spy_cross_cells(graph, seeds_df, *args):
        if graph.landmark_times is not None:
            seed_nodes.update(node for (node,) in collect_sorted(seeds_df, "node"))
        return original_cross_cells(graph, seeds_df, *args)

    monkeypatch.setattr(paths, "_cross_cells", spy_cross_cells)
    assert_routes_match(spark, streets, times, [(0, SIDE - 1)])
    assert {
        (NODE_POSITIONS[n][0] // 4, NODE_POSITIONS[n][1] // 4) for n in seed_nodes
    } == {(0, 0), (0, 1), (0, 2)}


def test_faster_edge_drops_only_infeasible_potentials(spark, caplog, streets, times):
    shortcut_edge = (0, SIDE - 1, 5, 1.0)
    potentials_df = feasible_potentials(
        make_df(spark, times, LANDMARK_TIMES_SCHEMA),
        make_edges_df(spark, [*streets, shortcut_edge]),
    )
    potentials = {
        (n, f"{name}_from_ms"): from_ms
        for _, n, name, from_ms, _ in times
        if n != SPUR_NODE_ID
    }
    potentials |= {(n, f"{name}_to_ms"): -to_ms for _, n, name, _, to_ms in times}
    feasible_cols = {
        name
        for _, name in potentials
        if potentials[SIDE - 1, name] - potentials[0, name] <= 5
    }
    assert set(potentials_df.columns) == {"profile", "node", *feasible_cols}
    assert (
        0 < len(feasible_cols) < 2 * len(BEARINGS)
        and "Measure them again" in caplog.text
    )
