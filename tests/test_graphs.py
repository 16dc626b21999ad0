"""Test components, communities and random walks against brute-force results and invariants."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from kerbflow.operators.communities import find_communities
from kerbflow.operators.components import connected_components, strong_components
from kerbflow.operators.markov import steady_state
from kerbflow.plans import demand
from tests.brute_force import find_reachable_nodes
from tests.support import make_df, collect_sorted, run_reference_sql


def groups(labels: dict) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in labels.items():
        members[label].add(node)
    return set(map(frozenset, members.values()))


def to_undirected(edges) -> list[tuple]:
    return [pair for a, b in edges for pair in ((a, b), (b, a))]


def modularity(weights: Counter, labels: dict) -> tuple[float, float]:
    """Return the modularity score and the maximum gain from merging two communities."""
    total = weights.total()
    pair_weights, degree = Counter(), Counter()
    for (a, b), weight in weights.items():
        pair_weights[frozenset((labels[a], labels[b]))] += weight / total
        degree[labels[a]] += weight / total / 2
        degree[labels[b]] += weight / total / 2
    score = sum(pair_weights[frozenset([c])] - share**2 for c, share in degree.items())
    gains = [
        w - 2 * np.prod([degree[c] for c in pair])
        for pair, w in pair_weights.items()
        if len(pair) > 1
    ]
    return score, max(gains, default=0)


def assert_valid_communities(
    weights: Counter, labels: dict, initial_labels: dict
) -> None:
    for members in groups(labels):
        internal_edges = to_undirected(
            edge for edge in weights if members.issuperset(edge)
        )
        assert find_reachable_nodes(min(members), internal_edges) == members
    score, max_merge_gain = modularity(weights, labels)
    assert max_merge_gain <= 1e-12 and score >= modularity(weights, initial_labels)[0]


def stationary_distribution(weights: Counter, damping: float) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array([[weights[a, b] for b in nodes] for a in nodes], float)
    transitions *= damping / np.maximum(transitions.sum(axis=1, keepdims=True), 1)
    transitions += (1 - transitions.sum(axis=1, keepdims=True)) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0]))


def count_trips_by_cell_pair(trips: list[dict]) -> Counter:
    def get_cell(trip, endpoint):
        return int(np.floor(trip[f"lon_{endpoint}"] * 200)), int(
            np.floor(trip[f"lat_{endpoint}"] * 200)
        )

    return Counter((get_cell(trip, "start"), get_cell(trip, "end")) for trip in trips)


def test_connected_components(spark):
    rng = random.Random(5)
    edges = [*pairwise(range(150)), (500, 500)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    labels_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    undirected_edges = to_undirected(edges)
    expected = {
        frozenset(find_reachable_nodes(a, undirected_edges)) for a, _ in edges[148:]
    }
    assert groups(dict(collect_sorted(labels_df, "node", "label"))) == expected


def test_strongly_connected_components(spark):
    rng = random.Random(6)
    edges = [
        *pairwise([*range(12), 0]),
        (5, 20),
        (20, 21),
        (21, 22),
        (22, 20),
        (22, 23),
    ]
    edges += [(rng.randrange(30, 50), rng.randrange(30, 50)) for _ in range(28)]
    labels_df = strong_components(make_df(spark, edges, "a bigint, b bigint"))
    reachable = {
        node: find_reachable_nodes(node, edges) for edge in edges for node in edge
    }
    expected = {
        frozenset(b for b in reachable[a] if a in reachable[b]) for a in reachable
    }
    assert groups(dict(collect_sorted(labels_df, "node", "label"))) == expected


@pytest.mark.parametrize(
    "start_size", [2, 3], ids=["start within cliques", "start across them"]
)
def test_finds_communities_in_ring_of_cliques(spark, start_size):
    weights = Counter(
        {(a, b): 3 for a in range(20) for b in range(a) if a // 4 == b // 4}
    )
    weights.update((a, (a + 5) % 20) for a in range(0, 20, 4))
    rows = [(a, b, weight) for (a, b), weight in weights.items()]
    edges_df = make_df(spark, rows, "a bigint, b bigint, weight bigint")
    initial_labels_df = make_df(
        spark, [(n, n // start_size) for n in range(20)], "node bigint, label bigint"
    )
    members = collect_sorted(
        find_communities(edges_df, initial_labels_df), "node", "label", "degree"
    )
    assert groups({node: label for node, label, _ in members}) == groups(
        {n: n // 4 for n in range(20)}
    )
    assert sum(degree for *_, degree in members) == 2 * weights.total()


def test_service_areas_are_connected_and_no_merge_improves_modularity(spark, city_dir):
    trips = [
        t
        for t in run_reference_sql("typed_trips", city_dir).to_pylist()
        if t["type"] in ("trip", "short_trip")
    ]
    weights = Counter(
        {
            edge: n
            for edge, n in count_trips_by_cell_pair(trips).items()
            if edge[0] != edge[1]
        }
    )
    rows = collect_sorted(demand.flow_communities(spark, city_dir))
    degrees = Counter(cell for edge in weights.elements() for cell in edge)
    assert {(x, y): degree for x, y, degree, _ in rows} == degrees
    initial_labels = {(x, y): (x // 5, y // 5) for x, y in degrees}
    areas = {(x, y): area for x, y, _, area in rows}
    assert_valid_communities(weights, areas, initial_labels)
    assert modularity(weights, areas)[0] > 0.33


def test_steady_state_with_self_loop_and_dangling_node(spark):
    weights = Counter({(1, 2): 3, (1, 3): 1, (2, 2): 1, (2, 1): 2, (4, 3): 5})
    rows = [("w", *edge, weight) for edge, weight in weights.items()]
    edges_df = make_df(spark, rows, "walk string, a bigint, b bigint, weight bigint")
    actual = collect_sorted(
        steady_state(edges_df, 0.2, 1e-6), "node", "departures", "share"
    )
    assert [row[:2] for row in actual] == [(1, 4), (2, 3), (3, 0), (4, 5)]
    assert {node: share for node, _, share in actual} == pytest.approx(
        stationary_distribution(weights, 0.2), abs=1e-6
    )


def test_steady_state_converges_on_cyclic_graph(spark):
    weights = Counter([*pairwise([0, 1, 2, 3, 1]), (0, 4), (4, 4)])
    rows = [("w", *edge, weight) for edge, weight in weights.items()]
    edges_df = make_df(spark, rows, "walk string, a bigint, b bigint, weight bigint")
    actual = dict(collect_sorted(steady_state(edges_df, 0.85, 1e-4), "node", "share"))
    assert actual == pytest.approx(stationary_distribution(weights, 0.85), abs=1e-4)


def test_fleet_steady_state_matches_the_transition_matrix(spark, city_dir):
    trips = [
        t
        for t in run_reference_sql("typed_trips", city_dir).to_pylist()
        if t["type"] == "trip"
    ]
    expected = []
    for provider in sorted({trip["provider"] for trip in trips}):
        weights = count_trips_by_cell_pair(
            [trip for trip in trips if trip["provider"] == provider]
        )
        departures = Counter(start for start, _ in weights.elements())
        for cell, share in stationary_distribution(weights, 0.85).items():
            expected.append(
                (provider, *cell, departures[cell], pytest.approx(share, rel=1e-9))
            )
    assert collect_sorted(demand.fleet_steady_state(spark, city_dir)) == expected
