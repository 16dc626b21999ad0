"""Test that rebalancing plans satisfy all supply and demand at minimum cost."""

from collections import Counter, defaultdict
from itertools import permutations
from math import floor

import numpy as np
import pytest

from kerbflow.operators.transport import solve_min_cost_transport
from kerbflow.plans.demand import rebalancing_plan
from tests.support import haversine, collect_sorted, run_reference_sql


@pytest.mark.parametrize("seed", range(30))
def test_transport_cost_matches_brute_force_minimum(seed):
    rng = np.random.default_rng(seed)
    sources, sinks = (
        np.unique(rng.integers(0, 5, 7), return_inverse=True)[1] for _ in "ab"
    )
    costs = rng.integers(0, 9, (sources.max() + 1, sinks.max() + 1)).astype(float)
    plan = solve_min_cost_transport(
        np.bincount(sources), np.bincount(sinks), lambda row: costs[row]
    )
    flows = np.zeros_like(costs)
    for source, sink, units in plan:
        flows[source, sink] = units
    assert [*flows.sum(axis=1), *flows.sum(axis=0)] == [
        *np.bincount(sources),
        *np.bincount(sinks),
    ]
    assert (flows * costs).sum() == costs[sources, list(permutations(sinks))].sum(
        axis=1
    ).min()


def test_rebalancing_plan_clears_all_surpluses_with_minimum_distance(spark, city_dir):
    surplus = Counter()
    moves_by_night = defaultdict(list)
    for trip in run_reference_sql("typed_trips", city_dir).to_pylist():
        for endpoint, sign in (("start", -1), ("end", 1)):
            cell = floor(trip[f"lon_{endpoint}"] * 200), floor(
                trip[f"lat_{endpoint}"] * 200
            )
            night = trip["provider"], trip["timestamp_start"].date()
            surplus[night, cell] += sign * (trip["type"] in ("trip", "short_trip"))
    for row in collect_sorted(rebalancing_plan(spark, city_dir)):
        night, start, end, vehicles = row[:2], row[2:4], row[4:6], row[6]
        assert surplus[night, start] >= vehicles > 0 >= surplus[night, end] + vehicles
        surplus.update({(night, start): -vehicles, (night, end): vehicles})
        moves_by_night[night].append(
            [((y + 0.5) / 200, (x + 0.5) / 200) for x, y in (start, end)]
        )
    assert moves_by_night and not any(surplus.values())

    # A plan is optimal if no cyclic exchange of destinations reduces the total distance.
    # Use Floyd-Warshall to check for such negative cycles.
    for moves in moves_by_night.values():
        distances = np.array([[haversine(*a[0], *b[1]) for b in moves] for a in moves])
        deltas = distances - distances.diagonal()[:, None]
        for via in range(len(moves)):
            deltas = np.minimum(deltas, deltas[:, [via]] + deltas[[via]] + 1e-6)
        assert deltas.diagonal().min() >= -1e-3
