"""Minimum-cost flow solver for the integer transportation problem."""

from collections.abc import Callable

import numpy as np


def solve_min_cost_transport(
    supply: np.ndarray, demand: np.ndarray, get_cost_row: Callable[[int], np.ndarray]
) -> list[tuple[int, int, int]]:
    """Return the optimal (source, sink, units) flows. Total supply must equal total demand.

    `get_cost_row` returns one source's costs to all sinks, so the full cost matrix is never held
    in memory. Uses successive shortest paths, which may reroute previously assigned flow. Node
    potentials on sources and sinks keep the reduced costs non-negative.
    """
    supply, demand = supply.copy(), demand.copy()
    source_potential = np.zeros(len(supply))
    sink_potential = np.zeros(len(demand))
    inflows: list[dict[int, int]] = [{} for _ in demand]
    for origin in range(len(supply)):
        while supply[origin]:
            distance = np.full(len(demand), np.inf)
            predecessor = np.zeros(len(demand), int)
            is_open = np.ones(len(demand), bool)
            # Map each visited source to its distance and the sink whose flow it would reroute.
            visited, frontier = {origin: (0.0, -1)}, [origin]
            while True:
                for source in frontier:
                    base = visited[source][0] - source_potential[source]
                    new_distance = get_cost_row(source) - sink_potential + base
                    improved = is_open & (new_distance < distance)
                    distance[improved], predecessor[improved] = (
                        new_distance[improved],
                        source,
                    )
                sink = int(np.where(is_open, distance, np.inf).argmin())
                if demand[sink]:
                    break
                is_open[sink] = False
                frontier = [source for source in inflows[sink] if source not in visited]
                visited |= dict.fromkeys(frontier, (distance[sink], sink))

            for source, (source_distance, _) in visited.items():
                source_potential[source] += distance[sink] - source_distance
            sink_potential[~is_open] -= distance[sink] - distance[~is_open]
            path, path_sink = [], sink
            while path_sink >= 0:
                source = int(predecessor[path_sink])
                path.append((source, path_sink, path_sink := visited[source][1]))
            residual_capacities = (
                inflows[old_sink][source] for source, _, old_sink in path[:-1]
            )
            units = int(min(supply[origin], demand[sink], *residual_capacities))
            supply[origin] -= units
            demand[sink] -= units
            _augment_path(inflows, path, units)
    return [
        (s, sink, units)
        for sink, flows in enumerate(inflows)
        for s, units in flows.items()
    ]


def _augment_path(
    inflows: list[dict[int, int]], path: list[tuple[int, int, int]], units: int
) -> None:
    """Reroute `units` of flow from the old sink to the new sink for each source on the path."""
    for source, new_sink, old_sink in path:
        inflows[new_sink][source] = inflows[new_sink].get(source, 0) + units
        if old_sink >= 0:
            inflows[old_sink][source] -= units
            if not inflows[old_sink][source]:
                del inflows[old_sink][source]
