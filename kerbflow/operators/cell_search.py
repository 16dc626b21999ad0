"""Vectorized, task-local shortest-path searches over one cell of a road graph."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LABEL_SCHEMA = """profile string, search bigint, node bigint, cell bigint, time_ms bigint,
    length_m double, leg array<bigint>, fresh boolean"""
_UNREACHED_MS = np.iinfo(np.int64).max // 2
_NO_NODE = -1


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


@dataclass(frozen=True)
class _Streets:
    """A cell's edges in compressed sparse row (CSR) form. Nodes are indexed from 0 in id order."""

    first: np.ndarray
    degree: np.ndarray
    target: np.ndarray
    time: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, edges: pa.Table, nodes: np.ndarray) -> "_Streets":
        src, dst, time, length = _columns_to_numpy(
            edges.sort_by("src"), "src", "dst", "time_ms", "length_m"
        )
        degree = np.bincount(np.searchsorted(nodes, src), minlength=len(nodes))
        return cls(
            np.cumsum(degree) - degree,
            degree,
            np.searchsorted(nodes, dst),
            time,
            length,
        )


class _Labels:
    """Best known time, length and predecessor, stored at slot `search * width + node`."""

    def __init__(self, num_searches: int, width: int) -> None:
        self.width = width
        self.time = np.full(num_searches * width, _UNREACHED_MS)
        self.length = np.full(num_searches * width, np.inf)
        self.previous = np.full(num_searches * width, width)

    def offer(
        self,
        slots: np.ndarray,
        time: np.ndarray,
        length: np.ndarray,
        previous: np.ndarray,
    ) -> np.ndarray:
        """Keep the minimum label per slot and return the slots whose time or length improved."""
        old_time = self.time[slots]
        np.minimum.at(self.time, slots, time)
        self.length[slots.compress(time < old_time)] = np.inf
        fastest = np.flatnonzero(time == self.time[slots])
        slots = slots[fastest]
        length = length[fastest]
        previous = previous[fastest]
        improved = slots.compress(length < self.length[slots])
        np.minimum.at(self.length, slots, length)
        self.previous[improved] = self.width
        shortest = np.flatnonzero(length == self.length[slots])
        np.minimum.at(self.previous, slots[shortest], previous[shortest])
        return improved

    def spread(self, graph: _Streets, seeds: np.ndarray) -> None:
        """Relax the outgoing edges of improved slots, earliest first, until convergence.

        Uses delta-stepping (Meyer and Sanders, 2003), with times relative to each search's
        earliest seed. Processing early slots first avoids revisiting most of them.
        """
        start_time = np.full(len(self.time) // self.width, _UNREACHED_MS)
        np.minimum.at(start_time, seeds // self.width, self.time[seeds])
        delta = int(np.median(graph.time)) if len(graph.time) else 0
        frontier = seeds
        queue_pos = np.full(len(self.time), -1)
        while len(frontier):
            elapsed = self.time[frontier] - start_time[frontier // self.width]
            in_bucket = elapsed <= elapsed.min() + delta
            bucket = frontier.compress(in_bucket)
            frontier = frontier.compress(~in_bucket)
            queue_pos[bucket] = -1
            node = bucket % self.width
            degree = graph.degree[node]
            source = np.repeat(np.arange(len(bucket)), degree)
            edge = (
                np.arange(len(source))
                + (graph.first[node] + degree - degree.cumsum())[source]
            )
            improved = self.offer(
                (bucket - node)[source] + graph.target[edge],
                self.time[bucket][source] + graph.time[edge],
                self.length[bucket][source] + graph.length[edge],
                node[source],
            )
            # A slot may improve several times in one batch. Deduplicate by last position written.
            new = improved.compress(queue_pos[improved] < 0)
            queue_pos[new] = positions = np.arange(len(new))
            frontier = np.concatenate(
                [frontier, new.compress(queue_pos[new] == positions)]
            )

    def legs(
        self, slots: np.ndarray, nodes: np.ndarray, in_cell: np.ndarray
    ) -> pa.Array:
        """Return each slot's node ids, traced back to an origin or the first out-of-cell node."""
        path_indices = [np.arange(len(slots))]
        steps = [slots % self.width]
        path_idx, current = path_indices[0], slots
        while len(current):
            node = self.previous[current]
            path_idx, current, node = (
                arr[node != _NO_NODE] for arr in (path_idx, current, node)
            )
            path_indices.append(path_idx)
            steps.append(node)
            path_idx, current = (
                path_idx[in_cell[node]],
                (current - current % self.width + node)[in_cell[node]],
            )
        path_idx = np.concatenate(path_indices)
        offsets = np.append(0, np.cumsum(np.bincount(path_idx))).astype(np.int32)
        ids = nodes[np.concatenate(steps)[np.argsort(path_idx, kind="stable")]]
        return pa.ListArray.from_arrays(offsets, ids)


def search_cell(requests: pa.Table, edges: pa.Table, with_legs: bool) -> pa.Table:
    """Run a batch of searches within a cell, from their seeds to their targets and all exit nodes.

    `requests` contains seeds, which have a time, length and `previous` node, and targets, which
    don't. `edges` are the cell's edges, each with its `next_cell`. Exit labels are marked `fresh`.
    """
    seeds = requests.filter(requests["time_ms"].is_valid())
    targets = requests.filter(requests["time_ms"].is_null())
    cell_id = requests["cell"][0].as_py()
    previous_ids = seeds["previous"].drop_null().to_numpy()
    src, dst, next_cell = _columns_to_numpy(edges, "src", "dst", "next_cell")
    nodes = np.unique(
        np.concatenate([src, dst, previous_ids, requests["node"].to_numpy()])
    )
    searches = np.unique(requests["search"].to_numpy())
    graph = _Streets.of(edges, nodes)
    labels = _Labels(len(searches), len(nodes))
    cells = np.full(len(nodes), cell_id)
    cells[np.searchsorted(nodes, dst)] = next_cell

    def get_slots(table: pa.Table) -> np.ndarray:
        search, node = _columns_to_numpy(table, "search", "node")
        return np.searchsorted(searches, search) * len(nodes) + np.searchsorted(
            nodes, node
        )

    previous = np.full(len(seeds), _NO_NODE)
    previous[seeds["previous"].is_valid().to_numpy()] = np.searchsorted(
        nodes, previous_ids
    )
    labels.offer(
        get_slots(seeds), *_columns_to_numpy(seeds, "time_ms", "length_m"), previous
    )
    labels.spread(graph, get_slots(seeds))

    exits = np.add.outer(
        np.arange(len(searches)) * len(nodes), np.flatnonzero(cells != cell_id)
    )
    output_slots = np.concatenate([get_slots(targets), exits.ravel()])
    reached = output_slots[labels.time[output_slots] < _UNREACHED_MS]
    in_cell = graph.degree > 0
    # Skip targets whose predecessor is in another cell, which has already emitted their label.
    reached = reached[
        (labels.previous[reached] == _NO_NODE) | in_cell[labels.previous[reached]]
    ]
    search, node = np.divmod(reached, len(nodes))
    null_legs = pa.nulls(len(reached), pa.list_(pa.int64()))
    return pa.table(
        {
            "profile": pa.repeat(requests["profile"][0], len(reached)),
            "search": searches[search],
            "node": nodes[node],
            "cell": cells[node],
            "time_ms": labels.time[reached],
            "length_m": labels.length[reached],
            "leg": labels.legs(reached, nodes, in_cell) if with_legs else null_legs,
            "fresh": cells[node] != cell_id,
        }
    )


def _dfs_postorder(
    roots: Iterable[int], edges: Iterable[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield each node in depth-first postorder, with the root it was reached from."""
    adjacency, visited = defaultdict(list), set()
    for source, target in edges:
        adjacency[source].append(target)
    for root in (root for root in roots if root not in visited):
        visited.add(root)
        stack = [root]
        while stack:
            if not adjacency[stack[-1]]:
                yield stack.pop(), root
            elif (target := adjacency[stack[-1]].pop()) not in visited:
                visited.add(target)
                stack.append(target)


def cell_districts(edges: pa.Table) -> pa.Table:
    """Assign a `district` to each `node` with an outgoing edge, for one profile and cell.

    A district is a strongly connected component within the cell, found with Kosaraju's algorithm
    and identified by one of its nodes.
    """
    edges = edges.sort_by([("src", "ascending"), ("dst", "ascending")])
    src, dst = (edges[name].to_pylist() for name in ("src", "dst"))
    postorder = [node for node, _ in _dfs_postorder(src, zip(src, dst, strict=True))]
    roots = dict(_dfs_postorder(reversed(postorder), zip(dst, src, strict=True)))
    nodes = sorted(set(src))
    profile = pa.repeat(edges["profile"][0], len(nodes))
    return pa.table(
        {"profile": profile, "node": nodes, "district": [roots[n] for n in nodes]}
    )
