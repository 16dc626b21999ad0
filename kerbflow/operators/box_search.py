"""Task-local nearest-neighbour search over a bounding-box tree of sites."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from kerbflow.functions.geo import MEAN_EARTH_RADIUS_M

_CHILDREN_PER_BOX = 4
_POINTS_PER_BATCH = 2048


def find_nearest_candidates(
    points: pa.Table,
    sites: pa.Table,
    group_cols: Sequence[str],
    radius: float,
    tolerance: float,
) -> pa.Table:
    """Pair each point with the sites in its group within `tolerance` of the nearest distance.

    Distances are 3D Euclidean, with the search bounded by `radius`. Sites with identical
    coordinates are deduplicated, keeping the smallest `site_id`.
    """
    matches = [np.empty((2, 0), np.int64)]
    if len(points) and len(sites):
        point_group, site_group = np.split(
            _group_numbers(points, sites, group_cols), [len(points)]
        )
        lat, lon, ids = (
            sites[name].to_numpy() for name in ("site_lat", "site_lon", "site_id")
        )
        order = np.lexsort([ids, _z_order_key(lat, lon), site_group])
        diffs = [np.diff(column[order]) for column in (lat, lon, site_group)]
        order = order[np.append(True, np.any(diffs, axis=0))]
        # Offset groups along a fourth axis so that no search can match across groups.
        group_spacing = 2 * (radius + tolerance)
        site_coords = _to_cartesian(
            lat[order], lon[order], site_group[order] * group_spacing
        )
        point_coords = _to_cartesian(
            points["lat"].to_numpy(),
            points["lon"].to_numpy(),
            point_group * group_spacing,
        )
        matches += [
            (point_idx, order[leaf_idx])
            for point_idx, leaf_idx in _traverse_box_tree(
                point_coords, site_coords, radius, tolerance
            )
        ]
    point_idx, site_idx = np.concatenate(matches, axis=1)
    pairs = points.take(point_idx)
    for name in ("site_id", "site_lat", "site_lon"):
        pairs = pairs.append_column(name, sites[name].take(site_idx))
    return pairs


def _group_numbers(
    points: pa.Table, sites: pa.Table, group_cols: Sequence[str]
) -> np.ndarray:
    codes = np.zeros(len(points) + len(sites), np.int64)
    for name in group_cols:
        values = pa.concat_arrays(
            points[name].cast(sites[name].type).chunks + sites[name].chunks
        )
        codes = (
            codes * len(values) + values.dictionary_encode("encode").indices.to_numpy()
        )
        codes = pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes


def _z_order_key(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Compute a Z-order (Morton) key. It keeps boxes tight but isn't needed for correctness."""
    bits = (np.array([lat, lon]) % 360 / 360 * (2**32 - 1)).astype(np.uint64)
    for shift in (16, 8, 4, 2, 1):
        bits = (bits | bits << np.uint64(shift)) & np.uint64(
            (2**64 - 1) // (2**shift + 1)
        )
    return bits[0] << np.uint64(1) | bits[1]


def _to_cartesian(lat: np.ndarray, lon: np.ndarray, offset: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    xy_radius = MEAN_EARTH_RADIUS_M * np.cos(lat)
    z = MEAN_EARTH_RADIUS_M * np.sin(lat)
    return np.column_stack(
        [xy_radius * np.cos(lon), xy_radius * np.sin(lon), z, offset]
    )


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _traverse_box_tree(
    points: np.ndarray, sites: np.ndarray, radius: float, tolerance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate (point, site) indices using branch and bound.

    A box is pruned if its distance exceeds the point's best so far by more than `tolerance`.
    """
    levels = [(sites, sites)]
    while len(levels[-1][0]) > _CHILDREN_PER_BOX:
        low, high = levels[-1]
        starts = np.arange(0, len(low), _CHILDREN_PER_BOX)
        levels.append(
            (np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts))
        )
    best_dist = np.full(len(points), float(radius))
    for batch_start in range(0, len(points), _POINTS_PER_BATCH):
        point_idx = np.arange(
            batch_start, min(batch_start + _POINTS_PER_BATCH, len(points))
        )
        box_idx = np.zeros_like(point_idx)
        for level, (low, high) in reversed(list(enumerate(levels))):
            children = (
                box_idx[:, None] * _CHILDREN_PER_BOX + np.arange(_CHILDREN_PER_BOX)
            ).ravel()
            exists = children < len(low)
            point_idx = point_idx.repeat(_CHILDREN_PER_BOX)[exists]
            box_idx = children[exists]
            coords = points.take(point_idx, 0)
            mid_idx = ((box_idx + 0.5) * _CHILDREN_PER_BOX**level).astype(np.int64)
            np.minimum.at(
                best_dist,
                point_idx,
                _vector_norms(sites.take(mid_idx, 0, mode="clip") - coords),
            )
            box_dist = _vector_norms(
                coords - coords.clip(low.take(box_idx, 0), high.take(box_idx, 0))
            )
            in_range = box_dist <= best_dist[point_idx] + tolerance
            point_idx = point_idx[in_range]
            box_idx = box_idx[in_range]
        yield point_idx, box_idx
