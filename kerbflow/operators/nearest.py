"""Nearest-site lookup by great-circle distance, implemented as equi-joins on grid cells."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbflow.functions.geo import cartesian_metres, great_circle_metres
from kerbflow.operators.box_search import find_nearest_candidates
from kerbflow.operators.sizing import with_join_hint, repartition_if_small, task_count
from kerbflow.storage import materialize, materialize_with_metrics

# Cells with more sites than this are subdivided, dividing the cell width by the shrink factor.
SITES_PER_CELL = 64
_RADIUS_SHRINK_FACTOR = 4
_AXES = ("x", "y", "z")
_CELL_KEY = [f"_cell_{axis}" for axis in _AXES]
# Rounding tolerance for the Euclidean prefilter, which avoids the exact distance for most pairs.
_TOLERANCE_M = 0.001
_SITE_COLUMNS = ("site_id", "site_lat", "site_lon")
# Width of the cells searched within tasks, in search diameters, so most points need only one cell.
_RADIUS_GROWTH_FACTOR = 32
_LANES_PER_TASK = 8


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    point_key: Sequence[str],
    max_metres: float,
    on: Sequence[str] = (),
    eligible: Column | None = None,
    sites_per_cell: int = SITES_PER_CELL,
    momentary: bool = False,
) -> DataFrame:
    """Return the `site_id` and `metres` of the nearest site within `max_metres` per `point_key`.

    Points have `lat` and `lon`; sites have `site_id`, `site_lat` and `site_lon`. A site must match
    the `on` join keys and satisfy `eligible`, which may reference any additional site columns.
    Ties are broken by the smallest id, and unmatched points are dropped.

    Dense cells are subdivided before being joined to points. A point is joined only to subcells
    that could contain its nearest site, so a hotspot such as a depot adds little work for nearby
    points and none for the rest. Subdivision cannot separate sites with identical coordinates, so
    the caller should deduplicate those first.

    Set `momentary` if `on` identifies a point in time, such as a poll, giving many groups of
    bounded size. Sites are then shuffled only once, and deduplication and subdivision happen
    within each task.
    """
    extra_cols = sites.drop(*_SITE_COLUMNS, *on).columns
    eligible = lit(True) if eligible is None else eligible
    if momentary:
        pairs = find_candidate_sites(sites, points, max_metres, on, eligible)
        return _closest(
            _with_cartesian_coordinates(_with_cartesian_coordinates(pairs), "site_"),
            point_key,
            max_metres,
        )
    cell_keys = [*on, *_CELL_KEY, *extra_cols]
    join_keys = [*on, *_CELL_KEY]
    radius = max_metres
    site_cells = materialize_with_metrics(
        _with_grid_cell(_with_cartesian_coordinates(sites, "site_"), radius)
    )
    point_cells = _reaching_cells(
        _with_cartesian_coordinates(repartition_if_small(points)), radius
    )
    pairs = []
    while True:
        counts = site_cells.rows.groupBy(*cell_keys).count()
        dense_cells = materialize_with_metrics(
            counts.filter((col("count") > sites_per_cell) & (radius > _TOLERANCE_M))
        )
        dense_lookup = with_join_hint(dense_cells.rows, dense_cells.count)
        sparse_sites = (
            site_cells.rows.join(dense_lookup, cell_keys, "left_anti")
            if dense_cells.count
            else site_cells.rows
        )
        pairs.append(
            point_cells.join(
                with_join_hint(sparse_sites, site_cells.count), join_keys
            ).filter(eligible)
        )
        if not dense_cells.count:
            return _closest(reduce(DataFrame.unionByName, pairs), point_key, max_metres)
        radius /= _RADIUS_SHRINK_FACTOR
        dense_sites = site_cells.rows.join(dense_lookup, cell_keys, "left_semi")
        subcells = point_cells.join(
            _subcell_bounds(dense_sites, cell_keys, radius), join_keys
        ).filter(eligible)
        point_cells = materialize(_prune_subcells(subcells, point_key, max_metres))
        join_keys = cell_keys
        site_cells = materialize_with_metrics(_with_grid_cell(dense_sites, radius))


def find_candidate_sites(
    sites: DataFrame,
    points: DataFrame,
    max_metres: float,
    on: Sequence[str],
    eligible: Column,
) -> DataFrame:
    """Return candidate point-site pairs, including every site that could be a point's nearest."""
    extra_cols = sites.drop(*_SITE_COLUMNS, *on).columns
    num_tasks = task_count(sites)
    half_side = _RADIUS_GROWTH_FACTOR * max(max_metres, 1)
    group_keys = [*on, *extra_cols]
    site_cells = _with_grid_cell(
        _with_cartesian_coordinates(
            _filter_finite_coordinates(sites, "site_"), "site_"
        ),
        half_side,
    )
    point_cells = _reaching_cells(
        _with_cartesian_coordinates(_filter_finite_coordinates(points)),
        max_metres,
        half_side,
    )
    point_cells = reduce(DataFrame.where, map(isnotnull, on), point_cells)
    if extra_cols:
        point_cells = point_cells.join(
            site_cells.select(*group_keys, *_CELL_KEY).distinct(), [*on, *_CELL_KEY]
        )
    bucket = pmod(
        xxhash64(*group_keys, *_CELL_KEY), lit(num_tasks * _LANES_PER_TASK)
    ).alias("_lane")
    point_cells = point_cells.filter(eligible).withColumns(
        {name: col(name).cast(sites.schema[name].dataType) for name in on}
    )
    sides = point_cells.select(*points.columns, *extra_cols, bucket), site_cells.select(
        *sites.columns, bucket
    )
    # Both sides may share lineage. Re-aliasing the columns avoids ambiguous references.
    grouped_points, grouped_sites = (
        side.toDF(*side.columns).repartition(num_tasks, "_lane").groupBy("_lane")
        for side in sides
    )
    return grouped_points.cogroup(grouped_sites).applyInArrow(
        lambda points, sites: find_nearest_candidates(
            points, sites, group_keys, max_metres, _TOLERANCE_M
        ),
        StructType(
            [*sides[0].schema, *sites.select(*_SITE_COLUMNS).schema]
        ).toNullable(),
    )


def _filter_finite_coordinates(rows: DataFrame, prefix: str = "") -> DataFrame:
    return rows.filter(f"abs({prefix}lat) + abs({prefix}lon) < double('inf')")


def _subcell_bounds(sites: DataFrame, cell: Sequence[str], radius: float) -> DataFrame:
    """Subdivide each cell and return the bounding box of the sites in each subcell."""
    subcell_keys = [
        floor(col(f"_site_{a}") / (2 * radius)).alias(f"_part_{a}") for a in _AXES
    ]
    bounds = (
        expr(f"{agg}(_site_{a}) AS _{agg}_{a}") for a in _AXES for agg in ("min", "max")
    )
    return sites.groupBy(*cell, *subcell_keys).agg(*bounds)


def _prune_subcells(
    subcells: DataFrame, point_key: Sequence[str], max_metres: float
) -> DataFrame:
    """Keep the subcells that could contain each point's nearest site, as its new grid cells.

    A subcell is pruned if its minimum distance exceeds `max_metres` or another's maximum distance.
    """
    min_dist_sq = " + ".join(
        f"pow(greatest(_min_{a} - _{a}, _{a} - _max_{a}, 0), 2)" for a in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest(_max_{a} - _{a}, _{a} - _min_{a}), 2)" for a in _AXES
    )
    upper_bound = F.min(sqrt(expr(max_dist_sq))).over(Window.partitionBy(*point_key))
    return (
        subcells.withColumn("_bound", least(upper_bound, lit(max_metres)))
        .filter(sqrt(expr(min_dist_sq)) <= col("_bound") + _TOLERANCE_M)
        .drop(
            "_bound",
            *_CELL_KEY,
            *(f"_{agg}_{a}" for a in _AXES for agg in ("min", "max")),
        )
        .withColumnsRenamed({f"_part_{a}": f"_cell_{a}" for a in _AXES})
    )


def _with_cartesian_coordinates(rows: DataFrame, prefix: str = "") -> DataFrame:
    coordinates = cartesian_metres(col(f"{prefix}lat"), col(f"{prefix}lon"))
    return rows.withColumns(
        dict(zip((f"_{prefix}{a}" for a in _AXES), coordinates, strict=True))
    )


def _with_grid_cell(sites: DataFrame, radius: float) -> DataFrame:
    return sites.withColumns(
        {f"_cell_{axis}": floor(col(f"_site_{axis}") / (2 * radius)) for axis in _AXES}
    )


def _reaching_cells(
    points: DataFrame, radius: float, half_side: float | None = None
) -> DataFrame:
    """Explode each point into the grid cells its search radius overlaps, about eight by default."""
    padded_radius = radius + _TOLERANCE_M
    width = 2 * (half_side or radius)
    for axis in _AXES:
        low, high = (
            floor((col(f"_{axis}") + offset) / width)
            for offset in (-padded_radius, padded_radius)
        )
        points = points.withColumn(f"_cell_{axis}", explode(sequence(low, high)))
    return points


def _closest(pairs: DataFrame, point_key: Sequence[str], radius: float) -> DataFrame:
    chord_squared = " + ".join(
        f"(_{a} - _site_{a}) * (_{a} - _site_{a})" for a in _AXES
    )
    metres = great_circle_metres(*map(col, ("lat", "lon", "site_lat", "site_lon")))
    return (
        pairs.filter(expr(chord_squared) <= (radius + _TOLERANCE_M) ** 2)
        .select(*point_key, struct(metres.alias("metres"), "site_id").alias("match"))
        .groupBy(*point_key)
        .agg(F.min("match").alias("match"))
        .select(*point_key, "match.*")
        .filter(col("metres") <= radius)
    )
