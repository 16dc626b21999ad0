"""Distances, projections and grids for WGS-84 coordinates in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asin,
    col,
    concat,
    concat_ws,
    cos,
    floor,
    lit,
    ln,
    nanvl,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    struct,
    tan,
    transform,
)

from kerbflow.functions.text import coordinate_text

MEAN_EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = math.radians(MEAN_EARTH_RADIUS_M)
# The WGS-84 ellipsoid.
EQUATORIAL_RADIUS_M = 6_378_137.0
FLATTENING = 1 / 298.257223563


def great_circle_metres(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Return the haversine distance in metres, using the Earth's mean radius."""
    hav_lat = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    hav_lon = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    half_chord = sqrt(
        F.abs(hav_lat + cos(radians(lat1)) * cos(radians(lat2)) * hav_lon)
    )
    return 2 * MEAN_EARTH_RADIUS_M * nanvl(asin(half_chord), lit(math.pi / 2))


def cartesian_metres(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian coordinates on a sphere, in metres.

    Grids over these coordinates have no discontinuity at the poles or the antimeridian.
    """
    axis_distance = MEAN_EARTH_RADIUS_M * cos(radians(lat))
    return (
        axis_distance * cos(radians(lon)),
        axis_distance * sin(radians(lon)),
        MEAN_EARTH_RADIUS_M * sin(radians(lat)),
    )


def _isometric_latitude(lat: Column) -> Column:
    return ln(tan(math.pi / 4 + radians(lat) / 2))


def mercator_x(lon: Column) -> Column:
    """Return the Web Mercator (EPSG:3857) easting in metres."""
    return EQUATORIAL_RADIUS_M * radians(lon)


def mercator_y(lat: Column) -> Column:
    """Return the Web Mercator (EPSG:3857) northing in metres."""
    return EQUATORIAL_RADIUS_M * _isometric_latitude(lat)


def tile_x(lon: Column, zoom: int) -> Column:
    """Return the x index of the web map tile containing a longitude."""
    return floor((lon + 180) / 360 * 2**zoom)


def tile_y(lat: Column, zoom: int) -> Column:
    """Return the y index of the web map tile containing a latitude."""
    return floor((1 - _isometric_latitude(lat) / math.pi) / 2 * 2**zoom)


def grid_cell(cells_per_degree: float, suffix: str = "") -> Column:
    """Return the grid cell of a row's `lon` and `lat` as a struct of `cell_x` and `cell_y`."""
    return struct(
        floor(col(f"lon{suffix}") * cells_per_degree).alias("cell_x"),
        floor(col(f"lat{suffix}") * cells_per_degree).alias("cell_y"),
    )


def encode_cell_id(cell: Column) -> Column:
    """Encode a grid cell as an integer id that sorts by `cell_x`, then `cell_y`."""
    return shiftleft(cell["cell_x"], 32) + cell["cell_y"]


def decode_cell_id(cell_id: Column) -> Column:
    """Decode an id from `encode_cell_id` back into a grid cell."""
    cell_x = shiftright(cell_id + 2**31, 32)
    return struct(
        cell_x.alias("cell_x"), (cell_id - shiftleft(cell_x, 32)).alias("cell_y")
    )


def line_wkt(line: Column) -> Column:
    """Format an array of (`lon`, `lat`) vertices as a WKT LINESTRING."""
    vertices = transform(
        line,
        lambda vertex: concat_ws(
            " ", *(coordinate_text(vertex[c]) for c in ("lon", "lat"))
        ),
    )
    return concat(lit("LINESTRING ("), array_join(vertices, ", "), lit(")"))
