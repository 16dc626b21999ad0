"""Geodesic distance between two points on the WGS-84 ellipsoid.

The formulas are built as SQL strings, which are much faster to pass to Spark than hundreds of
Column operations.
"""

import math

from pyspark.sql import DataFrame

from kerbflow.functions.geo import EQUATORIAL_RADIUS_M, FLATTENING

_A = f"{EQUATORIAL_RADIUS_M}D"
_F = f"{FLATTENING}D"
_ECCENTRICITY_SQUARED = f"{1 - (1 - FLATTENING) ** 2}D"
_SECOND_ECCENTRICITY_SQUARED = f"{1 / (1 - FLATTENING) ** 2 - 1}D"
# Up to this separation in degrees, the short-line formula is as accurate as Vincenty's iteration.
_SHORT_LINE_DEGREES = 2

# For short lines, convert the chord to an arc using the ellipsoid's curvature in that direction.
_CHORD_EXPRS = (
    "height_end - height_start AS rise",
    """sqrt(pow(from_axis_end - from_axis_start, 2D) + rise * rise + from_axis_start * from_axis_end
        * pow(2D * sin(radians(lon_end - lon_start) / 2D), 2D)) AS chord""",
    f"1D + {_SECOND_ECCENTRICITY_SQUARED} * pow(rise / greatest(chord, 1D), 2D) AS tightening",
    "2D * sqrt(radius_start * radius_end) / tightening AS diameter",
)
_ARC_LENGTH_SQL = "diameter * asin(chord / diameter)"


def with_geodesic(moves: DataFrame, max_span_degrees: float = math.inf) -> DataFrame:
    """Add `straight_m`, the distance in metres between each row's `_start` and `_end` coordinates.

    It is null for out-of-range coordinates, and for nearly antipodal points, where Vincenty's
    iteration doesn't converge. `max_span_degrees` is an upper bound on any row's latitude plus
    longitude difference. A small enough bound omits the iteration and saves its planning cost.
    """
    distance = _ARC_LENGTH_SQL
    if max_span_degrees > _SHORT_LINE_DEGREES:
        is_short = f"abs(lat_end - lat_start) + abs(lon_end - lon_start) <= {_SHORT_LINE_DEGREES}"
        vincenty = _build_vincenty_sql(
            "radians(lat_start)", "radians(lat_end)", "radians(lon_end - lon_start)"
        )
        distance = f"IF({is_short}, {distance}, {vincenty})"
    in_range = " AND ".join(
        f"abs(lat_{e}) <= 90 AND abs(lon_{e}) <= 180" for e in ("start", "end")
    )
    return (
        moves.selectExpr(
            "*", *_build_geocentric_exprs("start"), *_build_geocentric_exprs("end")
        )
        .selectExpr("*", *_CHORD_EXPRS)
        .selectExpr("*", f"IF({in_range}, {distance}, NULL) AS straight_m")
        .select(*moves.columns, "straight_m")
    )


def _build_geocentric_exprs(endpoint: str) -> list[str]:
    """Build SQL for an endpoint's radius of curvature and its geocentric position.

    The position is given as distances from the polar axis and the equatorial plane.
    """
    sin_lat = f"sin(radians(lat_{endpoint}))"
    cos_lat = f"cos(radians(lat_{endpoint}))"
    radius = f"{_A} / sqrt(1D - {_ECCENTRICITY_SQUARED} * {sin_lat} * {sin_lat})"
    return [
        f"{radius} AS radius_{endpoint}",
        f"{radius} * {cos_lat} AS from_axis_{endpoint}",
        f"{radius} * (1D - {_ECCENTRICITY_SQUARED}) * {sin_lat} AS height_{endpoint}",
    ]


def _build_vincenty_sql(phi1: str, phi2: str, dlon: str) -> str:
    """Build SQL for Vincenty's inverse formula (1975).

    It iteratively refines `lam`, the longitude difference on the auxiliary sphere. Each iteration
    gains over two digits of precision, except for points on opposite sides of the globe.
    """
    sin_sigma = "hypot(cos(u.b) * sin(lam), cos(u.a) * sin(u.b) - sin(u.a) * cos(u.b) * cos(lam))"
    cos_sigma = "sin(u.a) * sin(u.b) + cos(u.a) * cos(u.b) * cos({})"
    arc = {
        "sigma": f"atan2({sin_sigma}, {cos_sigma.format('lam')})",
        "sin_alpha": f"cos(u.a) * cos(u.b) * sin(lam) / greatest({sin_sigma}, 1e-300D)",
    }
    cos2_alpha = "(1 - pow(arc.sin_alpha, 2))"
    cos_2sigma_m = (
        f"(cos(arc.sigma) - 2 * sin(u.a) * sin(u.b) / greatest({cos2_alpha}, 1e-15D))"
    )
    cos_4sigma_m = f"(2 * pow({cos_2sigma_m}, 2) - 1)"

    c = f"{_F} / 16 * {cos2_alpha} * (4 + {_F} * (4 - 3 * {cos2_alpha}))"
    next_lam = f"""{dlon} + (1 - {c}) * {_F} * arc.sin_alpha
        * (arc.sigma + {c} * sin(arc.sigma) * ({cos_2sigma_m} + {c} * cos(arc.sigma) * {cos_4sigma_m}))"""

    u_sq = f"{cos2_alpha} * {_SECOND_ECCENTRICITY_SQUARED}"
    series = {
        "a": f"1 + {u_sq} / 16384 * (4096 + {u_sq} * (-768 + {u_sq} * (320 - 175 * {u_sq})))",
        "b": f"{u_sq} / 1024 * (256 + {u_sq} * (-128 + {u_sq} * (74 - 47 * {u_sq})))",
    }
    delta_sigma = f"""k.b * sin(arc.sigma) * ({cos_2sigma_m} + k.b / 4 * (cos(arc.sigma) * {cos_4sigma_m}
        - k.b / 6 * {cos_2sigma_m} * (4 * pow(sin(arc.sigma), 2) - 3) * (2 * {cos_4sigma_m} - 1)))"""
    distance = _let(
        "k", series, f"{_A} * (1 - {_F}) * k.a * (arc.sigma - {delta_sigma})"
    )
    if_converged = f"IF(abs({next_lam} - lam) < 1e-11D, {distance}, NULL)"

    iteration = f"""aggregate(sequence(1, IF({cos_sigma.format(dlon)} > 0, 6, 200)), {dlon},
        (lam, step) -> {_let("arc", arc, next_lam)}, lam -> {_let("arc", arc, if_converged)})"""
    reduced_lats = {
        "a": f"atan((1 - {_F}) * tan({phi1}))",
        "b": f"atan((1 - {_F}) * tan({phi2}))",
    }
    return _let("u", reduced_lats, iteration)


def _let(name: str, fields: dict[str, str], body: str) -> str:
    """Build SQL that binds `name` in `body` to a struct of `fields`, each evaluated only once."""
    struct_args = ", ".join(f"'{field}', {value}" for field, value in fields.items())
    return f"transform(array(named_struct({struct_args})), {name} -> {body})[0]"
