"""Test the time, text and coordinate column expressions."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from kerbflow.functions import clock, geo, text
from kerbflow.functions.geodesic import with_geodesic
from tests.support import make_df

ENDPOINT_SCHEMA = "lat_start double, lon_start double, lat_end double, lon_end double"


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = make_df(spark, [[value] for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def compute_geodesic_distances(spark, *endpoints):
    return [
        row.straight_m
        for row in with_geodesic(make_df(spark, endpoints, ENDPOINT_SCHEMA)).collect()
    ]


def test_epoch_seconds_and_millis_convert_to_utc_even_in_dst_gap(apply):
    cases = {
        1_700_000_000: datetime(2023, 11, 14, 22, 13, 20),
        1_700_000_000_250: datetime(2023, 11, 14, 22, 13, 20, 250_000),
        1_678_588_200: datetime(2023, 3, 12, 2, 30),
        10**11 - 1: datetime(5138, 11, 16, 9, 46, 39),
        10**11: datetime(1973, 3, 3, 9, 46, 40),
        -1: None,
        2**63 - 1: None,
    }
    actual = apply(
        lambda epoch: clock.millis_to_timestamp(clock.epoch_to_millis(epoch)),
        cases,
        "bigint",
    )
    assert actual == list(cases.values())


def test_duration_text(apply):
    actual = apply(clock.duration_text, [900_000, 93_607_250, 1], "bigint")
    assert actual == [
        "0 days 00:15:00",
        "1 days 02:00:07.250000",
        "0 days 00:00:00.001000",
    ]


def test_battery_percent_parses_only_plain_decimals(apply):
    valid = {"87%": 87, "87": 87, "87.5%%": 87.5}
    invalid = ["n/a", "", "--%", " 87%", "87%\n", "-1%", "1e2", ".5", "٨٧%", None]
    assert apply(text.battery_percent, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_decimal_number_rejects_non_finite_and_suffixed_values(apply):
    actual = apply(
        text.decimal_number, ["44.350", "-3", "1.0E-5", "NaN", "1e999", "5d", "0x1p3"]
    )
    assert actual == [44.35, -3, 1e-5, None, None, None, None]


def test_numeric_ids(apply):
    actual = apply(
        text.is_numeric_id, ["123", "٣½", "a123", "1.5", "-1", "123 ", "1\n", ""]
    )
    assert actual == [True, True, *[False] * 6]


def test_coordinate_text_uses_shortest_positional_notation(apply):
    values = [44.35, -38.0, 0.0, 1e-5, -1.25e-7, 0.1 + 0.2, 44.34921833333333]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert apply(text.coordinate_text, values, "double") == expected


def test_geodesic_matches_published_distances(spark):
    flinders_peak_to_buninyong = (
        -37.95103342,
        144.42486789,
        -37.65282114,
        143.92649553,
    )
    actual = compute_geodesic_distances(
        spark, (0, 0, 0, 1), (0, 0, 1, 0), (0, 179.5, 0, -179.5), (90, 0, -90, 0)
    )
    assert actual == pytest.approx(
        [111_319.491, 110_574.389, 111_319.491, 20_003_931.459], abs=1e-3
    )
    assert compute_geodesic_distances(
        spark, flinders_peak_to_buninyong
    ) == pytest.approx([54_972.271], abs=2e-3)


def test_geodesic_handles_invalid_and_near_antipodal_points(spark):
    invalid_endpoints = [
        (91, 0, 0, 0),
        (0, 0, 0, 181),
        (None, 0, 0, 0),
        (math.nan, 0, 0, 0),
    ]
    assert compute_geodesic_distances(spark, *invalid_endpoints, (5, 5, 5, 5)) == [
        None,
        None,
        None,
        None,
        0,
    ]
    distances = compute_geodesic_distances(
        spark, (0, 0, 0.5, 178.7), (0, 0, 1, 179.9), (40, 0, -41, 179.5)
    )
    assert all(19_800_000 < distance < 19_900_000 for distance in distances)


def test_geodesic_is_symmetric_and_continuous_at_formula_boundary(spark):
    below, above = 1 - 1e-13, 1 + 1e-13
    for lat in (-80, 0, 44.35):
        endpoints = [(lat, 0, lat + step, step) for step in (below, above)]
        distances = compute_geodesic_distances(
            spark, *endpoints, (lat + below, below, lat, 0)
        )
        assert max(distances) - min(distances) < 1e-4


def test_web_mercator(apply):
    assert apply(geo.mercator_x, [-71.4], "double") == pytest.approx(
        [-7_948_211.643], abs=1e-3
    )
    assert apply(geo.mercator_y, [41.8], "double") == pytest.approx(
        [5_131_067.336], abs=1e-3
    )


def test_cell_ids_preserve_sort_order_and_round_trip(spark):
    cells = [(x, y) for x in (-360_000, -1, 0, 7) for y in (-180_000, -1, 0, 180_000)]
    cell_id = geo.encode_cell_id(struct("cell_x", "cell_y"))
    sorted_df = make_df(spark, cells[::-1], "cell_x bigint, cell_y bigint").orderBy(
        cell_id
    )
    assert [
        tuple(row[0]) for row in sorted_df.select(geo.decode_cell_id(cell_id)).collect()
    ] == cells
