"""Test the rules for deriving trips and trip metrics from observations."""

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from kerbflow.analytics.reports import (
    build_origin_destination_report,
    summarize_vehicles,
)
from kerbflow.analytics.routing_requests import build_request_urls
from kerbflow.functions.geodesic import with_geodesic
from kerbflow.operators.lookup import salted_join
from kerbflow.operators.moves import (
    find_moves,
    from_endpoints,
    number_moves,
    to_endpoints,
)
from kerbflow.operators.trips import attach_routes, classify, measure
from kerbflow.plans.trips import stage_counts
from kerbflow.plans.warehouse import Warehouse
from kerbflow.session import session_settings
from kerbflow.storage import materialize
from tests.support import make_df, make_observations, physical_plan, collect_sorted

A = (41.80, -71.4)
B = (41.81, -71.4)
C = (41.81, -71.3)
NULL_LOCATION = (None, None)


def collect_time_spans(moves_df):
    return collect_sorted(
        moves_df.selectExpr("bike_id", "millis_start DIV 1000", "millis_end DIV 1000")
    )


def test_find_moves_detects_location_changes(spark):
    histories = {
        "chain": [(0, A), (300, B), (600, C)],
        "jitter": [(0, A), (300, (41.80001, -71.4))],
        "lost": [(0, A), (300, NULL_LOCATION), (600, NULL_LOCATION)],
        "once": [(0, A)],
        "parked": [(0, A), (300, A), (900_000, A)],
        "same instant": [(0, A), (0, B), (300, B)],
        "simple": [(0, A), (300, A), (900_000, B), (900_300, B)],
    }
    rows = [
        (bike_id, *record)
        for bike_id, history in histories.items()
        for record in history
    ]
    assert collect_time_spans(find_moves(make_observations(spark, *rows))) == [
        ("chain", 0, 300),
        ("chain", 300, 600),
        ("jitter", 0, 300),
        ("lost", 0, 300),
        ("lost", 300, 600),
        ("simple", 300, 900_000),
    ]


def test_trip_ids_follow_descending_numeric_then_lexical_bike_id_order(spark):
    ordered_ids = ["11", "10", "010", "9", "z", "a", "1234567890123456789", ""]
    rows = [
        (bike_id, seconds, loc)
        for bike_id in sorted(ordered_ids)
        for seconds, loc in ((0, A), (9, B))
    ]
    numbered_df = number_moves(find_moves(make_observations(spark, *rows)))
    assert collect_sorted(numbered_df, "trip_id", "bike_id") == list(
        enumerate(ordered_ids, start=1)
    )


def test_moves_round_trip_through_endpoints(spark):
    moves_df = number_moves(
        find_moves(
            make_observations(spark, ("v", 0, A), ("v", 5, NULL_LOCATION), ("v", 9, C))
        )
    )
    wide_df = from_endpoints(
        to_endpoints(moves_df, ["trip_id"], ["millis", "lat"]), ["trip_id"]
    )
    assert collect_sorted(wide_df) == collect_sorted(moves_df, *wide_df.columns)


def find_moves_for_cases(spark, cases):
    rows = []
    for index, (seconds, *batteries) in enumerate(cases):
        rows += [
            (f"{index:02}", 0, A, *batteries[:1]),
            (f"{index:02}", seconds, B, *batteries[1:]),
        ]
    return find_moves(make_observations(spark, *rows), ["battery"])


def test_classify_assigns_trip_type_and_duration(spark):
    cases = {
        (30,): ("short_trip", 0),
        (150,): ("short_trip", 2),
        (599.999, "1%", "99%"): ("short_trip", 10),
        (600,): ("trip", 10),
        (630,): ("trip", 10),
        (690,): ("trip", 12),
        (900, "70%", "80%"): ("trip", 15),
        (900, "6.1%", "16.1%"): ("trip", 15),
        (900, "70%", "80.5%"): ("charge", 15),
        (900, "n/a", "99%"): ("trip", 15),
        (7200,): ("trip", 120),
        (7200.001, "20%", "90%"): ("long_trip", 120),
    }
    trips_df = classify(find_moves_for_cases(spark, cases))
    assert [
        row[1:] for row in collect_sorted(trips_df, "bike_id", "type", "duration_min")
    ] == [*cases.values()]


def test_battery_columns_remain_strings_without_charge_detection(spark):
    trips_df = classify(
        find_moves_for_cases(spark, [(900, "10%", "90%")]), detect_charging=False
    )
    assert collect_sorted(trips_df, "type", "battery_start", "battery_end") == [
        ("trip", "10%", "90%")
    ]


@pytest.mark.parametrize(
    ("seconds", "route_m", "fill", "feet", "mph"),
    [
        (600, 1000, False, 3280.8, 3.72818),
        (600, 0, False, 3643.968, 4.14087),
        (600, None, False, None, None),
        (600, None, True, 3643.968, 4.14087),
        (30, 1000, False, 3280.8, None),
    ],
)
def test_distance_and_speed(spark, seconds, route_m, fill, feet, mph):
    trips_df = classify(with_geodesic(find_moves_for_cases(spark, [(seconds,)])))
    measured_df = measure(
        trips_df.withColumn("route_m", lit(route_m).cast("double")), fill
    )
    expected = tuple(value and pytest.approx(value, rel=1e-6) for value in (feet, mph))
    assert collect_sorted(measured_df, "distance", "speed_mph") == [expected]


def test_attach_routes_uses_skew_join_for_hot_key(spark):
    coord_exprs = ["0D AS lon_start", "0D AS lat_end", "0D AS lon_end"]
    trips_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "'v' AS bike_id",
        "id AS millis_start",
        "IF(id % 3 > 0, 1D, id) AS lat_start",
        *coord_exprs,
    )
    responses_df = spark.range(5_000).selectExpr(
        "id AS response_id",
        "double(id) AS lat_start",
        *coord_exprs,
        "'car' AS vehicle",
        "'json' AS req_type",
        "id AS fetched_at",
        "'{}' AS body",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        routed_df = attach_routes(trips_df, materialize(responses_df))
        assert routed_df.toArrow().num_rows == 200_000
    assert "skew=true" in physical_plan(routed_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, how):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 > 0, -(id % 3), id) AS key"
    )
    lookup_df = spark.range(-1, 900).selectExpr("id AS key", "id * 2 AS value")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], ["id"], how, rows_per_salt=500
        )
        counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count_if(col("key") == -1)
        )
        assert max(hot_key_count for _, hot_key_count in counts_df.collect()) < 4_000
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )


def test_origin_destination_shares_exclude_null_zones(spark):
    pairs = [("p", "X", "X"), *[("p", "X", "Y")] * 3, ("p", "X", None)]
    trips_df = make_df(
        spark, pairs, "provider string, ward_start string, ward_end string"
    )
    assert collect_sorted(
        build_origin_destination_report(trips_df, "ward"), "ward_end", "percent"
    ) == [("X", 0.25), ("Y", 0.75)]


def test_vehicle_summary_date_diff_counts_calendar_days(spark):
    start = 23 * 3600 + 40 * 60
    rows = [
        ("v", start, A),
        ("v", start + 1800, B),
        ("v", start + 2700, C),
        ("w", 0, A),
        ("w", 9, B),
    ]
    summary_df = summarize_vehicles(
        classify(find_moves(make_observations(spark, *rows), ["battery"]))
    )
    actual = collect_sorted(
        summary_df, "bike_id", "trips_count", "charges_count", "date_diff"
    )
    assert actual == [("v", 2, None, 1)]


def test_build_request_urls_uses_base_url_and_validates_profile(spark):
    trips_df = find_moves_for_cases(spark, [(600,)]).withColumn("trip_id", lit(1))
    url = (
        build_request_urls(trips_df, "http://router.example/50%", "foot")
        .filter("req_type = 'gpx'")
        .first()
        .url
    )
    query = "point=41.8%2C-71.4&point=41.81%2C-71.4&type=gpx&instructions=false&vehicle=foot"
    assert url == f"http://router.example/50%?{query}"
    with pytest.raises(ValueError, match="boat"):
        build_request_urls(trips_df, profile="boat")


def test_stage_counts_logs_every_stage(spark, odd_dir, caplog):
    with caplog.at_level("INFO", "kerbflow"):
        stage_counts(spark, odd_dir)
    stages = [
        message.partition(":")[0] for message in caplog.messages if "columns" in message
    ]
    assert stages == [
        "observations",
        "endpoints",
        "zones",
        "moves",
        "fence",
        "routes",
        "lines",
    ]


def test_parsed_routes_are_never_broadcast(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    routed_df = attach_routes(warehouse.moves(numbered=False), warehouse.responses())
    assert routed_df.collect() and "Broadcast" not in physical_plan(routed_df)
