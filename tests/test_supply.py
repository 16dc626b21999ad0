"""Test stockouts against hand-computed cases and fleet sizes against a reference matching."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

from kerbflow.analytics.duties import fewest_duties
from kerbflow.analytics.stockouts import find_stockouts
from kerbflow.plans import fleet
from kerbflow.plans.warehouse import Warehouse
from tests.support import make_df, haversine, collect_sorted

RIDE_SCHEMA = """provider string, trip_id bigint, millis_start bigint, millis_end bigint,
    lat_start double, lon_start double, lat_end double, lon_end double"""
DAY_MS = 86_400_000


def at(epoch_seconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def test_stockouts_end_on_restock_or_polling_gap(spark):
    rows = [(0, "a", False), (300, None, True), (600, "a", True), (600, "a", True)]
    rows += [
        (1_500, None, True),
        (2_401, "a", True),
        (86_300, "a", False),
        (86_500, None, True),
    ]
    observations_df = make_df(
        spark,
        [("p", 1000 * seconds, label, available) for seconds, label, available in rows],
        "provider string, millis bigint, neghbor string, available boolean",
    )
    labels_df = make_df(spark, [("a",), ("a",), (None,), ("never",)], "neghbor string")
    assert collect_sorted(
        find_stockouts(observations_df, labels_df).drop("provider")
    ) == [
        ("a", at(0), at(300), 2, at(600)),
        ("a", at(1_500), at(1_500), 1, None),
        ("a", at(86_300), at(86_500), 2, None),
        ("never", at(0), at(1_500), 4, None),
        ("never", at(2_401), at(2_401), 1, None),
        ("never", at(86_300), at(86_500), 2, None),
    ]
    assert find_stockouts(observations_df.limit(0), labels_df).isEmpty()


def can_follow(prev_ride: tuple, next_ride: tuple) -> bool:
    return (
        prev_ride[3] <= next_ride[2]
        and haversine(*prev_ride[6:], *next_ride[4:6]) <= 500
    )


def reference_min_fleet_size(rides: list[tuple]) -> int:
    adjacency = {
        ride: [other for other in rides if can_follow(ride, other)] for ride in rides
    }
    predecessor, successor = {}, {}
    for root in rides:
        parent, queue, target = {}, [root], None
        for source in queue:
            parent |= (
                discovered := {v: source for v in adjacency[source] if v not in parent}
            )
            if target := next((v for v in discovered if v not in predecessor), None):
                break
            queue += [predecessor[v] for v in discovered]
        while target:
            source = predecessor[target] = parent[target]
            successor[source], target = target, successor.get(source)
    return len(rides) - len(predecessor)


def check_fleet_sizes(
    assignments: list[tuple], rides: list[tuple]
) -> dict[tuple, tuple[int, int]]:
    """Validate duty assignments and return (actual, minimum) fleet sizes per provider and date."""
    by_id = {ride[:2]: ride for ride in rides}
    duties = defaultdict(list)
    by_day = defaultdict(list)
    assert sorted(row[:2] for row in assignments) == sorted(by_id)
    for provider, trip_id, date, duty, pos in sorted(
        assignments, key=lambda row: row[4]
    ):
        ride = by_id[provider, trip_id]
        assert date == at(ride[2] // 1000).date() and pos == len(
            duties[provider, date, duty]
        )
        duties[provider, date, duty].append(ride)
        by_day[provider, date].append(ride)
    for (*_, duty), duty_rides in duties.items():
        assert duty_rides[0][1] == duty and all(
            can_follow(*pair) for pair in pairwise(duty_rides)
        )
    duty_counts = Counter(duty[:2] for duty in duties)
    return {
        day: (duty_counts[day], reference_min_fleet_size(rides))
        for day, rides in by_day.items()
    }


def make_random_rides(count: int, degrees: float) -> list[tuple]:
    rng, rides = random.Random(1), []
    for trip_id in range(count):
        start_ms = 300_000 * round(rng.triangular(0, 287))
        coords = [base + rng.random() * degrees for base in (44.3, -38.6) * 2]
        rides.append(
            ("p", trip_id, start_ms, start_ms + 300_000 * rng.randint(2, 24), *coords)
        )
    return rides


def test_fewest_duties_beats_greedy_nearest_ride_assignment(spark):
    # 0.004 degrees of latitude is 445 m. Ride 1 can reach rides 3 and 4, but ride 2 only ride 3.
    rides = [
        ("p", 1, 0, 10, 45.0, 0.0, 44.000, 0.0),
        ("p", 2, 0, 20, 45.0, 0.0, 43.996, 0.0),
        ("p", 3, 20, 30, 44.000, 0.0, 46.0, 0.0),
        ("p", 4, 25, DAY_MS + 5, 44.004, 0.0, 46.0, 0.0),
        ("p", 5, DAY_MS + 9, DAY_MS + 20, 46.0, 0.0, 46.0, 0.0),
        ("q", 1, 40, 50, 46.0, 0.0, 46.0, 0.0),
    ]
    assignments = collect_sorted(fewest_duties(make_df(spark, rides, RIDE_SCHEMA)))
    assert [row[3:] for row in assignments] == [
        (1, 0),
        (2, 0),
        (2, 1),
        (1, 1),
        (5, 0),
        (1, 0),
    ]
    assert fewest_duties(make_df(spark, [], RIDE_SCHEMA)).isEmpty()


def test_minimum_fleet_matches_reference_for_each_day(spark, city_dir):
    columns = make_df(spark, [], RIDE_SCHEMA).columns
    rides = collect_sorted(
        Warehouse(spark, city_dir).trips().filter("type = 'trip'"), *columns
    )
    fleet_sizes = check_fleet_sizes(
        collect_sorted(fleet.minimum_fleet(spark, city_dir)), rides
    )
    assert all(actual == minimum for actual, minimum in fleet_sizes.values())


def test_fleet_size_is_near_optimal_when_day_is_partitioned(spark):
    rides = make_random_rides(2_000, degrees=0.03)
    rides_df = make_df(spark, rides, RIDE_SCHEMA)
    assignments = collect_sorted(fewest_duties(rides_df, links_per_task=400))
    ((actual, minimum),) = check_fleet_sizes(assignments, rides).values()
    assert (
        fewest_duties(rides_df).filter("pos = 0").count() == minimum
        and actual <= 1.05 * minimum
    )
