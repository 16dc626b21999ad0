"""Tests that models beat naive baselines on held-out days and handle degenerate training data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit

from kerbflow.functions.clock import HOUR_MS, datetime_to_millis
from kerbflow.functions.geodesic import with_geodesic
from kerbflow.models import anomalies, hubs, ridership, rides
from kerbflow.operators.moves import find_moves, number_moves
from kerbflow.operators.trips import classify
from kerbflow.operators.zones import zone_labels
from kerbflow.plans import models
from kerbflow.plans.models import CUTOFF
from kerbflow.plans.warehouse import Warehouse
from kerbflow.storage import materialize
from tests.brute_force import mercator
from tests.odd_city import grid_to_lat_lon
from tests.support import make_df, make_observations, collect_sorted, run_reference_sql

TRIP_KEY = ["provider", "trip_id"]


@pytest.fixture(scope="module")
def trips(city_dir) -> pd.DataFrame:
    return run_reference_sql("typed_trips", city_dir).to_pandas()


@pytest.fixture(scope="module")
def past_and_later(trips) -> tuple[pd.DataFrame, pd.DataFrame]:
    ride_trips = trips[trips.type == "trip"]
    return (
        ride_trips[ride_trips.timestamp_start < CUTOFF],
        ride_trips[ride_trips.timestamp_start >= CUTOFF],
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_weather_effects_match_least_squares_fit(spark, city_dir):
    expected = []
    for provider, days in (
        run_reference_sql("report_daily_trips", city_dir)
        .to_pandas()
        .dropna()
        .groupby("provider")
    ):
        design_matrix = np.c_[
            np.ones(len(days)), days[["avg_wind", "precipitation", "max_temp"]]
        ]
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, days["count"])
        expected.append(
            pytest.approx(
                (provider, len(days), *coefficients, np.sqrt(rss / len(days)))
            )
        )
    assert collect_sorted(models.weather_demand_regression(spark, city_dir)) == expected


def test_weather_effects_are_null_without_a_unique_fit(spark):
    days = [("few", n, n, n % 2, n % 3) for n in range(9)]
    days += [("dry", n, n, 0.1, n % 3) for n in range(20)]
    days += [("tied", n, 0.1 * n, n % 2, 0.3 * n + n % 2) for n in range(20)]
    report = make_df(
        spark,
        days,
        "provider string, count int, avg_wind double, precipitation double, max_temp double",
    )
    assert {row[2:] for row in collect_sorted(ridership.weather_effects(report))} == {
        (None,) * 5
    }


def test_forecast_beats_neighbourhood_mean_baseline(spark, city_dir, past_and_later):
    train, test = (split.dropna(subset="neghbor_start") for split in past_and_later)
    forecast = models.zone_demand_forecast(spark, city_dir).toPandas()
    train_hours = (CUTOFF - train.timestamp_start.min().normalize()) / pd.Timedelta(
        hours=1
    )
    hourly_means = train.neghbor_start.value_counts() / train_hours
    actual = test.groupby(["neghbor_start", test.timestamp_start.dt.floor("h")]).size()
    assert len(forecast) == 336 * len(hourly_means) and (forecast.predicted >= 0).all()
    assert list(forecast.actual) == [
        actual.get(key, 0) for key in zip(forecast.neghbor, forecast.hour)
    ]
    model_mse, baseline_mse = (
        ((forecast.actual - p) ** 2).mean()
        for p in (forecast.predicted, forecast.neghbor.map(hourly_means))
    )
    assert model_mse <= 0.95 * baseline_mse


def test_forecast_is_robust_to_outliers_and_ignores_future_data(spark):
    cutoff_ms = 500 * HOUR_MS
    weather = make_df(
        spark, [], "date date, avg_wind double, precipitation double, max_temp double"
    )

    def compute_mean_forecast(*surge_hours: int) -> float:
        hours = spark.range(600)
        for hour in surge_hours:
            hours = hours.union(spark.range(100_000).select(lit(hour)))
        ride_trips = hours.selectExpr(
            "'trip' AS type",
            "'z' AS neghbor_start",
            f"id * {HOUR_MS} AS millis_start",
            "millis_start + 900000 AS millis_end",
        )
        forecast = ridership.forecast_pickups(ride_trips, weather, cutoff_ms)
        return forecast.agg(avg("predicted")).first()[0]

    assert compute_mean_forecast(550) == pytest.approx(compute_mean_forecast())
    assert compute_mean_forecast(100) == pytest.approx(1, abs=0.02)


def test_duration_model_beats_median_baseline(spark, city_dir, past_and_later):
    train, test = past_and_later
    scored = models.trip_duration_model(spark, city_dir).toPandas()
    assert (
        len(scored)
        == len(test)
        == len(scored.merge(test, on=[*TRIP_KEY, "duration_s"]))
    )
    baseline_mae = (scored.duration_s - train.duration_s.median()).abs().mean()
    assert (scored.duration_s - scored.predicted_s).abs().mean() <= 0.85 * baseline_mae


def test_destination_model_beats_citywide_frequency_baseline(
    spark, city_dir, past_and_later
):
    train, test = (
        split.dropna(subset=["ward_start", "ward_end"]) for split in past_and_later
    )
    scored = models.destination_model(spark, city_dir).toPandas()
    assert len(scored) == 15 * len(test) and (scored.probability > 0).all()
    assert np.allclose(scored.groupby(TRIP_KEY).probability.sum(), 1)
    true_destinations = scored[scored.is_actual].merge(test, on=TRIP_KEY)
    assert list(true_destinations.ward) == list(true_destinations.ward_end) and len(
        true_destinations
    ) == len(test)
    baseline_probs = (
        true_destinations.ward.map(train.ward_end.value_counts()).fillna(0) + 1
    ) / (len(train) + 15)
    assert (
        np.log(true_destinations.probability).mean()
        >= 0.95 * np.log(baseline_probs).mean()
    )


def test_charge_classifier_separates_charges_from_rides(spark, city_dir, trips):
    scored = (
        models.charge_classifier(spark, city_dir).toPandas().merge(trips, on=TRIP_KEY)
    )
    assert len(scored) == trips.type.isin(["trip", "charge"]).sum()
    assert (
        (scored.split == "unlabelled") == (scored.pct_start + scored.pct_end).isna()
    ).all()
    held_out = scored[scored.split == "test"]
    assert (held_out.timestamp_start >= CUTOFF).all() and scored.probability.between(
        0, 1
    ).all()
    assert area_under_curve(held_out.type == "charge", held_out.probability) >= 0.9


def test_pickup_model_has_correct_labels_and_auc_above_chance(spark, city_dir, trips):
    observations = (
        run_reference_sql("zoned_observations", city_dir)
        .to_pandas()
        .query("available and inside")
    )
    observations = observations[observations.timestamp >= CUTOFF].sort_values(
        ["timestamp", "seq"]
    )
    examples = pd.merge_asof(
        observations.groupby(
            ["provider", "bike_id", observations.timestamp.dt.floor("h")]
        ).head(1),
        trips[trips.type == "trip"].sort_values("timestamp_start"),
        left_on="timestamp",
        right_on="timestamp_start",
        by=["provider", "bike_id"],
        direction="forward",
    )
    expected_labels = examples.timestamp_start - examples.timestamp < pd.Timedelta(
        hours=1
    )
    scored = models.pickup_model(spark, city_dir).toPandas()
    assert sorted(zip(scored.sighting_id, scored.picked_up)) == sorted(
        zip(examples.sighting_id, expected_labels)
    )
    assert area_under_curve(scored.picked_up, scored.probability) >= 0.62


def test_hubs_are_centroids_of_their_assigned_dropoffs(spark, city_dir, trips):
    ride_trips = trips[trips.type == "trip"]
    dropoffs = np.array(list(map(mercator, ride_trips.lon_end, ride_trips.lat_end)))
    hubs_df = (
        models.parking_hub_placement(spark, city_dir).toPandas().sort_values(["x", "y"])
    )
    squared_distances = (
        np.abs(dropoffs[:, None] - (hubs_df.x + 1j * hubs_df.y).to_numpy()) ** 2
    )
    nearest_hub = squared_distances.argmin(axis=1)
    assert list(hubs_df.hub) == list(range(1, 21)) and list(hubs_df.trips) == list(
        np.bincount(nearest_hub)
    )
    assert np.allclose(
        hubs_df.cost, np.bincount(nearest_hub, squared_distances.min(axis=1))
    )
    centroid_cost = sum(
        dropoffs[nearest_hub == hub].var() * n for hub, n in enumerate(hubs_df.trips)
    )
    assert (
        0.99 * hubs_df.cost.sum()
        <= centroid_cost
        <= 0.12 * dropoffs.var() * len(dropoffs)
    )


@pytest.mark.parametrize("spots", [1, 3, 6])
def test_one_hub_per_distinct_dropoff_when_hub_count_allows(spark, spots):
    dropoffs = [("trip", 44.35 + n * 1e-6, -38.6) for n in range(spots)] * 3
    hubs_df = hubs.place_hubs(
        make_df(spark, dropoffs, "type string, lat_end double, lon_end double"), count=6
    )
    assert collect_sorted(hubs_df, "hub", "trips", "cost") == [
        (n + 1, 3, 0) for n in range(spots)
    ]


def test_models_score_every_ride_without_training_data(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    measured_trips = materialize(warehouse.measured_trips("neghbor", "ward"))
    early_cutoff_ms = datetime_to_millis(datetime(2000, 1, 1))
    ride_count = measured_trips.where("type = 'trip'").count()
    assert (
        rides.predict_durations(measured_trips, early_cutoff_ms)
        .where("predicted_s > 0")
        .count()
        == ride_count
    )
    assert collect_sorted(
        rides.score_charging(measured_trips, early_cutoff_ms)
        .select("probability")
        .distinct()
    ) == [(0.5,)]
    destinations = rides.predict_destinations(
        measured_trips, zone_labels(warehouse.polygons(), "ward"), early_cutoff_ms
    )
    assert collect_sorted(destinations.select("probability").distinct()) == [
        (pytest.approx(1 / 3),)
    ]
    assert ridership.forecast_pickups(
        measured_trips, warehouse.weather(), early_cutoff_ms
    ).isEmpty()


def test_injected_faults_have_anomaly_reason_and_normal_rides_do_not(spark):
    home = grid_to_lat_lon(0, 0)
    work = grid_to_lat_lon(5, 0)
    histories = {f"ride {n}": [(0, home), (700 + 10 * n, work)] for n in range(40)}
    faults = {
        "jitter": ("gps_fault", [(0, home), (300, grid_to_lat_lon(0.01, 0))]),
        "leap": ("gps_fault", [(0, home), (300, grid_to_lat_lon(40, 0))]),
        "bounce": ("gps_fault", [(0, home), (300, grid_to_lat_lon(2, 0)), (600, home)]),
        "twins": ("shared_id", [(0, work), (0, home), (900, work), (900, home)]),
        "overnight": ("van_move", [(0, home), (40_000, work)]),
        "swap": ("van_move", [(0, home, "9%"), (900, work, "99%")]),
    }
    histories |= {bike_id: steps for bike_id, (_, steps) in faults.items()}
    observations = make_observations(
        spark,
        *((bike_id, *step) for bike_id, steps in histories.items() for step in steps),
    )
    moves = classify(with_geodesic(number_moves(find_moves(observations, ["battery"]))))
    scored = anomalies.score_trips(
        moves.withColumn("route_m", lit(None).cast("double")), observations
    )
    expected = {(bike_id, faults.get(bike_id, [None])[0]) for bike_id in histories}
    assert set(collect_sorted(scored, "bike_id", "reason")) == expected


def test_provider_with_few_rides_is_scored_against_other_providers(spark):
    durations = {f"ride {n}": 700 + 10 * n for n in range(44)} | {"ride 44": 4_500}
    steps = [(0, grid_to_lat_lon(0, 0)), (1, grid_to_lat_lon(5, 0))]
    observations = make_observations(
        spark,
        *(
            (bike_id, n * s, point)
            for bike_id, s in durations.items()
            for n, point in steps
        ),
    )
    observations = observations.withColumn(
        "provider", col("bike_id").rlike("4[0-9]").cast("string")
    )
    moves = classify(with_geodesic(number_moves(find_moves(observations, ["battery"]))))
    scored = anomalies.score_trips(
        moves.withColumn("route_m", lit(None).cast("double")), observations
    )
    reasons = collect_sorted(scored.where("provider = 'true'"), "bike_id", "reason")
    assert [reason for _, reason in reasons] == [None, None, None, None, "van_move"]


def test_id_shared_by_unregistered_vehicles_has_high_anomaly_score(
    spark, city_dir, trips
):
    scored = models.trip_anomaly_scores(spark, city_dir).toPandas()
    has_shared_id = scored.bike_id.str.startswith("00000000-")
    assert len(scored) == len(trips) and scored.score.between(0, 1).all()
    assert scored[has_shared_id].score.median() > 0.9
    assert scored[~has_shared_id & (scored.type == "trip")].score.median() < 0.1
