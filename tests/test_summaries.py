"""Tests that approximate aggregates and samples stay within their stated error bounds."""

from datetime import timedelta

import numpy as np
import pytest

from kerbflow.analytics.summaries import estimate_active_vehicles, stratified_sample
from kerbflow.plans import summaries
from tests.support import collect_sorted, run_reference_sql


def test_vehicle_counts_are_exact_at_low_cardinality(spark, odd_dir):
    observations = run_reference_sql("zoned_observations", odd_dir).to_pandas()
    observations["date"] = observations.timestamp.dt.date
    expected = []
    for (zone, day), day_df in observations.groupby(["neghbor", "date"]):
        week_df = observations[
            (observations.neghbor == zone)
            & observations.date.between(day - timedelta(6), day)
        ]
        vehicle_counts = [
            len(df.groupby(["provider", "bike_id"])) for df in (day_df, week_df)
        ]
        expected.append((zone, day, len(day_df), *vehicle_counts))
    assert collect_sorted(summaries.approx_active_vehicles(spark, odd_dir)) == expected


def test_high_cardinality_vehicle_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    observations = spark.range(300_000).selectExpr(
        "'z' AS neghbor",
        "'p' AS provider",
        "string(id) AS bike_id",
        "id % 3 * 86400000 AS millis",
    )
    estimates, estimates_with_duplicates = (
        collect_sorted(
            estimate_active_vehicles(df), "date", "vehicles_1d", "vehicles_7d"
        )
        for df in (
            observations.coalesce(1),
            observations.union(observations).repartition(5),
        )
    )
    assert estimates == estimates_with_duplicates
    for days, (_, vehicles_1d, vehicles_7d) in enumerate(estimates, start=1):
        assert (vehicles_1d, vehicles_7d) == pytest.approx(
            (100_000, days * 100_000), rel=0.03
        )


def test_quantile_rank_error_is_within_one_percent(spark, city_dir):
    trips = run_reference_sql("clean_trips", city_dir).to_pandas()
    values = trips.melt(
        ["provider", "type"], ["duration_min", "distance", "speed_mph"]
    ).dropna()
    by_group = values.groupby(["provider", "type", "variable"]).value
    estimates = collect_sorted(summaries.approx_trip_quantiles(spark, city_dir))
    assert len(estimates) == 4 * len(by_group)
    for *group_key, percentile, n, estimate in estimates:
        group_values = by_group.get_group(tuple(group_key))
        assert n == len(group_values) and np.isclose(group_values, estimate).any()
        assert (group_values < estimate - 1e-6).mean() <= percentile / 100 + 0.01
        assert (group_values <= estimate + 1e-6).mean() >= percentile / 100 - 0.01


def test_approx_crowded_cells_matches_exact_heavy_hitters(spark, city_dir):
    observations = (
        run_reference_sql("clean_observations", city_dir).to_pandas().query("located")
    )
    counts = np.floor(observations[["lon", "lat"]] * 1000).value_counts()
    expected = [
        (*cell, n, len(observations))
        for cell, n in counts.items()
        if n >= 0.0045 * len(observations)
    ]
    assert (
        collect_sorted(summaries.approx_crowded_cells(spark, city_dir))
        == sorted(expected)
        != []
    )


def test_sample_is_representative_of_each_stratum(spark, city_dir):
    sample = (
        summaries.sample_trips(spark, city_dir).toPandas().groupby(["provider", "type"])
    )
    for key, stratum in (
        run_reference_sql("typed_trips", city_dir)
        .to_pandas()
        .groupby(["provider", "type"])
    ):
        stratum_sample = sample.get_group(key)
        assert (
            stratum_sample.trip_id.nunique()
            == len(stratum_sample)
            == min(len(stratum), 200)
        )
        assert stratum_sample.weight.sum() == pytest.approx(len(stratum))
        for column in ("trip_id", "timestamp_start"):
            sample_cdf = stratum.sort_values(column).trip_id.isin(
                stratum_sample.trip_id
            ).cumsum() / len(stratum_sample)
            assert (
                abs(sample_cdf - np.arange(1, len(stratum) + 1) / len(stratum)).max()
                <= 0.2
            )


def test_sample_is_independent_of_row_order(spark):
    trips = spark.range(999).selectExpr(
        "'p' AS provider", "id % 2 AS type", "id AS trip_id"
    )
    assert collect_sorted(stratified_sample(trips)) == collect_sorted(
        stratified_sample(trips.repartition(7))
    )
