"""Tests that physical plans avoid operations that would be bottlenecks on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from kerbflow.operators import lookup, moves, sizing, timelines
from kerbflow.plans.catalog import JOBS
from kerbflow.session import session_settings
from tests.support import assert_same_rows, physical_plan, run_reference_sql

FORBIDDEN_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture
def plans_of(spark, odd_dir, monkeypatch):
    """Provide a job runner that returns the physical plans of every write and the final result."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    def run_job(name: str) -> str:
        result = JOBS[name](spark, odd_dir)
        return "".join([*plans, physical_plan(result)])

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return run_job


@pytest.mark.parametrize(
    "name",
    ["dashboard_cube", "feed_outages", "nearest_rival_vehicle", "ward_supply_share"],
)
def test_plans_avoid_cross_joins_and_single_partition_windows(plans_of, name):
    assert not FORBIDDEN_PLAN_PATTERN.search(plans_of(name))


def test_clean_trips_uses_single_pruned_scan_and_no_python_udfs(plans_of):
    plans = plans_of("clean_trips")
    (scan,) = re.findall(r"FileScan parquet \[sighting_id.*", plans)
    assert "IsNotNull(bike_id)" in scan and "loaded_at" not in scan
    assert (
        not FORBIDDEN_PLAN_PATTERN.search(plans)
        and "Python" not in plans
        and "Arrow" not in plans
    )


def count_column_shuffles(df: DataFrame, column: str) -> int:
    """Count shuffles that include a column, with auto-broadcast and AQE off to mimic large tables."""
    query_execution = df._jdf.queryExecution()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(df.sparkSession, settings):
        plan_text = df.sparkSession._jvm.PythonSQLUtils.explainString(
            query_execution, "formatted"
        )
    return len(re.findall(rf"\) Exchange\nInput.*[\[ ]{column}#", plan_text))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("route_lines", "body"),
        ("fill_unrouted_trips", "body"),
        ("movement_flags", "lat"),
        ("vehicle_utilization", "lat"),
    ],
)
def test_large_inputs_are_shuffled_once(spark, odd_dir, name, column):
    df = JOBS[name](spark, odd_dir)
    assert (
        count_column_shuffles(df, column) == 1
        and count_column_shuffles(df, "line") == 0
    )


@pytest.mark.parametrize(
    "name", ["movement_flags", "geofence_excursions", "feed_outages", "charge_cycles"]
)
def test_results_are_unchanged_when_most_keys_are_treated_as_skewed(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(timelines, "BLOCK_ROWS", (5, 5))
    monkeypatch.setattr(moves, "TRIPS_PER_BLOCK", 3)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 1)
    assert_same_rows(
        JOBS[name](spark, odd_dir).toArrow(), run_reference_sql(name, odd_dir)
    )


def test_feed_quality_has_no_partial_aggregation_in_scan_stage(plans_of):
    *downstream_stages, scan_stage = plans_of("feed_quality_daily").split("Exchange")
    assert (
        "Aggregate" in downstream_stages[-1]
        and "FileScan" in scan_stage
        and "Aggregate" not in scan_stage
    )
