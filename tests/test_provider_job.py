"""End-to-end tests for the main job and its CLI, from raw files to published outputs."""

import json
import os
from pathlib import Path

import pytest

from kerbflow import cli
from kerbflow.plans import feeds
from kerbflow.plans.sql import build_sql
from kerbflow.sinks.releases import ReleaseStore
from tests import odd_city
from tests.support import collect_sorted, run_reference_sql

OUTPUTS = {
    "clean_trips",
    "clean_bike_routes",
    "report_bike_details",
    "report_daily_trips",
    "report_neighborhood_trips",
    "report_ward_trips",
    "report_trip_lines_straight",
    "rejected_files",
}


def contents(folder: Path) -> dict[str, str]:
    return {
        p.parent.name.removeprefix("output="): p.read_text()
        for p in folder.rglob("part-*")
    }


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    def run_cli(*options: str) -> None:
        cli.main(
            [
                "run",
                "--data",
                odd_dir,
                "--raw",
                f"{tmp_path}/raw",
                "--out",
                f"{tmp_path}/out",
                *options,
            ]
        )

    return run_cli


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["-p", "nobody", "--sync"], "Unknown provider 'nobody'"),
        (["--sync", "--drop-numeric-ids", "nobody"], "Unknown provider 'nobody'"),
        (
            ["--sync", "--all-fields", "--extra-field", "range"],
            "Either name some extra fields",
        ),
        (["-p", "brisko"], "no raw folder"),
        (["--sync", "--raw", ""], "--sync needs --raw"),
        (["--sync", "--extra-field", "lat"], "'lat' is read already"),
    ],
)
def test_invalid_options_are_rejected_before_publishing(
    run, tmp_path, capsys, options, complaint
):
    with pytest.raises(SystemExit):
        run(*options)
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_publishes_all_outputs_per_provider_and_rerun_preserves_other_providers(
    spark, run, tmp_path
):
    run("-p", "brisko", "-p", "plimsy", "-p", "quiet, co", "--sync")
    brisko_dir, plimsy_dir, quiet_dir = sorted((tmp_path / "out").glob("provider=*"))
    before = contents(brisko_dir)
    plimsy_paths = sorted(plimsy_dir.rglob("*"))
    assert before.keys() == contents(quiet_dir).keys() == OUTPUTS
    assert (
        contents(quiet_dir)["clean_trips"]
        == before["clean_trips"].splitlines(keepends=True)[0]
    )
    assert json.loads(contents(quiet_dir)["clean_bike_routes"])["features"] == []
    assert "odd_0.json,unreadable" in before["rejected_files"]

    run("-p", "brisko")
    (latest_release,) = ReleaseStore(spark, f"{tmp_path}/out").current(["brisko"])
    after = contents(brisko_dir / f"release={latest_release.name}")
    assert all(
        line.endswith(",same") for line in after.pop("trip_id_map").splitlines()[1:]
    )
    assert after == before and latest_release.number == 2
    assert sorted(plimsy_dir.rglob("*")) == plimsy_paths


def test_cli_options_are_applied_to_outputs(run, tmp_path):
    extra_field_args = ["--extra-field", "uris.web", "--extra-field", "range"]
    run(
        "--sync",
        "--detect-charging",
        "--drop-numeric-ids",
        "plimsy",
        "--on-roads",
        *extra_field_args,
    )
    brisko, dovvle, zuvello = (
        contents(tmp_path / "out" / f"provider={name}")
        for name in ("brisko", "dovvle", "zuvello")
    )
    header, first_row = dovvle["clean_trips"].splitlines()[:2]
    assert (
        header.endswith("uris_web_end,uris_web_start,range_end,range_start")
        and ",u" in first_row
    )
    assert ",charge," in brisko["clean_trips"]
    assert len(zuvello["clean_trips"].splitlines()) > 1
    line = json.loads(brisko["clean_bike_routes"])["features"][0]["geometry"][
        "coordinates"
    ]
    road_nodes = {
        odd_city.grid_to_lat_lon(x + 0.25, y + 0.125)
        for x in range(8)
        for y in range(7)
    }
    assert {(lat, lon) for lon, lat in line} <= road_nodes


def test_cli_lists_and_runs_jobs_by_name(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "route_details: Road distance" in capsys.readouterr().out
    cli.main(["job", "route_details", "--data", odd_dir, "--out", str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/route_details")
    assert output_df.count() == run_reference_sql("route_details", odd_dir).num_rows


def test_ingestion_is_idempotent_and_records_rejected_files(spark, odd_dir, tmp_path):
    feeds.ingest_snapshots(spark, odd_dir, str(tmp_path))
    entries = feeds.ingest_snapshots(spark, odd_dir, str(tmp_path))
    assert entries.count() == run_reference_sql("ingest_snapshots", odd_dir).num_rows
    validation_results = run_reference_sql("validate_snapshots", odd_dir).to_pylist()
    expected_rejects = [
        (v["file_path"], v["status"])
        for v in validation_results
        if v["status"] not in ("ok", "ignored")
    ]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/rejects"), "file_path", "reason"
    ) == sorted(expected_rejects)
    assert (tmp_path / "entries/provider=brisko/date=2023-04-22").is_dir()
