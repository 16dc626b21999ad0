"""Tests for file sinks and in-place table updates."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from kerbflow.analytics import upkeep
from kerbflow.plans.warehouse import Warehouse
from kerbflow.session import session_settings
from kerbflow.sinks import tables
from kerbflow.sinks.outputs import (
    BYTES_PER_FILE,
    FEATURES_PER_FILE,
    WEB_MERCATOR,
    OutputFolder,
    write_line_layer,
    write_table,
)
from kerbflow.sources.sightings import is_on_time
from tests.support import assert_same_rows, make_df, collect_sorted, run_reference_sql


def list_part_files(folder: Path) -> list[Path]:
    return sorted(folder.rglob("part-*"))


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(newline="") as file:
        return list(csv.reader(file))


def test_csv_round_trips_special_characters(spark, tmp_path):
    texts = [
        'a, "b"',
        " padded ",
        "Île \U0001f6b2",
        "",
        None,
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#",
    ]
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 250_000)
    day = date(2023, 3, 6)
    df = make_df(
        spark,
        [
            (provider, text, n, timestamp, day)
            for n, text in enumerate(texts)
            for provider in ("007", "a/b", "")
        ],
        "provider string, text string, n int, moment timestamp_ntz, day date",
    )
    folder = OutputFolder(spark, str(tmp_path))
    folder.write_csv("texts", df, ["n"])
    assert collect_sorted(folder.read_csv("texts", df.schema)) == collect_sorted(df)
    (part_file,) = list_part_files(tmp_path / "provider=007")
    assert read_csv_rows(part_file) == [
        ["text", "n", "moment", "day"],
        *(
            [text or "", str(n), "2023-03-12 02:30:00.25", "3/6/2023"]
            for n, text in enumerate(texts)
        ),
    ]


def test_csv_rows_are_ordered_across_part_files_when_sorts_spill(spark, tmp_path):
    df = spark.range(90_000).selectExpr(
        "get(array('a', 'b'), int(id % 9 > 0)) AS provider", "hash(id) AS n"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        OutputFolder(spark, str(tmp_path)).write_csv("numbers", df, ["n"])
    part_files = list_part_files(tmp_path / "provider=b")
    numbers = [
        int(n) for part_file in part_files for (n,) in read_csv_rows(part_file)[1:]
    ]
    assert len(part_files) > 1 and len(numbers) == 80_000 and numbers == sorted(numbers)


def test_rerun_overwrites_selected_providers_even_with_no_rows(spark, tmp_path):
    df = make_df(spark, [("a", 1), ("b, c", 2), ("d", 3)], "provider string, n int")
    all_providers_folder = OutputFolder(spark, str(tmp_path))
    all_providers_folder.write_csv("numbers", df, ["n"])
    OutputFolder(spark, str(tmp_path), ["a"]).write_csv(
        "numbers", df.filter("n > 9"), ["n"]
    )
    assert [
        read_csv_rows(part_file)
        for part_file in list_part_files(tmp_path / "provider=a")
    ] == [[["n"]]]
    assert collect_sorted(all_providers_folder.read_csv("numbers", df.schema)) == [
        ("b, c", 2),
        ("d", 3),
    ]
    all_providers_folder.write_csv("numbers", df.filter("n = 3"), ["n"])
    assert collect_sorted(all_providers_folder.read_csv("numbers", df.schema)) == [
        ("d", 3)
    ]


def test_line_layers_are_bounded_feature_collections(spark, tmp_path):
    lines = spark.range(FEATURES_PER_FILE + 5).selectExpr(
        "'a' AS provider",
        "id AS trip_id",
        "string(NULL) AS note",
        "array(array(id / 3, 1D), array(2D, 3D)) AS coordinates",
    )
    folder = OutputFolder(spark, str(tmp_path), ["a", "idle"])
    folder.write_lines("lines", lines, WEB_MERCATOR)
    layers = sorted(
        (json.loads(p.read_text()) for p in list_part_files(tmp_path)),
        key=lambda layer: len(layer["features"]),
    )
    assert [len(layer["features"]) for layer in layers] == [0, 5, FEATURES_PER_FILE]
    assert {
        (layer["type"], layer["crs"]["properties"]["name"]) for layer in layers
    } == {("FeatureCollection", WEB_MERCATOR)}
    assert layers[-1]["features"][0] == {
        "type": "Feature",
        "properties": {"provider": "a", "trip_id": 0, "note": None},
        "geometry": {"type": "LineString", "coordinates": [[0, 1], [2, 3]]},
    }
    assert collect_sorted(folder.read_lines("lines", lines.schema)) == collect_sorted(
        lines
    )

    for count in (3, 0):
        write_line_layer(lines.limit(count), count, str(tmp_path), "shared")
        (part_file,) = list_part_files(tmp_path / "output=shared")
        assert len(json.loads(part_file.read_text())["features"]) == count


def test_line_layers_are_split_by_file_size_limit(spark, tmp_path):
    coordinates_expr = (
        "transform(sequence(1, 900), n -> array(id + n / 7, n / 3)) AS coordinates"
    )
    lines = spark.range(700).selectExpr(
        "'a' AS provider", "id AS trip_id", coordinates_expr
    )
    assert OutputFolder(spark, str(tmp_path), ["a"]).write_lines("lines", lines) == {
        "a": 700
    }
    assert len(list_part_files(tmp_path)) == 3
    assert (
        max(part_file.stat().st_size for part_file in list_part_files(tmp_path))
        < BYTES_PER_FILE + 40_000
    )
    features = [
        f
        for part_file in list_part_files(tmp_path)
        for f in json.loads(part_file.read_text())["features"]
    ]
    assert sorted(feature["properties"]["trip_id"] for feature in features) == list(
        range(700)
    )


def test_empty_input_overwrites_shared_table_with_header_only(spark, tmp_path):
    for count in (2, 0):
        write_table(spark.range(count), count, str(tmp_path), "numbers", ["id"])
        assert [
            read_csv_rows(part_file) for part_file in list_part_files(tmp_path)
        ] == [[["id"], ["0"], ["1"]][: count + 1]]


def test_replace_table_drops_stale_partitions(spark, tmp_path):
    df = make_df(spark, [(1, "a"), (2, "b, c")], "n int, part string")
    for replacement_df in (df, df.filter("n = 1")):
        tables.replace_table(replacement_df, str(tmp_path), ["part"])
        assert collect_sorted(
            tables.read_table(spark, str(tmp_path), df.schema)
        ) == collect_sorted(replacement_df)


@pytest.fixture
def table(spark, tmp_path):
    df = make_df(
        spark,
        [(1, "x", "a"), (2, "x", "a"), (3, "x", "")],
        "k int, v string, part string",
    )
    keyed_table = tables.KeyedTable(spark, str(tmp_path), df.schema, ["k"], ["part"])
    keyed_table.load(df)
    return keyed_table


def make_changes_df(spark, *rows):
    return make_df(spark, rows, "k int, v string, part string, deleted boolean")


def test_upsert_updates_inserts_and_empties_partition(spark, table):
    table.upsert(
        make_changes_df(
            spark, (1, None, "a", False), (3, None, "", True), (4, "y", "b", False)
        )
    )
    assert collect_sorted(table.read()) == [
        (1, None, "a"),
        (2, "x", "a"),
        (4, "y", "b"),
    ]


def test_interrupted_upsert_is_recovered_by_next_upsert(spark, table, monkeypatch):
    original_replace_partitions = tables.replace_partitions

    def fail_after_partial_write(df, *args):
        original_replace_partitions(df.filter("k = 1"), *args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "replace_partitions", fail_after_partial_write)
        table.upsert(make_changes_df(spark, (1, "y", "a", False)))
    table.upsert(make_changes_df(spark, (1, "y", "a", False)))
    assert collect_sorted(table.read()) == [(1, "y", "a"), (2, "x", "a"), (3, "x", "")]


def test_file_merge_is_order_independent_and_preserves_other_date_partitions(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir)
    archive = upkeep.create_archive(warehouse.observations(), str(tmp_path))
    march_files = [
        part_file
        for part_file in list_part_files(tmp_path)
        if "date=2023-03" in str(part_file)
    ]
    upkeep.upsert_entries(archive, warehouse.entries())
    upkeep.upsert_entries(
        archive, warehouse.entries().filter(col("file_path").endswith("copy.json"))
    )
    expected = run_reference_sql("merge_new_snapshots", odd_dir)
    assert_same_rows(archive.read().select(expected.column_names).toArrow(), expected)
    assert march_files and all(part_file.exists() for part_file in march_files)


def test_repair_moves_matches_full_recompute_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    observations = Warehouse(spark, odd_dir).observations()
    move_table = upkeep.create_move_table(
        observations.filter(is_on_time()), str(tmp_path)
    )
    late_observations = observations.filter(~is_on_time())
    change_types = (
        upkeep.repair_moves(move_table, observations, late_observations)
        .select("change")
        .distinct()
    )
    assert collect_sorted(change_types) == [("delete",), ("insert",), ("update",)]
    repaired = move_table.read().drop("week").toArrow()
    assert_same_rows(
        repaired,
        run_reference_sql("infer_trips", odd_dir).select(repaired.column_names),
    )
    assert upkeep.repair_moves(move_table, observations, late_observations).isEmpty()
