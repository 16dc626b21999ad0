"""Helpers shared by the tests."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from kerbflow import storage
from kerbflow.plans.sql import build_sql

TABLES = (
    "sightings",
    "feed_files",
    "route_responses",
    "providers",
    "map_layers",
    "daily_weather",
    "road_nodes",
    "road_edges",
)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(data_dir).sql(build_sql(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to 9 digits."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values, expected_values = (
            table[name].to_numpy() for table in (actual, expected)
        )
        null_masks = [table[name].is_null().to_numpy() for table in (actual, expected)]
        is_equal = (
            np.isclose(actual_values, expected_values, rtol=1e-9, atol=1e-7)
            if name in float_cols
            else actual_values == expected_values
        )
        mismatches = np.flatnonzero(~(is_equal | (null_masks[0] & null_masks[1])))
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}: "
            f"{actual.take(mismatches[:1]).to_pylist()} != {expected.take(mismatches[:1]).to_pylist()}"
        )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted in ascending order with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def haversine(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return the great-circle distance in metres."""
    lat_term = math.sin(math.radians(lat2 - lat1) / 2) ** 2
    lon_term = math.sin(math.radians(lon2 - lon1) / 2) ** 2
    cos_product = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    return 2 * 6_371_008.8 * math.asin(math.sqrt(lat_term + cos_product * lon_term))


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that no Python worker is needed."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_observations(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build one provider's observations from (bike_id, seconds, (lat, lon)[, battery]) tuples."""
    records = [
        ("p", bike_id, round(seconds * 1000), seq, *position, (*battery, None)[0], True)
        for seq, (bike_id, seconds, position, *battery) in enumerate(rows)
    ]
    return make_df(
        spark,
        records,
        "provider string, bike_id string, millis bigint, seq bigint, lat double, lon double,"
        " battery string, located boolean",
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    # Pack the columns into a struct to support names that contain dots.
    packed_df = df.selectExpr("struct(*) AS row")
    return packed_df.mapInArrow(yield_then_fail, packed_df.schema).select("row.*")


def list_scratch_folders(spark: SparkSession) -> set[str]:
    """Return the folders currently in this run's scratch directory."""
    run_folder = storage.scratch_folder(spark, "unused").rpartition("/")[0]
    return set(storage.glob_paths(spark, f"{run_folder}/*"))


def drop_last_commit(folder: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = folder / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)
