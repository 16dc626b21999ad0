"""Partitioned Parquet tables with partition-level overwrites and upserts."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    lit,
)
from pyspark.sql.types import StructType

from kerbflow import storage
from kerbflow.operators.ranking import first_per_group


def partition_value(folder_name: str) -> str:
    """Decode the value in a folder name like `provider=a%2Fb`. Null becomes an empty string."""
    value = unquote(folder_name.partition("=")[2])
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else value


def partition_overwrite_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a dynamic overwrite writer, which replaces only the partitions present in `rows`."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_by)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write `rows` as Parquet, overwriting only the partitions they belong to.

    Rebalancing gives small partitions one file each and splits large ones across many tasks.
    """
    partition_overwrite_writer(
        rows.hint("rebalance", *partition_by), *partition_by
    ).parquet(path)


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite partitions like `replace_partitions`, then truncate all other partitions."""
    partition_glob = "/".join([path, *(f"{name}=*" for name in partition_by)])
    existing_folders = storage.glob_paths(rows.sparkSession, partition_glob)
    observation = Observation()
    values = array(
        *(coalesce(col(name).cast("string"), lit("")) for name in partition_by)
    )
    rebalanced_df = rows.hint("rebalance", *partition_by)
    partitions_metric = collect_set(values).alias("hit")
    partition_overwrite_writer(
        rebalanced_df.observe(observation, partitions_metric), *partition_by
    ).parquet(path)
    written = set(map(tuple, observation.get["hit"]))
    for folder in existing_folders:
        if (
            tuple(map(partition_value, folder.split("/")[-len(partition_by) :]))
            not in written
        ):
            rows.drop(*partition_by).limit(0).write.parquet(folder, "overwrite")


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with an explicit schema, returning an empty DataFrame if it doesn't exist."""
    paths = [path] if storage.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, where a key always maps to the same partition.

    An upsert first stages the new contents of the affected partitions next to the table, then
    copies them in. If a job is interrupted during that copy, the next upsert completes it first.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: Sequence[str]

    def load(self, rows: DataFrame) -> None:
        """Run the initial load unless it has already completed. Keys in `rows` must be unique."""
        if storage.exists(self.spark, f"{self.path}/rows/_SUCCESS"):
            return
        initial_df = rows.withColumn("deleted", lit(False)).hint(
            "rebalance", *self.partition_by
        )
        initial_df.write.partitionBy(*self.partition_by).parquet(f"{self.path}/rows")

    def read(self) -> DataFrame:
        """Return the table's current rows, excluding tombstones."""
        return self._read("rows").filter(~col("deleted")).select(*self.schema.names)

    def upsert(self, changes: DataFrame, precedence: Sequence[Column] = ()) -> None:
        """Insert or replace rows by key, and delete those whose `deleted` column is true.

        Deduplicates each key to its first row by `precedence`. Ties favor new over stored rows.
        """
        self._finish_last_update()
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", lit(False))
        partition_key = concat_ws("/", *self.partition_by)
        incoming = storage.materialize_with_metrics(
            changes.select(*self.schema.names, "deleted", lit(True).alias("_new")),
            partitions=collect_set(partition_key),
        )
        if incoming.count:
            existing_df = self.read().filter(
                partition_key.isin(incoming.figures["partitions"])
            )
            existing_df = existing_df.withColumns(
                {"deleted": lit(False), "_new": lit(False)}
            )
            # Keep tombstones for now, or dynamic overwrite would skip a fully deleted partition.
            merged_df = first_per_group(
                existing_df.unionByName(incoming.rows),
                self.keys,
                [*precedence, desc("_new")],
            )
            merged_df.drop("_new").write.mode("overwrite").parquet(
                f"{self.path}/update"
            )
            self._finish_last_update()
        incoming.release()

    def _read(self, subfolder: str) -> DataFrame:
        storage_schema = StructType([*self.schema]).add("deleted", "boolean")
        df = read_table(self.spark, f"{self.path}/{subfolder}", storage_schema)
        # Folder names don't distinguish empty strings from null, and partition values are never null.
        return df.fillna("", list(self.partition_by))

    def _finish_last_update(self) -> None:
        success_marker = f"{self.path}/update/_SUCCESS"
        applied_marker = f"{self.path}/update/_APPLIED"
        if storage.exists(self.spark, success_marker) and not storage.exists(
            self.spark, applied_marker
        ):
            replace_partitions(
                self._read("update"), f"{self.path}/rows", self.partition_by
            )
            storage.touch(self.spark, applied_marker)
