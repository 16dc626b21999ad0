"""Jobs that ingest snapshot files, update the archive and monitor feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from kerbflow.analytics import feed_contents, feed_health, upkeep
from kerbflow.functions.clock import millis_to_date
from kerbflow.plans.warehouse import Warehouse
from kerbflow.sinks.tables import read_table, replace_table
from kerbflow.sources.provider_files import ProviderFiles
from kerbflow.sources.raw_files import RawFolder
from kerbflow.sources.sightings import VEHICLE_KEY, is_on_time, normalize_sightings
from kerbflow.sources.snapshots import (
    ENTRY_COLUMNS,
    rejected_files,
    explode_snapshot_entries,
)
from kerbflow.storage import materialize, scratch_folder


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider, parse status, timestamp and entry count of every stored file."""
    snapshots = Warehouse(spark, data_dir).snapshots()
    return snapshots.select(
        "file_path",
        "provider",
        "status",
        "timestamp",
        array_size("bikes").alias("entries"),
    )


def ingest_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all providers' snapshot files, in every feed format, into one table of entries.

    Under `work_dir`, `raw` holds the files, `entries` the table partitioned by provider and UTC
    date, and `rejects` the invalid files with rejection reasons. A rerun overwrites both tables.
    """
    warehouse = Warehouse(spark, data_dir)
    work_dir = work_dir or scratch_folder(spark, "ingest")
    files = ProviderFiles(warehouse.table("providers"))
    raw = RawFolder(spark, f"{work_dir}/raw")
    stored_files = files.sync(warehouse.table("feed_files"), raw).held
    snapshots = materialize(files.in_folder(raw, stored_files).parse().drop("as_sent"))
    replace_table(rejected_files(snapshots), f"{work_dir}/rejects", ["provider"])
    entries = explode_snapshot_entries(snapshots).select(
        *ENTRY_COLUMNS, millis_to_date("millis").alias("date")
    )
    replace_table(entries, f"{work_dir}/entries", ["provider", "date"])
    return read_table(spark, f"{work_dir}/entries", entries.schema).select(
        *ENTRY_COLUMNS
    )


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each provider's fields and when they first appeared, to detect schema drift."""
    return feed_contents.profile_fields(Warehouse(spark, data_dir).entries())


def extra_field_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the start and end values of unknown feed fields for each move in the stored files."""
    return feed_contents.extract_extra_field_values(
        Warehouse(spark, data_dir).entries()
    )


def merge_new_snapshots(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Store the archive in `table_dir`, upsert the collector's files into it and return it."""
    warehouse = Warehouse(spark, data_dir)
    table_dir = table_dir or scratch_folder(spark, "archive")
    archive = upkeep.create_archive(warehouse.observations(), table_dir)
    upkeep.upsert_entries(archive, warehouse.entries())
    return archive.read().select(
        *VEHICLE_KEY, "timestamp", "lat", "lon", "battery", "origin"
    )


def late_trip_repair(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Store on-time moves in `table_dir`, apply late-arriving data and return the changes."""
    observations = Warehouse(spark, data_dir).observations()
    table_dir = table_dir or scratch_folder(spark, "moves")
    table = upkeep.create_move_table(observations.filter(is_on_time()), table_dir)
    return upkeep.repair_moves(table, observations, observations.filter(~is_on_time()))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling gaps over 15 minutes per provider, and the moves whose duration they inflate."""
    warehouse = Warehouse(spark, data_dir)
    return feed_health.find_outages(
        warehouse.observations(), warehouse.moves(numbered=False)
    )


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing ids, bad positions, duplicates, conflicts and delays per provider and day."""
    return feed_health.compute_daily_quality(
        normalize_sightings(Warehouse(spark, data_dir).table("sightings"))
    )


def relink_changed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vehicle's old numeric id to its new id to preserve its history."""
    return feed_health.detect_id_changes(Warehouse(spark, data_dir).observations())
