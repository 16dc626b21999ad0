"""Persistent store of parsed snapshot files for incremental refreshes.

Two tables persist across runs. `snapshots` holds every file version parsed so far. `turns` holds
the change points needed for move detection, partitioned by provider and day. A refresh parses files
missing from `snapshots` and rebuilds the `turns` partitions whose source files have changed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, concat_ws, count, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from kerbflow.functions.clock import millis_to_date
from kerbflow.operators.moves import drop_stationary_observations
from kerbflow.operators.sizing import with_join_hint
from kerbflow.sinks.day_table import DayPartition, DayTable
from kerbflow.sources.provider_files import FILE_VERSION, SnapshotFiles
from kerbflow.sources.snapshots import (
    ENTRY_SCHEMA,
    entries_to_observations,
    explode_snapshot_entries,
    with_entry_counts,
)
from kerbflow.storage import materialize, scratch_scope, materialize_with_metrics

_SNAPSHOTS_SCHEMA = f"""file_path string, version bigint, provider string, date date, status string,
    entries int, observations int, millis bigint, bikes array<{ENTRY_SCHEMA}>"""
_CHANGE_POINTS_SCHEMA = """provider string, date date, bike_id string, millis bigint, file_path string, pos int,
    lat double, lon double, battery string"""
_SNAPSHOTS_PER_FILE = 20_000


@dataclass(frozen=True)
class ParseResult:
    """The result of a refresh. `files` has per-file status and counts; `snapshots` adds the content.

    `entries` includes at least the entries needed for move detection.
    """

    files: DataFrame
    snapshots: DataFrame
    entries: DataFrame
    newly_parsed: int


class ParsedFileStore:
    """Manages both tables under `folder`. `as_sent` selects a separate pair with all raw fields."""

    def __init__(self, spark: SparkSession, folder: str, as_sent: bool = False) -> None:
        self._spark = spark
        self._whole = ["as_sent"] * as_sent
        folder = f"{folder}/{'all' if as_sent else 'known'}_fields"
        snapshots_schema = StructType.fromDDL(
            _SNAPSHOTS_SCHEMA + ", as_sent array<variant>" * as_sent
        )
        change_points_schema = StructType.fromDDL(
            _CHANGE_POINTS_SCHEMA + ", as_sent variant" * as_sent
        )
        self.snapshots = DayTable(
            spark, f"{folder}/snapshots", snapshots_schema, ["file_path"]
        )
        self.turns = DayTable(
            spark, f"{folder}/turns", change_points_schema, ["bike_id", "millis"]
        )

    def refresh(self, files: SnapshotFiles, providers: Sequence[str]) -> ParseResult:
        """Sync the tables with the given providers' files and return results for exactly those files.

        Handles files added, modified or deleted since the last refresh, even if it was interrupted.
        """
        # Force a sort-merge join: paths compress so well that Spark would broadcast huge file lists.
        current_files = materialize(files.rows.select(*FILE_VERSION)).hint("merge")
        with scratch_scope(self._spark):
            new_files = materialize_with_metrics(
                current_files.join(self.snapshots.read(), FILE_VERSION, "anti")
            )
            if new_files.count:
                # Invalid files have no timestamp, so they go in the 1970-01-01 partition.
                parsed = with_entry_counts(files.only(new_files).parse())
                self.snapshots.append(
                    parsed.withColumn("date", millis_to_date(zeroifnull("millis")))
                )
        provider_filter = col("provider").isin(*providers)
        snapshots = (
            self.snapshots.read()
            .filter(provider_filter)
            .join(current_files, FILE_VERSION, "semi")
        )
        file_statuses = materialize(snapshots.drop("bikes", "as_sent"))
        with scratch_scope(self._spark):
            self._rebuild_changed_days(
                file_statuses.filter("observations > 0"), providers
            )
        return ParseResult(
            file_statuses,
            snapshots,
            self.turns.read().filter(provider_filter),
            new_files.count,
        )

    def tidy(self) -> None:
        """Delete data this process replaced earlier and compact small files in closed partitions."""
        self.snapshots.remove_unused()
        self.turns.remove_unused()
        self.snapshots.compact(_SNAPSHOTS_PER_FILE)

    def unused(self) -> list[str]:
        """Return the folders that the tables no longer reference."""
        return [*self.snapshots.unused(), *self.turns.unused()]

    def _rebuild_changed_days(self, files: DataFrame, providers: Sequence[str]) -> None:
        """Rebuild stale `turns` partitions, detected in one pass using stored source file digests."""
        digest_exprs = count("*"), bit_xor(xxhash64(*FILE_VERSION))
        digest_rows = files.groupBy(*DayPartition._fields).agg(*digest_exprs).collect()
        digests, stored_digests = {
            DayPartition(*row[:2]): list(row[2:]) for row in digest_rows
        }, self.turns.notes()
        days = digests.keys() | {
            day for day in self.turns.days() if day.provider in providers
        }
        changed_days = {
            day
            for day in days
            if digests.get(day) != stored_digests.get(_format_partition_label(day))
        }
        if not changed_days:
            return
        in_changed_day = concat_ws("/", *DayPartition._fields).isin(
            [_format_partition_label(day) for day in changed_days]
        )
        file_count = sum(digests[day][0] for day in changed_days & digests.keys())
        versions = with_join_hint(
            files.filter(in_changed_day).select(*FILE_VERSION), file_count
        )
        snapshots = self.snapshots.read(changed_days).join(
            versions, FILE_VERSION, "semi"
        )
        entries = explode_snapshot_entries(snapshots)
        change_points = drop_stationary_observations(
            entries_to_observations(entries), ["battery", *self._whole]
        )
        stored_digests |= {
            _format_partition_label(day): digests.get(day) for day in changed_days
        }
        dated_change_points = change_points.select(
            "*", "seq.*", millis_to_date("millis").alias("date")
        )
        self.turns.replace(changed_days, dated_change_points, stored_digests)


def _format_partition_label(day: DayPartition) -> str:
    return f"{day.provider}/{day.date}"
