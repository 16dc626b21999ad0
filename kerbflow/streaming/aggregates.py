"""Streaming aggregation jobs backed by Spark's state store.

Each job partially aggregates before the shuffle, so a hot key doesn't overload a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    size,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MAX_EPOCH_MILLIS,
    SECOND_MS,
    millis_to_timestamp,
)
from kerbflow.operators.sizing import INPUT_BYTES_PER_TASK
from kerbflow.operators.zones import ZoneIndex
from kerbflow.sinks.tables import KeyedTable
from kerbflow.sources.sightings import (
    ALLOWED_DELAY_MS,
    VEHICLE_KEY,
    is_on_time,
    to_observations,
    normalize_sightings,
)
from kerbflow.streaming.feeds import Feed
from kerbflow.streaming.jobs import StreamJob


def _with_watermark(sightings: DataFrame) -> DataFrame:
    """Return on-time observations with an `event_time` watermark that never drops them as late.

    The end-of-feed marker advances the watermark past all valid event times, which closes every
    window except the marker's own.
    """
    closed = col("closed")
    event_millis = when(closed, MAX_EPOCH_MILLIS + 365 * DAY_MS).otherwise(
        col("millis")
    )
    return (
        normalize_sightings(sightings)
        .filter(closed | (col("bike_id").isNotNull() & is_on_time()))
        .withColumn("event_time", timestamp_millis(event_millis))
        .withWatermark("event_time", f"{ALLOWED_DELAY_MS + SECOND_MS} milliseconds")
    )


def _build_append_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return (
        df.writeStream.outputMode("append")
        .format("parquet")
        .options(path=f"{folder}/result")
    )


class FleetStateJob(StreamJob):
    """Upserts each vehicle's latest position, battery and availability, with no lateness limit."""

    def __init__(self, sightings: Feed, folder: str) -> None:
        super().__init__(sightings.spark, folder)
        battery = when(
            col("battery_pct").isNotNull(), struct("millis", "seq", "battery_pct")
        )
        self._states = (
            to_observations(self.follow(sightings))
            .filter("located")
            .groupBy(*VEHICLE_KEY)
            .agg(
                F.min("millis").alias("first"),
                F.max(struct("millis", "seq", "lat", "lon", "available")).alias(
                    "latest"
                ),
                F.max(battery).alias("charge"),
            )
            .select(
                *VEHICLE_KEY,
                millis_to_timestamp("first").alias("first_seen"),
                millis_to_timestamp("latest.millis").alias("last_seen"),
                "latest.lat",
                "latest.lon",
                "latest.available",
                "charge.battery_pct",
            )
        )
        self.fleet = KeyedTable(
            self.spark,
            f"{folder}/fleet",
            self._states.schema,
            VEHICLE_KEY,
            ["provider"],
        )

    def writer(self) -> DataStreamWriter:
        update_writer = self._states.writeStream.outputMode("update")
        return update_writer.foreachBatch(
            lambda batch_df, _: self.fleet.upsert(batch_df)
        )


class ZoneSupplyJob(StreamJob):
    """Appends exact hourly counts of available vehicles per provider and neighbourhood."""

    def __init__(self, sightings: Feed, folder: str, neighbourhoods: ZoneIndex) -> None:
        super().__init__(sightings.spark, folder)
        self._sightings = sightings
        self._neighbourhoods = neighbourhoods

    def writer(self) -> DataStreamWriter:
        # Each vehicle's timestamp set is bounded by the polls per hour, regardless of row count.
        supply_df = (
            self._neighbourhoods.tag(_with_watermark(self.follow(self._sightings)))
            .filter("closed OR (available AND neghbor IS NOT NULL)")
            .groupBy(window("event_time", "1 hour"), *VEHICLE_KEY, "neghbor")
            .agg(size(collect_set("millis")).alias("polls"))
            .groupBy("window", "provider", "neghbor")
            .agg(count("*").alias("vehicles"), F.sum("polls").alias("vehicle_polls"))
            .withColumn("hour", millis_to_timestamp(unix_millis("window.start")))
            .select("provider", "neghbor", "hour", "vehicles", "vehicle_polls")
        )
        return _build_append_writer(supply_df, self.folder)


class DeploymentsJob(StreamJob):
    """Sessionizes each vehicle's sightings and appends each session once it has closed."""

    def __init__(
        self, sightings: Feed, folder: str, longest_gap_ms: int = 2 * HOUR_MS
    ) -> None:
        super().__init__(sightings.spark, folder)
        self._sightings = sightings
        self._longest_gap_ms = longest_gap_ms

    def settings(self) -> dict[str, str]:
        local_merge_key = (
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
        )
        # Cap the partition size: merging sessions before the shuffle sorts a task's entire input.
        partition_conf = {
            "spark.sql.files.maxPartitionBytes": str(INPUT_BYTES_PER_TASK)
        }
        return {**super().settings(), **partition_conf, local_merge_key: "true"}

    def writer(self) -> DataStreamWriter:
        session_window = F.session_window(
            "event_time", f"{self._longest_gap_ms} milliseconds"
        )
        sessions_df = (
            _with_watermark(self.follow(self._sightings))
            .groupBy(*VEHICLE_KEY, session_window)
            .agg(
                millis_to_timestamp(F.min("millis")).alias("first_seen"),
                millis_to_timestamp(F.max("millis")).alias("last_seen"),
                count("*").alias("observations"),
                count_if(~col("available")).alias("unavailable"),
            )
        )
        return _build_append_writer(sessions_df.drop("session_window"), self.folder)
