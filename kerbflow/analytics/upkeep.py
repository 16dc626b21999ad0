"""Incremental maintenance of stored tables for new files and late-arriving sightings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    lag,
    lead,
    lit,
    struct,
    when,
)

from kerbflow.functions.clock import (
    DAY_MS,
    millis_to_date,
    timestamp_to_micros,
    period_index,
    week_start_date,
)
from kerbflow.operators.moves import find_moves
from kerbflow.operators.ranking import first_per_group
from kerbflow.operators.sizing import with_join_hint
from kerbflow.sinks.tables import KeyedTable
from kerbflow.sources.router_replies import ENDPOINT_COLUMNS
from kerbflow.sources.sightings import VEHICLE_KEY
from kerbflow.storage import ScratchTable, materialize, materialize_with_metrics

_ARCHIVE_PARTITION_COLUMNS = ("provider", "date")
_OBSERVATION_KEY = (*VEHICLE_KEY, "timestamp")
_MOVE_KEY = (*VEHICLE_KEY, "timestamp_start")
_VEHICLE_DAY_KEY = [*VEHICLE_KEY, "day"]


def _to_archive_rows(observations: DataFrame, origin: str) -> DataFrame:
    return observations.select(
        *_OBSERVATION_KEY,
        "lat",
        "lon",
        "battery",
        lit(origin).alias("origin"),
        "file_path",
        "pos",
        millis_to_date("millis").alias("date"),
    )


def create_archive(observations: DataFrame, path: str) -> KeyedTable:
    """Write the last observation per vehicle and timestamp, partitioned by provider and UTC day."""
    latest = first_per_group(
        observations, [*VEHICLE_KEY, "millis"], [desc("seq")]
    ).withColumns({"file_path": lit(None).cast("string"), "pos": lit(None).cast("int")})
    rows = _to_archive_rows(latest, "archive")
    table = KeyedTable(
        rows.sparkSession,
        path,
        rows.schema,
        _OBSERVATION_KEY,
        _ARCHIVE_PARTITION_COLUMNS,
    )
    table.load(rows)
    return table


def upsert_entries(archive: KeyedTable, entries: DataFrame) -> None:
    """Upsert feed entries into the archive, rewriting only the affected partitions.

    Conflicts are resolved by each row's stored source file and position, so the result doesn't
    depend on the order in which files are merged.
    """
    updates = _to_archive_rows(entries.filter(col("bike_id").isNotNull()), "feed")
    archive.upsert(updates, [desc_nulls_last("file_path"), desc("pos")])


def _build_move_rows(observations: DataFrame) -> DataFrame:
    return find_moves(observations).select(
        *_MOVE_KEY,
        "timestamp_end",
        *ENDPOINT_COLUMNS,
        week_start_date("millis_start").alias("week"),
    )


def create_move_table(observations: DataFrame, path: str) -> KeyedTable:
    """Write the moves derived from `observations`, partitioned by UTC start week."""
    rows = _build_move_rows(observations)
    table = KeyedTable(rows.sparkSession, path, rows.schema, _MOVE_KEY, ["week"])
    table.load(rows)
    return table


def _find_days_to_repair(observations: DataFrame, added: DataFrame) -> ScratchTable:
    """Return the vehicle-days a repair must read, flagging those to recompute as `affected`.

    An added observation can change the moves that start on its own day, and the last move of the
    vehicle's previous observed day. The next observed day is also read, because that is where the
    last move of the observation's own day ends.
    """
    added_days = _with_day(added, "millis").select(*_VEHICLE_DAY_KEY).distinct()
    touched = col("touched")
    window = Window.partitionBy(*VEHICLE_KEY).orderBy("day")
    next_touched, prev_touched = (
        fn(touched, default=False).over(window) for fn in (lead, lag)
    )
    return materialize_with_metrics(
        _with_day(observations, "millis")
        .select(*_VEHICLE_DAY_KEY, lit(False).alias("touched"))
        .union(added_days.withColumn("touched", lit(True)))
        .groupBy(*_VEHICLE_DAY_KEY)
        .agg(F.max(touched).alias("touched"))
        .withColumns({"affected": touched | next_touched, "follows": prev_touched})
        .filter("affected OR follows")
    )


def _with_day(df: DataFrame, millis: Column | str) -> DataFrame:
    return df.withColumn("day", period_index(millis, DAY_MS))


def repair_moves(
    table: KeyedTable, observations: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update the move table to match `observations`, and return the changes.

    The table must already reflect all of `observations` except those in `added`. Each returned
    `change` is an 'insert', 'update' or 'delete'. Moves are recomputed only around the added
    observations, and only changed week partitions are rewritten.
    """
    key = [*_MOVE_KEY, "week"]
    content = struct("timestamp_end", *ENDPOINT_COLUMNS)
    scope = _find_days_to_repair(observations, added)
    days = with_join_hint(scope.rows, scope.count)
    in_scope = _with_day(observations, "millis").join(
        days, _VEHICLE_DAY_KEY, "left_semi"
    )

    def select_affected(moves: DataFrame, alias: str) -> DataFrame:
        dated_moves = _with_day(moves, timestamp_to_micros("timestamp_start") / 1000)
        affected_moves = dated_moves.join(
            days.filter("affected"), _VEHICLE_DAY_KEY, "left_semi"
        )
        return affected_moves.select(*key, content.alias(alias))

    stored = select_affected(table.read(), "old")
    recomputed = select_affected(_build_move_rows(in_scope), "new")
    old, new = col("old"), col("new")
    changes = materialize(
        stored.join(recomputed, key, "full").filter(~old.eqNullSafe(new))
    )
    table.upsert(changes.select(*key, "new.*", new.isNull().alias("deleted")))
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return changes.select(
        *_MOVE_KEY,
        change_type.alias("change"),
        old["timestamp_end"].alias("old_end"),
        new["timestamp_end"].alias("new_end"),
    )
