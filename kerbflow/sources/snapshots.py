"""Snapshot files: one JSON document per poll that lists a provider's vehicles.

Every transformation here is a projection or a join to the provider list, so it supports both batch
and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    forall,
    is_variant_null,
    isnotnull,
    posexplode,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
)

from kerbflow.errors import UsageError
from kerbflow.functions.clock import epoch_to_millis, millis_to_timestamp
from kerbflow.functions.evaluation import evaluate_once
from kerbflow.functions.text import decimal_number, flag
from kerbflow.sources.documents import json_integer, json_value, with_document

# Source field names for the epoch and each entry column across feed dialects, in precedence order.
EPOCH_FIELDS = ("last_updated", "lastUpdated")
ENTRY_FIELDS = {
    "bike_id": ("bike_id", "bikeId"),
    "lat": ("lat",),
    "lon": ("lon",),
    "is_reserved": ("is_reserved", "isReserved"),
    "is_disabled": ("is_disabled", "isDisabled"),
    "vehicle_type": ("vehicle_type", "jump_vehicle_type"),
    "name": ("name",),
    "battery": ("jump_ebike_battery_level",),
}
KNOWN_FIELDS = [name for names in ENTRY_FIELDS.values() for name in names]
ENTRY_COLUMNS = ("file_path", "pos", "provider", "timestamp", *ENTRY_FIELDS)
ENTRY_TABLE_SCHEMA = """file_path string, pos int, provider string, timestamp timestamp_ntz,
    bike_id string, lat double, lon double, is_reserved int, is_disabled int, vehicle_type string,
    name string, battery string, date date"""

# Fields are read as strings and cast afterwards, because feeds differ in which values they quote.
ENTRY_SCHEMA = "struct<" + ", ".join(f"{name}: string" for name in KNOWN_FIELDS) + ">"
_FIELD_PARSERS = {
    "lat": decimal_number,
    "lon": decimal_number,
    "is_reserved": flag,
    "is_disabled": flag,
}


def feed_folder(provider_folder: Column) -> Column:
    """Return the path of a provider's snapshots: its `scooters` or `bikes` subfolder."""
    subfolder = when(provider_folder.contains("scooter"), "/scooters").otherwise(
        "/bikes"
    )
    return concat(provider_folder, subfolder)


def assign_providers(files: DataFrame, providers: DataFrame) -> DataFrame:
    """Add each file's `provider`, and `is_snapshot` for JSON files directly in its feed folder."""
    path = col("file_path")
    in_feed_folder = substring_index(path, "/", 2) == feed_folder(col("folder"))
    is_snapshot = in_feed_folder & path.rlike(r"\A[^/]*/[^/]*/[^/]*\.json\z")
    return files.join(
        providers.select("provider", "folder"),
        substring_index(path, "/", 1) == col("folder"),
        "left",
    ).select(
        *files.columns, "provider", is_snapshot.eqNullSafe(True).alias("is_snapshot")
    )


def parse_snapshots(
    files: DataFrame, providers: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Validate and parse each file (`file_path`, `body`), preserving `passthrough_cols`.

    `status` is 'ignored' for non-snapshot files, 'unreadable', 'no_epoch' or 'no_bikes' for invalid
    snapshots, and 'ok' otherwise. Only 'ok' rows populate `millis`, `timestamp` and two arrays:
    `bikes` holds the entries cast to the declared schema, and `as_sent` holds the raw entries.
    """
    documents = with_document(
        assign_providers(files, providers), when(col("is_snapshot"), col("body"))
    )
    primary, fallback = (json_value("document", f"$.{name}") for name in EPOCH_FIELDS)
    epoch = when(primary.isNull() | is_variant_null(primary), fallback).otherwise(
        primary
    )
    envelope = struct(
        col("document").isNotNull().alias("readable"),
        epoch.alias("epoch"),
        try_variant_get("document", "$.data.bikes", "array<variant>").alias("as_sent"),
        try_variant_get("document", "$.data.bikes", f"array<{ENTRY_SCHEMA}>").alias(
            "bikes"
        ),
    )
    parsed_df = (
        documents.withColumn("envelope", evaluate_once(envelope))
        .select("file_path", *passthrough_cols, "provider", "is_snapshot", "envelope.*")
        .withColumn("millis", epoch_to_millis(json_integer(col("epoch"))))
    )
    status = (
        when(~col("is_snapshot"), "ignored")
        .when(~col("readable"), "unreadable")
        .when(col("millis").isNull(), "no_epoch")
        .when(forall("bikes", isnotnull), "ok")
        .otherwise("no_bikes")
    )
    payload_cols = ("millis", "bikes", "as_sent")
    return (
        parsed_df.select(
            "file_path",
            *passthrough_cols,
            "provider",
            status.alias("status"),
            *payload_cols,
        )
        .withColumns(
            {name: when(col("status") == "ok", col(name)) for name in payload_cols}
        )
        .withColumn("timestamp", millis_to_timestamp("millis"))
    )


def with_entry_counts(snapshots: DataFrame) -> DataFrame:
    """Add each valid file's count of `entries` and of `observations` (those with a vehicle ID)."""
    ids = transform(
        "bikes", lambda bike: coalesce(*(bike[n] for n in ENTRY_FIELDS["bike_id"]))
    )
    counts = {
        "entries": array_size("bikes"),
        "observations": array_size(array_compact(ids)),
    }
    return snapshots.withColumns(counts)


def rejected_files(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that failed validation, each with its rejection `reason`."""
    return snapshots.filter(~col("status").isin("ok", "ignored")).select(
        "file_path", "provider", col("status").alias("reason")
    )


def explode_snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """Explode valid snapshots into one row per vehicle entry, normalized to a common schema.

    If the input has an `as_sent` column, each row keeps its raw entry under that name.
    """
    array_cols = [name for name in ("bikes", "as_sent") if name in snapshots.columns]
    exploded_df = snapshots.select(
        "file_path",
        "provider",
        "millis",
        millis_to_timestamp("millis").alias("timestamp"),
        posexplode(arrays_zip(*array_cols)).alias("pos", "listed"),
    )
    columns = {name: col(f"listed.{name}") for name in array_cols[1:]}
    for column, source_names in ENTRY_FIELDS.items():
        text = coalesce(*(f"listed.bikes.{name}" for name in source_names))
        columns[column] = (
            _FIELD_PARSERS[column](text) if column in _FIELD_PARSERS else text
        )
    return exploded_df.withColumns(columns).drop("listed")


def entries_to_observations(
    entries: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Convert entries with a vehicle ID to observations, adding `extra_fields` as string columns.

    A nested field like `rental_uris.web` becomes the column `rental_uris_web`.
    """
    validate_extra_fields(extra_fields)
    observations = entries.dropna(subset="bike_id").withColumn(
        "seq", struct("file_path", "pos")
    )
    for field in extra_fields:
        value = try_variant_get("as_sent", f"$.{field}", "string")
        observations = observations.withColumn(extra_column_name(field), value)
    return observations


def extra_column_name(field: str) -> str:
    """Return the column name for an extra field."""
    return field.replace(".", "_")


def validate_extra_fields(extra_fields: Sequence[str]) -> None:
    """Raise `UsageError` if an extra field's column name collides with another column."""
    used_names = {*ENTRY_COLUMNS, "millis", "seq", "as_sent"}
    for field in extra_fields:
        if extra_column_name(field) in used_names:
            raise UsageError(
                f"The field {field!r} is read already and can't be an extra one."
            )
        used_names.add(extra_column_name(field))
