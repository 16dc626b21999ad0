"""Published outputs: CSV tables and GeoJSON line layers, partitioned by provider.

Each output is written as one or more part files under `ROOT/provider=PROVIDER/output=NAME/`, with
an optional release partition between the two levels. Part files are self-contained: CSV parts each
have a header and are ordered by file name, and each GeoJSON part is a single FeatureCollection.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    from_csv,
    get,
    inline,
    lit,
    map_from_arrays,
    map_values,
    octet_length,
    overlay,
    pmod,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_csv,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType, TimestampNTZType

from kerbflow import storage
from kerbflow.functions import csv_text
from kerbflow.functions.evaluation import (
    evaluate_once,
    lookup_provider_list,
    sum_by_provider,
)
from kerbflow.functions.text import quoted
from kerbflow.session import session_settings
from kerbflow.sinks.tables import partition_overwrite_writer, partition_value

# A FeatureCollection is a single document, so start a new file after this many features or bytes.
FEATURES_PER_FILE = 10_000
BYTES_PER_FILE = 8 * 2**20
WEB_MERCATOR = "urn:ogc:def:crs:EPSG::3857"
# A string map column of any size, whose entries are published as extra columns or properties.
EXTRAS = "extras"

_CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "M/d/yyyy",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null sentinel that never occurs in the data, so empty strings stay distinct from nulls.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": "\0"}


def _cast_timestamps_to_string(rows: DataFrame) -> DataFrame:
    timestamp_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return rows.withColumns(
        {name: col(name).cast("string") for name in timestamp_columns}
    )


def _schema_ddl_without(schema: StructType, *excluded: str) -> str:
    return (
        StructType([field for field in schema if field.name not in excluded])
        .toNullable()
        .toDDL()
    )


def _feature_collection_json(features: Column, crs: str | None) -> Column:
    """Wrap serialized features in a GeoJSON FeatureCollection."""
    header = {"type": "FeatureCollection"}
    if crs:
        header["crs"] = {"type": "name", "properties": {"name": crs}}
    prefix = json.dumps(header).removesuffix("}") + ', "features": ['
    return concat(lit(prefix), features, lit("]}")).alias("text")


def _feature_json(lines: DataFrame) -> Column:
    """Serialize each line as a GeoJSON Feature."""
    base_properties = struct(*map(quoted, lines.drop("coordinates", EXTRAS).columns))
    properties = to_json(base_properties, {"ignoreNullFields": "false"})
    if EXTRAS in lines.columns:
        extra_properties = overlay(to_json(EXTRAS), lit(","), 1)
        properties = concat(regexp_replace(properties, r"\}\z", ""), extra_properties)
    geometry = to_json(struct(lit("LineString").alias("type"), "coordinates"))
    prefix = lit('{"type":"Feature","properties":')
    geometry_key = lit(',"geometry":')
    return concat(prefix, properties, geometry_key, geometry, lit("}"))


def _group_into_files(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    sort_key: Column,
    text: Column,
    separator: str,
) -> DataFrame:
    """Return one row per file, with its `text` concatenated in `sort_key` order and a record count.

    Rows in the same `bucket` share a file, rolling over to a new `file_no` every `BYTES_PER_FILE`.
    """
    row_bytes = octet_length("text")
    window = Window.partitionBy(*keys, "stretch").orderBy("place")
    byte_offset = (
        F.sum(row_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - row_bytes
    )
    sorted_texts = sort_array(collect_list(struct("place", "text")))["text"]
    return (
        _cast_timestamps_to_string(rows)
        .select(
            *keys, bucket.alias("stretch"), sort_key.alias("place"), text.alias("text")
        )
        .withColumn("file_no", floor(byte_offset / BYTES_PER_FILE))
        .groupBy(*keys, "stretch", "file_no")
        .agg(
            array_join(sorted_texts, separator).alias("text"),
            count("*").alias("records"),
        )
    )


def _write_files(files: DataFrame, root: str, *partition_by: str) -> None:
    # Sort-based aggregation buffers one file at a time; hash aggregation would hold over a hundred.
    sort_agg_settings = {"spark.sql.execution.useObjectHashAggregateExec": "false"}
    with session_settings(files.sparkSession, sort_agg_settings):
        writer = partition_overwrite_writer(
            files.select(*partition_by, "text"), *partition_by
        )
        writer.option("maxRecordsPerFile", 1).text(root)


def _header_row(partitions: DataFrame, columns: Sequence[str]) -> DataFrame:
    return partitions.select("*", *(lit(name).alias(name) for name in columns))


def geojson_coordinates(line: Column | str) -> Column:
    """Convert an array of (`lon`, `lat`) vertices to GeoJSON `coordinates`."""
    return transform(line, lambda vertex: array(vertex["lon"], vertex["lat"])).alias(
        "coordinates"
    )


def write_line_layer(lines: DataFrame, row_count: int, root: str, name: str) -> None:
    """Write `row_count` lines as GeoJSON to `ROOT/output=NAME/`, without partitioning by provider.

    `coordinates` becomes the geometry, and all other columns become properties.
    """
    bucket = pmod(xxhash64(*lines.columns), lit(row_count // FEATURES_PER_FILE + 1))
    properties = struct(*lines.drop("coordinates").columns)
    files = _group_into_files(lines, [], bucket, properties, _feature_json(lines), ",")
    if not row_count:
        files = lines.sparkSession.range(1, numPartitions=1).select(
            lit("").alias("text")
        )
    collections = files.select(_feature_collection_json(col("text"), None))
    _write_files(_addressed(collections, output=name), root, "output")


def write_table(
    rows: DataFrame, row_count: int, root: str, name: str, order_by: Sequence[str]
) -> None:
    """Write `row_count` rows as CSV to `ROOT/output=NAME/`, without partitioning by provider."""
    records = _addressed(_cast_timestamps_to_string(rows), output=name).orderBy(
        "output", *order_by
    )
    if not row_count:
        one_row = rows.sparkSession.range(1, numPartitions=1).drop("id")
        records = _header_row(_addressed(one_row, output=name), rows.columns)
    partition_overwrite_writer(records, "output").csv(
        root, header=row_count > 0, **_CSV_DIALECT
    )


@dataclass(frozen=True)
class OutputFolder:
    """Reader and writer for the outputs of `providers` under `root`, optionally for one `release`.

    A write overwrites the named output for each listed provider, with an empty file for those that
    have no rows, and leaves other providers untouched. If `providers` is None, it covers every
    provider that has rows or an existing output. If trips have an `EXTRAS` map, its keys must match
    the provider's `extra_columns`, in the same order.
    """

    spark: SparkSession
    root: str
    providers: Sequence[str] | None = None
    release: str | None = None
    extra_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def write_csv(
        self, name: str, rows: DataFrame, order_by: Sequence[str]
    ) -> dict[str, int]:
        """Write each provider's rows as sorted CSV and return the row counts for `providers`."""
        if EXTRAS in rows.columns:
            return self._write_wide_csv(name, rows)
        metrics = Observation()
        ordered = self._addressed(_cast_timestamps_to_string(rows), name).orderBy(
            *self._address, *order_by
        )
        writer = partition_overwrite_writer(
            self._metered(ordered, metrics, lit(1)), *self._address
        )
        writer.csv(self.root, header=True, **_CSV_DIALECT)
        if (empty_partitions := self._without_rows(name, metrics)) is not None:
            header = _header_row(empty_partitions, rows.drop("provider").columns)
            partition_overwrite_writer(header, *self._address).csv(
                self.root, **_CSV_DIALECT
            )
        return dict(zip(self.providers or (), metrics.get["records"], strict=True))

    def write_lines(
        self, name: str, lines: DataFrame, crs: str | None = None
    ) -> dict[str, int]:
        """Write one GeoJSON LineString per trip and return the row counts for `providers`.

        All columns except `coordinates` become properties.
        """
        files = self._trip_files(name, lines, _feature_json(lines), ",")
        return self._write_texts(
            name, files, _feature_collection_json(coalesce("text", lit("")), crs)
        )

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a CSV or GeoJSON output, given the schema it was written with."""
        return (self.read_lines if "coordinates" in schema.names else self.read_csv)(
            name, schema
        )

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read a `write_csv` output, given the schema it was written with."""
        if EXTRAS in schema.names:
            return self._read_wide_csv(name, schema)
        options = {**_CSV_READ_OPTIONS, "header": True, "multiLine": True}
        return self._read(name, "csv", schema.toDDL(), options).select(
            *map(quoted, schema.names)
        )

    def read_lines(self, name: str, schema: StructType) -> DataFrame:
        """Read a `write_lines` output, given the schema it was written with. Omits `EXTRAS`."""
        collection_schema = f"""provider string, features array<struct<
            properties: struct<{_schema_ddl_without(schema, "coordinates", EXTRAS)}>,
            geometry: struct<coordinates: array<array<double>>>>>"""
        features = self._read(name, "json", collection_schema, {}).select(
            inline("features")
        )
        return features.select("properties.*", "geometry.coordinates")

    @property
    def _address(self) -> list[str]:
        return (
            ["provider", "release", "output"]
            if self.release
            else ["provider", "output"]
        )

    def _addressed(self, rows: DataFrame, name: str) -> DataFrame:
        values = {"release": self.release, "output": name}
        return _addressed(
            rows, **{column: values[column] for column in self._address[1:]}
        )

    def _trip_files(
        self, name: str, trips: DataFrame, text: Column, separator: str
    ) -> DataFrame:
        bucket = floor(col("trip_id") / FEATURES_PER_FILE)
        files = _group_into_files(
            trips, ["provider"], bucket, col("trip_id"), text, separator
        )
        return self._addressed(files, name)

    def _write_texts(
        self, name: str, files: DataFrame, content: Column
    ) -> dict[str, int]:
        """Write each file's `content`, an expression over `text` (which is null for empty outputs)."""
        metrics = Observation()
        observed = self._metered(files, metrics, col("records"))
        _write_files(observed.withColumn("text", content), self.root, *self._address)
        if (empty_partitions := self._without_rows(name, metrics)) is not None:
            empty_files = empty_partitions.withColumn("text", lit(None).cast("string"))
            _write_files(
                empty_files.withColumn("text", content), self.root, *self._address
            )
        return dict(zip(self.providers or (), metrics.get["records"], strict=True))

    def _write_wide_csv(self, name: str, trips: DataFrame) -> dict[str, int]:
        """Write CSV with `EXTRAS` as raw text, since Spark's CSV writer needs one column per field."""
        base_columns = trips.drop("provider", EXTRAS).columns
        extra_cells = transform(map_values(EXTRAS), csv_text.cell)
        record = concat_ws(
            ",", to_csv(struct(*base_columns), _CSV_DIALECT), extra_cells
        )
        files = self._trip_files(name, trips, record, "\n")
        header = lookup_provider_list(
            {
                provider: [*base_columns, *extras]
                for provider, extras in self.extra_columns.items()
            }
        )
        content = concat_ws(
            "\n", array_join(transform(header, csv_text.cell), ","), "text"
        )
        return self._write_texts(
            name, files.orderBy(*self._address, "stretch", "file_no"), content
        )

    def _read_wide_csv(self, name: str, schema: StructType) -> DataFrame:
        files = self._read(
            name, "text", "provider string, value string", {"wholetext": True}
        )
        num_base_columns = len(schema) - 2

        def parse_extras(column: str) -> Column:
            return transform(
                F.slice(column, num_base_columns + 1, size(column)), csv_text.value
            )

        base_csv = array_join(F.slice("cells", 1, num_base_columns), ",")
        return (
            files.select("provider", csv_text.records("value").alias("records"))
            .withColumn("header", csv_text.cells(get("records", 0)))
            .withColumn("names", parse_extras("header"))
            .withColumn("record", explode(F.slice("records", 2, size("records"))))
            .withColumn("cells", evaluate_once(csv_text.cells("record")))
            .withColumn(
                "own",
                from_csv(
                    base_csv,
                    _schema_ddl_without(schema, "provider", EXTRAS),
                    _CSV_READ_OPTIONS,
                ),
            )
            .select(
                "provider",
                "own.*",
                map_from_arrays("names", parse_extras("cells")).alias(EXTRAS),
            )
        )

    def _read(
        self, name: str, file_format: str, schema: str, options: dict
    ) -> DataFrame:
        reader = self.spark.read.format(file_format).schema(schema).options(**options)
        pattern = self._pattern(name)
        if not storage.glob_paths(self.spark, pattern):
            return self.spark.read.schema(schema).parquet()
        rows = reader.option("basePath", self.root).load(pattern).fillna("", "provider")
        if self.providers is None:
            return rows
        return rows.filter(col("provider").isin(*self.providers))

    def _metered(
        self, rows: DataFrame, metrics: Observation, record_count: Column
    ) -> DataFrame:
        totals = sum_by_provider(self.providers or (), record_count).alias("records")
        return rows.observe(metrics, collect_set("provider").alias("providers"), totals)

    def _pattern(self, name: str) -> str:
        values = {"provider": "*", "release": self.release, "output": name}
        return "/".join(
            [self.root, *(f"{column}={values[column]}" for column in self._address)]
        )

    def _without_rows(self, name: str, metrics: Observation) -> DataFrame | None:
        """Return the partition values of each expected provider that had no rows, or None."""
        expected_providers = self.providers
        if expected_providers is None:
            existing_paths = storage.glob_paths(self.spark, self._pattern(name))
            expected_providers = [
                partition_value(path.split("/")[-len(self._address)])
                for path in existing_paths
            ]
        missing_providers = sorted(
            set(expected_providers) - set(metrics.get["providers"])
        )
        if not missing_providers:
            return None
        missing_df = self.spark.range(1).select(
            explode(lit(missing_providers)).alias("provider")
        )
        return self._addressed(missing_df, name)


def _addressed(rows: DataFrame, **partition_values: str) -> DataFrame:
    # A plain literal would be optimized out of the sort. The writer would then re-sort by the
    # partition columns, which loses the row order as soon as it spills.
    for column, value in partition_values.items():
        rows = rows.withColumn(column, evaluate_once(lit(value)))
    return rows
