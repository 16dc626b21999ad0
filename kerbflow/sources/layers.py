"""Map layers: GeoJSON files of the service region and its zones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    posexplode,
    regexp_extract,
    try_variant_get,
    when,
)

from kerbflow.sources.documents import with_document
from kerbflow.storage import glob_paths

# The feature property used as the label in each zone layer.
LABEL_PROPERTIES = {"neighborhoods": "lname", "wards": "ward"}

_FEATURES_SCHEMA = (
    "array<struct<properties: map<string, string>,"
    " geometry: struct<type: string, coordinates: variant>>>"
)
_POLYGON_SCHEMA = "array<array<array<double>>>"


def read_layer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `LAYER.geojson` in a folder as a row with `layer` and `geojson` columns."""
    files = spark.read.format("binaryFile").load(
        glob_paths(spark, f"{folder}/*.geojson")
    )
    return files.select(
        regexp_extract("path", r"([^/]*)\.geojson\z", 1).alias("layer"),
        col("content").cast("string").alias("geojson"),
    )


def layer_polygons(
    layers: DataFrame, label_properties: Mapping[str, str] = LABEL_PROPERTIES
) -> DataFrame:
    """Explode Polygon and MultiPolygon features into one row per polygon, with their `label`.

    `feature_no` and `polygon_no` are zero-based, in file order. `rings` holds the exterior ring
    followed by the holes, each as an array of [lon, lat] positions.
    """
    is_collection = (
        try_variant_get("document", "$.type", "string") == "FeatureCollection"
    )
    features = when(
        is_collection, try_variant_get("document", "$.features", _FEATURES_SCHEMA)
    )
    label = lit(None).cast("string")
    for layer, prop in label_properties.items():
        label = when(col("layer") == layer, col("feature.properties")[prop]).otherwise(
            label
        )
    geom_type = col("feature.geometry.type")
    coordinates = col("feature.geometry.coordinates")
    polygons = when(
        geom_type == "Polygon", array(coordinates.try_cast(_POLYGON_SCHEMA))
    ).when(
        geom_type == "MultiPolygon", coordinates.try_cast(f"array<{_POLYGON_SCHEMA}>")
    )
    key_cols = ("layer", "feature_no")
    return (
        with_document(layers, "geojson")
        .select("layer", posexplode(features).alias("feature_no", "feature"))
        .select(
            *key_cols,
            label.alias("label"),
            posexplode(polygons).alias("polygon_no", "rings"),
        )
    )


def ring_positions(polygons: DataFrame) -> DataFrame:
    """Explode polygon rings into one row per position, including the closing position."""
    key_cols = ("layer", "feature_no", "polygon_no", "ring_no")
    position = col("position")
    rings = polygons.select("*", posexplode("rings").alias("ring_no", "ring"))
    return rings.select(
        *key_cols, "label", posexplode("ring").alias("pos", "position")
    ).select(
        *key_cols,
        "pos",
        "label",
        get(position, 0).alias("lon"),
        get(position, 1).alias("lat"),
    )
