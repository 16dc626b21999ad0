"""Flattening of feed entries whose field names aren't known in advance."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    schema_of_variant,
)

from kerbflow.storage import materialize_with_metrics


def _explode_members(objects_df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    members = col("as_sent").try_cast("map<string, variant>")
    return objects_df.select(*passthrough_cols, "field", explode(members)).select(
        *passthrough_cols,
        concat_ws(".", "field", "key").alias("field"),
        col("value").alias("as_sent"),
        coalesce(schema_of_variant("value"), lit("VOID")).alias("kind"),
    )


def leaf_fields(entries: DataFrame) -> DataFrame:
    """Flatten the variant column `as_sent` into one row per leaf field, at any nesting depth.

    Each row keeps the other columns and gains `field` (the dot-separated path), `value` (as a
    string; null for a JSON null) and `quoted`. Arrays are treated as leaves.
    """
    passthrough_cols = [name for name in entries.columns if name != "as_sent"]
    is_object = col("kind").startswith("OBJECT")
    objects_df = entries.withColumn("field", lit(None).cast("string"))
    leaf_dfs = []
    while True:
        members_df = _explode_members(objects_df, passthrough_cols)
        leaf_dfs.append(members_df.filter(~is_object))
        nested = materialize_with_metrics(members_df.filter(is_object))
        if not nested.count:
            break
        objects_df = nested.rows
    return reduce(DataFrame.unionByName, leaf_dfs).select(
        *passthrough_cols,
        "field",
        col("as_sent").try_cast("string").alias("value"),
        (col("kind") == "STRING").alias("quoted"),
    )
