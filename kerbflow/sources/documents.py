"""Strict parsing of columns that contain complete JSON documents."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_like,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from kerbflow.functions.evaluation import evaluate_once
from kerbflow.session import session_settings

# Randomly generated on every run so that no document can contain it.
_END_SENTINEL = uuid.uuid4().hex


def with_document(df: DataFrame, json_col: Column | str) -> DataFrame:
    """Add `document`: `json_col` parsed as a variant if it is exactly one JSON object, else null.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore
    wrapped in an array that ends in a sentinel, which verifies that the whole input was consumed.
    """
    wrapped = try_parse_json(concat(lit("["), json_col, lit(f',"{_END_SENTINEL}"]')))
    with session_settings(
        df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        parsed_df = df.withColumn("_parsed", evaluate_once(wrapped))
    is_object = regexp_like(json_col, lit(r"\A\s*\{"))
    is_fully_parsed = try_variant_get("_parsed", "$[1]", "string") == _END_SENTINEL
    document = when(
        is_fully_parsed & is_object, try_variant_get("_parsed", "$[0]", "variant")
    )
    return parsed_df.withColumn("document", document).drop("_parsed")


def json_value(document: Column | str, path: str) -> Column:
    """Extract the variant at a JSON path, or null if the path is missing."""
    return try_variant_get(document, path, "variant")


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is an unquoted integer, else return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is an unquoted finite number, else return null."""
    return to_json(value).try_cast("double")
