"""Skew-aware joins to a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr, pmod, xxhash64

from kerbflow.operators.sizing import is_small, with_join_hint
from kerbflow.storage import materialize_with_metrics

# Keys with more rows than this are salted across several tasks.
ROWS_PER_SALT = 20_000
_SAMPLES_PER_SALT = 20


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join `rows` to `lookup` on `keys`, salting skewed keys detected by sampling.

    `salt_cols` are columns that distinguish rows with the same key. Spark's own skew join handling
    only considers size in bytes, so it triggers too late when expensive per-row work follows.
    """
    keys = list(keys)
    if rows_per_salt is None and is_small(rows):
        return rows.join(lookup, keys, how)
    rows_per_salt = rows_per_salt or ROWS_PER_SALT
    sample_interval = max(rows_per_salt // _SAMPLES_PER_SALT, 1)
    row_hash = xxhash64(*salt_cols)
    skewed_keys = materialize_with_metrics(
        rows.filter(row_hash % sample_interval == 0)
        .groupBy(*keys)
        .agg(ceil(count("*") * sample_interval / rows_per_salt).alias("_salts"))
        .filter(col("_salts") > 1)
    )
    if not skewed_keys.count:
        return rows.join(lookup, keys, how)

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(
            with_join_hint(skewed_keys.rows, skewed_keys.count), keys, "left"
        ).fillna({"_salts": 1})

    salted = with_salt_counts(rows).withColumn("_salt", pmod(row_hash, col("_salts")))
    replicated = with_salt_counts(lookup).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )
