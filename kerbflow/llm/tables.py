"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from kerbflow.functions.text import quoted
from kerbflow.operators.ranking import Order, first_per_group, number_rows
from kerbflow.operators.sizing import with_join_hint
from kerbflow.storage import materialize, materialize_with_metrics

MAX_KEY = 2**63 - 1
# The Bloom filter has 2 ** 26 bits, stored as at most 2 ** 20 (word index, bitmask) rows.
_FILTER_BITS = 26


def with_unique_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a `row` struct and add a unique composite key (`key`, `copy`).

    `key` is `doc_id`, with nulls mapped to `MAX_KEY`. `copy` numbers rows that share a key from 0,
    ordered by content hash. The struct keeps input columns from colliding with temporary ones.
    """
    return number_duplicates(docs, coalesce(col("doc_id").cast("bigint"), lit(MAX_KEY)))


def number_duplicates(df: DataFrame, key: Column, above: int = 1) -> DataFrame:
    """Return each `row` as a struct, with its `key` and its 0-based `copy` index within that key.

    Only keys with more than `above` rows are numbered. All other rows get 0.
    """
    rows = df.select(key.alias("key"), struct(*map(quoted, df.columns)).alias("row"))
    first_copy = lit(0).cast("bigint").alias("copy")
    duplicates = materialize_with_metrics(
        rows.groupBy("key").count().filter(col("count") > above).select("key")
    )
    if not duplicates.count:
        return rows.select("key", first_copy, "row")
    duplicate_keys = with_join_hint(duplicates.rows, duplicates.count)
    duplicate_rows = rows.join(duplicate_keys, "key", "left_semi").withColumns(
        {"content": xxhash64(to_json("row")), "tie": monotonically_increasing_id()}
    )
    numbered = number_rows(
        materialize(duplicate_rows), "key", ["content", "tie"], "place"
    )
    unnumbered = rows.join(duplicate_keys, "key", "left_anti").select(
        "key", first_copy, "row"
    )
    return unnumbered.union(numbered.select("key", col("place") - 1, "row"))


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches for `keys` and definite non-matches.

    The columns of `keys` are hashed into a fixed-size Bloom filter, which is broadcast. The false
    positive rate grows with the number of keys; there are no false negatives.
    """
    slot = pmod(xxhash64(*keys.columns), lit(2**_FILTER_BITS))
    word_index = shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bloom = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_match = (word_index == col("_word")) & (getbit("_bits", bit_index) == 1)
    return df.join(bloom, is_match, "left_semi"), df.join(bloom, is_match, "left_anti")


def with_prefix_sums(
    df: DataFrame, order: Order, group_by: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add a column per named value with its exclusive prefix sum in the given `order`.

    Sums restart for each `group_by` group. Range partitioning spreads a group over many partitions,
    and each partition's local sums are offset by the totals of the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*group_by, *order).withColumn("_slice", spark_partition_id())
    )
    frame = (Window.unboundedPreceding, -1)
    offset_window = Window.partitionBy(*group_by).orderBy("_slice").rowsBetween(*frame)
    local_window = (
        Window.partitionBy(*group_by, "_slice").orderBy(*order).rowsBetween(*frame)
    )

    def prefix_sum(value: Column | str, window: WindowSpec) -> Column:
        return coalesce(F.sum(value).over(window), lit(0))

    offsets = (
        sorted_df.groupBy(*group_by, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *group_by,
            "_slice",
            *(prefix_sum(name, offset_window).alias(name) for name in values)
        )
    )
    totals = {
        name: col(name) + prefix_sum(value, local_window)
        for name, value in values.items()
    }
    return (
        sorted_df.join(offsets, [*group_by, "_slice"])
        .withColumns(totals)
        .drop("_slice")
    )


def sampling_order() -> list[Column]:
    """Return the sort keys for deterministic sampling: the id hashed to [0, 1), then the id."""
    return [shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53, col("doc_id")]


def sample_prefilter(sample_size: int, total_rows: Column | int) -> Column:
    """Build a filter keeping about twice `sample_size` rows, so the final sort is always small."""
    return sampling_order()[0] * total_rows < 2 * sample_size + 100


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, returning `doc_id`, `text` and a 0/1 `label`.

    Null ids and labels are dropped. Rows are deduplicated by id, keeping the highest label.
    """
    doc_labels = materialize_with_metrics(
        labels.select(
            "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = doc_labels.rows.filter(
        sample_prefilter(max_rows, doc_labels.count)
    ).orderBy(*sampling_order())
    sample = sample.limit(max_rows)
    texts = docs.select("doc_id", "text").join(
        with_join_hint(sample, max_rows), "doc_id"
    )
    return first_per_group(texts, ["doc_id"], [xxhash64("text")])
