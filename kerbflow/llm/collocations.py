"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, expr, floor, log1p, struct

from kerbflow.llm.frequent_phrases import ShardingConfig, frequent_phrases
from kerbflow.operators.lookup import salted_join
from kerbflow.operators.ranking import top_per_group
from kerbflow.operators.sizing import with_join_hint
from kerbflow.session import session_settings
from kerbflow.storage import keeps_only_result, materialize, materialize_with_metrics

# The score of a phrase whose parts always occur together.
MAX_SCORE = 1_000_000
_BANDS_PER_E_FOLD = 32
_PHRASE_KEY = ["lang", "phrase"]
# Word count on each side of a split, for `substring_index`. Negative values count from the end.
_PART_WORDS = {"left": "cut", "right": "cut - words"}


@keeps_only_result
def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    nested_percent: int = 50,
    top: int | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Score phrases of 2 to `max_words` words that occur at least `min_count` times in a language.

    Returns the same columns as `score_phrases`. If `top` is set, returns at most that many phrases
    per language with a 1-based `rank`, ordered by descending score, descending count, then phrase
    bytes. See `frequent_phrases` for the handling of null, empty and duplicate rows.
    """
    scored = score_phrases(
        frequent_phrases(docs, min_count, max_words, sharding), nested_percent
    )
    if top is None:
        return scored
    # For rank limits up to this threshold, Spark applies the per-language limit before the shuffle.
    group_limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(top)}
    with session_settings(docs.sparkSession, group_limit_conf):
        sort_keys = [desc("score"), desc("count"), "phrase"]
        return materialize(
            top_per_group(_filter_top_candidates(scored, top), ["lang"], sort_keys, top)
        )


def _filter_top_candidates(scored: DataFrame, top: int) -> DataFrame:
    """Use a score histogram to prune phrases that cannot rank within their language's `top`."""
    banded = materialize(
        scored.withColumn("band", floor(_BANDS_PER_E_FOLD * log1p("score")))
    )
    count_above = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    ) - col("count")
    histogram = banded.groupBy("lang", "band").count().withColumn("above", count_above)
    top_bands = materialize_with_metrics(
        histogram.filter(col("above") < top).select("lang", "band")
    )
    return banded.join(
        with_join_hint(top_bands.rows, top_bands.count), ["lang", "band"], "semi"
    ).drop("band")


def score_phrases(counts: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score the multi-word phrases in a DataFrame with the `frequent_phrases` output schema.

    A phrase with frequency `count` is split at each word boundary into parts with frequencies
    `left` and `right`. Each split scores exactly `MAX_SCORE * count ** 2 // (left * right)`.
    `score` is the minimum over all splits, and `cut` is the first position with that score. `total`
    is the word count of the phrase's `lang`. A phrase is dropped if it is nested in a longer one
    with at least `nested_percent` percent of its frequency.
    """
    splits = counts.filter("words > 1").withColumn(
        "cut", expr("explode(sequence(1, words - 1))")
    )
    for side in _PART_WORDS:
        part_counts = counts.select(
            "lang", col("phrase").alias("part"), col("count").alias(side)
        )
        splits = splits.withColumn("part", _part(side))
        splits = materialize(
            salted_join(splits, part_counts, ["lang", "part"], ["phrase"]).drop("part")
        )
    splits = splits.join(
        _find_nested_phrases(splits, nested_percent).hint("merge"), _PHRASE_KEY, "anti"
    )
    numerator = _to_decimal("count") * _to_decimal("count")
    denominator = _to_decimal("left") * _to_decimal("right")
    score = call_function("div", MAX_SCORE * numerator, denominator).alias("score")
    min_split = F.min(struct(score, "cut", "left", "right")).alias("weakest")
    scored = (
        splits.groupBy(*_PHRASE_KEY, "count")
        .agg(min_split)
        .select(*_PHRASE_KEY, "count", "weakest.*")
    )
    totals = counts.filter("words = 0").select("lang", col("count").alias("total"))
    return salted_join(scored, totals, ["lang"], ["phrase"])


def _to_decimal(name: str) -> Column:
    return col(name).cast("decimal(19, 0)")


def _part(side: str) -> Column:
    return expr(f"substring_index(phrase, ' ', {_PART_WORDS[side]})")


def _find_nested_phrases(splits: DataFrame, nested_percent: int) -> DataFrame:
    """Find phrases nested in a longer one with at least `nested_percent` percent of their count.

    A phrase is at least as frequent as any phrase containing it, so only containing phrases one
    word longer need checking. Their splits already have both counts, which avoids enumerating
    every subphrase.
    """
    left, right = (
        splits.filter(f"abs({word_count_expr}) > 1")
        .filter(100 * _to_decimal("count") >= nested_percent * _to_decimal(side))
        .select("lang", _part(side).alias("phrase"))
        for side, word_count_expr in _PART_WORDS.items()
    )
    return left.union(right)
