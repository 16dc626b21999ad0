"""Feature engineering and fitting helpers shared by the models."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_set, cos, exp, lit, sin

from kerbflow.functions.clock import day_of_week, hour_of_day


def daily_cycle(millis: Column | str, harmonics: int) -> list[Column]:
    """Return Fourier terms of the hour of day for modelling daily seasonality."""
    angle = hour_of_day(millis) * (2 * math.pi / 24)
    return [func(angle * n) for n in range(1, harmonics + 1) for func in (sin, cos)]


def weekly_cycle(millis: Column | str, harmonics: int) -> list[Column]:
    """Return the `daily_cycle` terms, a weekend indicator and their interactions."""
    is_weekend = (day_of_week(millis) > 5).cast("double")
    daily_terms = daily_cycle(millis, harmonics)
    return [*daily_terms, is_weekend, *(is_weekend * term for term in daily_terms)]


def one_hot(train_df: DataFrame, *cols: str) -> list[Column]:
    """One-hot encode low-cardinality columns, such as provider or zone, by their training values."""
    levels = train_df.agg(*(collect_set(name).alias(name) for name in cols)).first()
    return [
        col(name).eqNullSafe(level) for name in cols for level in sorted(levels[name])
    ]


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble non-null numeric or boolean columns into the `features` vector MLlib expects."""
    return array_to_vector(array(*(value.cast("double") for value in features))).alias(
        "features"
    )


def linear_predictor(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column]
) -> Column:
    """Fit a linear model and return its linear predictor as a column usable on any DataFrame."""
    model = estimator.fit(train_df.select("*", feature_vector(features)))
    weights = model.coefficients.toArray().tolist()
    terms = (
        w * value.cast("double") for w, value in zip(weights, features, strict=True)
    )
    return sum(terms, lit(model.intercept))


def probability(train_df: DataFrame, features: Sequence[Column]) -> Column:
    """Fit a logistic regression weighted by `count` and return the probability of a true `label`.

    Falls back to the smoothed base rate unless the training data contains both classes.
    """
    train_df = train_df.withColumn("label", col("label").cast("double"))
    total, positives = (
        n or 0 for n in train_df.selectExpr("sum(count)", "sum(label * count)").first()
    )
    if not 0 < positives < total:
        return lit((positives + 1) / (total + 2))
    regression = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    )
    return 1 / (1 + exp(-linear_predictor(regression, train_df, features)))
