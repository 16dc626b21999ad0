"""Ridership forecasting from weather and calendar features."""

from itertools import combinations_with_replacement

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    median,
    sqrt,
    when,
    zeroifnull,
)

from kerbflow.functions.clock import (
    DAY_MS,
    HOUR_MS,
    millis_to_date,
    day_of_week,
    hour_of_day,
    period_index,
    millis_to_timestamp,
)
from kerbflow.models.fitting import linear_predictor
from kerbflow.operators.trips import of_type
from kerbflow.sources.weather import MEASURE_COLUMNS
from kerbflow.storage import materialize_with_metrics

_EFFECTS = {
    "wind_effect": "avg_wind",
    "rain_effect": "precipitation",
    "temp_effect": "max_temp",
}
# Predictors whose correlation matrix has a smaller determinant are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-11
# The Cauchy loss halves a day's weight at this multiple of the median absolute error. It is
# minimized by iteratively reweighted least squares.
_HALF_WEIGHT_AT = 3.5
_REWEIGHT_ITERATIONS = 3
# Floor on the median error of log daily totals, so that near-identical days get similar weights.
_MIN_ERROR = 0.03
# Prior weight, in rides, of the overall hourly profile when smoothing weekday and weekend profiles.
_SMOOTHING_RIDES = 500


def _determinant(m: list[list[str]]) -> str:
    return " + ".join(
        f"{m[0][i]} * ({m[1][i - 2]} * {m[2][i - 1]} - {m[1][i - 1]} * {m[2][i - 2]})"
        for i in range(3)
    )


def weather_effects(daily_report: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares regression of daily rides on wind, rain and temperature per provider.

    Covariances for all providers are computed in one aggregation, then Cramer's rule gives the
    coefficients. The fit is null with fewer than `min_days` days or without a unique solution.
    """
    predictors = list(_EFFECTS.values())
    variables = sorted([*predictors, "count"])

    def cov_name(a: str, b: str) -> str:
        return "_by_".join(sorted((a, b)))

    def determinant_sql(replaced_col: str | None = None) -> str:
        columns = ["count" if name == replaced_col else name for name in predictors]
        return _determinant(
            [[cov_name(row, column) for column in columns] for row in predictors]
        )

    moments = (
        daily_report.dropna(subset=predictors)
        .groupBy("provider")
        .agg(
            count("*").alias("days"),
            *(avg(name).alias(name) for name in variables),
            *(
                (F.min(name) < F.max(name)).alias(f"{name}_varies")
                for name in predictors
            ),
            *(
                covar_pop(a, b).alias(cov_name(a, b))
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
    )
    all_vary = " AND ".join(f"{name}_varies" for name in predictors)
    variances = " * ".join(cov_name(name, name) for name in predictors)
    is_solvable = f"days >= {min_days} AND {all_vary} AND det > {_COLLINEARITY_TOLERANCE} * {variances}"
    effect_at_mean = " + ".join(
        f"{effect} * {name}" for effect, name in _EFFECTS.items()
    )
    explained_var = " + ".join(
        f"{e} * {cov_name(name, 'count')}" for e, name in _EFFECTS.items()
    )
    return (
        moments.selectExpr("*", f"{determinant_sql()} AS det")
        .selectExpr(
            "*",
            *(
                f"IF({is_solvable}, ({determinant_sql(name)}) / det, NULL) AS {effect}"
                for effect, name in _EFFECTS.items()
            ),
        )
        .selectExpr(
            "provider",
            "days",
            f"count - ({effect_at_mean}) AS intercept",
            *_EFFECTS,
            f"sqrt(abs(count_by_count - ({explained_var}))) AS rmse",
        )
    )


def forecast_pickups(
    trips: DataFrame, weather: DataFrame, cutoff_ms: int, horizon_hours: int = 14 * 24
) -> DataFrame:
    """Return hourly `predicted` and `actual` pickups per neighbourhood, starting at the cutoff.

    The forecast is the citywide daily total times the historical shares of the hour (by day type)
    and the neighbourhood. Training uses all rides that ended before the cutoff. To keep one-off
    spikes from dominating, shares are averaged over days weighted by log ride count, and daily
    totals are fitted with a robust loss.
    """
    cutoff = cutoff_ms // HOUR_MS
    hour = col("hour")
    ended_before_cutoff = col("millis_end") < cutoff_ms
    counts = materialize_with_metrics(
        trips.filter(of_type("trip") & col("neghbor_start").isNotNull())
        .withColumnRenamed("neghbor_start", "neghbor")
        .groupBy("neghbor", period_index("millis_start", HOUR_MS).alias("hour"))
        .agg(count("*").alias("actual"), count_if(ended_before_cutoff).alias("known")),
        first_hour=least(F.min(hour), lit(cutoff - 24)),
    )
    observed = counts.rows.filter((hour < cutoff) & (col("known") > 0)).withColumns(
        _calendar_features()
    )
    daily = materialize_with_metrics(
        observed.groupBy("day").agg(log1p(F.sum("known")).alias("label")),
        weight=F.sum("label"),
        rides=count("*") * expm1(avg("label")),
    )
    total = daily.figures["rides"] or 1.0
    day_weight = col("label") / (daily.figures["weight"] or 1.0)
    history = (
        counts.rows.filter(hour < cutoff)
        .withColumns(_calendar_features())
        .join(daily.rows, "day", "left")
        .withColumn(
            "rides", zeroifnull(total * day_weight * col("known") / expm1("label"))
        )
    )
    days = trips.sparkSession.range(
        counts.figures["first_hour"] // 24, (cutoff + horizon_hours) // 24 + 1
    )
    predicted = col("day_total") * col("hour_share") * col("zone_share")
    return (
        history.groupBy("neghbor")
        .agg((F.sum("rides") / total).alias("zone_share"))
        .withColumn(
            "hour", expr(f"explode(sequence({cutoff}L, {cutoff + horizon_hours - 1}L))")
        )
        .withColumns(_calendar_features())
        .join(
            _forecast_daily_totals(daily.rows, days.toDF("day"), weather, cutoff // 24),
            "day",
        )
        .join(_hour_shares(history, total), ["weekend", "hour_of_day"], "left")
        .join(counts.rows, ["neghbor", "hour"], "left")
        .select(
            "neghbor",
            millis_to_timestamp(hour * HOUR_MS).alias("hour"),
            zeroifnull("actual").alias("actual"),
            zeroifnull(predicted).alias("predicted"),
        )
    )


def _calendar_features() -> dict[str, Column]:
    millis = col("hour") * HOUR_MS
    return {
        "day": period_index(millis, DAY_MS),
        "weekend": day_of_week(millis) > 5,
        "hour_of_day": hour_of_day(millis),
    }


def _hour_shares(history: DataFrame, total: float) -> DataFrame:
    """Return each hour's share of weekday and weekend rides, shrunk towards its overall share."""
    day_type_total = F.sum("rides").over(Window.partitionBy("weekend"))
    prior_share = F.sum("rides").over(Window.partitionBy("hour_of_day")) / total
    share = (col("rides") + _SMOOTHING_RIDES * prior_share) / (
        day_type_total + _SMOOTHING_RIDES
    )
    return (
        history.groupBy("weekend", "hour_of_day")
        .agg(F.sum("rides").alias("rides"))
        .select("weekend", "hour_of_day", share.alias("hour_share"))
    )


def _forecast_daily_totals(
    daily: DataFrame, days: DataFrame, weather: DataFrame, cutoff_day: int
) -> DataFrame:
    """Forecast daily ride totals by regressing log rides on weather and a weekend indicator."""
    millis = col("day") * DAY_MS
    is_past = col("day") < cutoff_day
    past_weather = {name: when(is_past, col(name)) for name in MEASURE_COLUMNS}
    examples = materialize_with_metrics(
        days.join(daily, "day", "left")
        .fillna(0)
        .join(weather, millis_to_date(millis) == col("date"), "left"),
        **{name: array(F.min(v), avg(v), F.max(v)) for name, v in past_weather.items()},
    )
    # Impute missing weather with the historical mean and clip values to the historical range.
    weather_features = {}
    for name in MEASURE_COLUMNS:
        low, mean, high = (lit(stat or 0.0) for stat in examples.figures[name])
        weather_features[name] = least(greatest(coalesce(name, mean), low), high)
    weather_features["precipitation"] = sqrt(F.abs(weather_features["precipitation"]))
    regression = LinearRegression(solver="normal", regParam=0.01, weightCol="weight")
    features = [day_of_week(millis) > 5, *weather_features.values()]
    train_df = examples.rows.filter(is_past)
    log_rides = linear_predictor(
        regression, train_df.withColumn("weight", lit(1.0)), features
    )
    for _ in range(_REWEIGHT_ITERATIONS):
        error = F.abs(col("label") - log_rides)
        median_error = max(train_df.agg(median(error)).first()[0], _MIN_ERROR)
        weight = 1 / (1 + F.pow(error / (_HALF_WEIGHT_AT * median_error), 2))
        log_rides = linear_predictor(
            regression, train_df.withColumn("weight", weight), features
        )
    return examples.rows.select(
        "day", greatest(expm1(log_rides), lit(0.0)).alias("day_total")
    )
