"""Reading and aggregation of a weather station's daily records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, when

from kerbflow.functions.text import finite_or_null

# The columns of the station's CSV export, in file order.
WEATHER_SCHEMA = """
    station string, station_name string, latitude double, longitude double, elevation double,
    obs_date string, awnd double, prcp double, snow double, snwd double, tmax double,
    wt01 int, wt02 int, wt03 int, wt04 int, wt06 int, wt08 int
"""
# Maps each measure used in reports to its source column in the export.
MEASURE_COLUMNS = {"avg_wind": "awnd", "precipitation": "prcp", "max_temp": "tmax"}

_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the station's CSV export, which has a header and commas inside quoted fields."""
    return spark.read.csv(
        path, schema=WEATHER_SCHEMA, header=True, escape='"', multiLine=True
    )


def aggregate_daily_weather(records: DataFrame) -> DataFrame:
    """Return the maximum finite wind speed, precipitation and high temperature for each `date`.

    Records without a valid month/day/year date are dropped.
    """
    raw_date = col("obs_date")
    iso_date = when(
        raw_date.rlike(_DATE_PATTERN),
        regexp_replace(raw_date, _DATE_PATTERN, "$3-$1-$2"),
    )
    return (
        records.withColumn("date", iso_date.try_cast("date"))
        .filter(col("date").isNotNull())
        .groupBy("date")
        .agg(
            *(
                F.max(finite_or_null(col(source))).alias(name)
                for name, source in MEASURE_COLUMNS.items()
            )
        )
    )
