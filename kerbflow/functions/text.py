"""Strict parsers for feed strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    substring_index,
    when,
)

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PERCENTAGE_PATTERN = r"\A([0-9]+(?:\.[0-9]+)?)%*\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def decimal_number(text: Column) -> Column:
    """Parse a string in decimal notation as a finite double."""
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def flag(text: Column) -> Column:
    """Parse '1' or 'true' as 1, and '0' or 'false' as 0."""
    return when(text.isin("1", "true"), 1).when(text.isin("0", "false"), 0)


def battery_percent(text: Column | str) -> Column:
    """Parse a battery percentage such as '87%', '87' or '87.5%'."""
    return regexp_extract(text, _PERCENTAGE_PATTERN, 1).try_cast("double")


def is_numeric_id(bike_id: Column) -> Column:
    """Check whether an id consists only of Unicode numeric characters."""
    return bike_id.rlike(r"\A\p{N}+\z")


def parse_numeric_id(bike_id: Column) -> Column:
    """Parse an id of 1 to 18 ASCII digits as a bigint."""
    return when(bike_id.rlike(r"\A[0-9]{1,18}\z"), bike_id.try_cast("bigint"))


def coordinate_text(degrees: Column) -> Column:
    """Format a coordinate as the shortest string that round-trips, without scientific notation."""
    text = degrees.cast("string")
    digits = regexp_replace(substring_index(text, "E", 1), r"^-|\.0$|\.", "")
    zeros = repeat(lit("0"), substring_index(text, "E-", -1).try_cast("int") - 1)
    fixed_point = concat(when(degrees < 0, "-0.").otherwise("0."), zeros, digits)
    return when(text.contains("E-"), fixed_point).otherwise(text)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"
