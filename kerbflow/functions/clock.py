"""UTC time arithmetic.

Times are represented as epoch milliseconds and converted to TIMESTAMP_NTZ only for output, so the
session time zone and its daylight-saving gaps never affect a result.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    format_string,
    timestamp_add,
    weekday,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Feeds send seconds or milliseconds; epochs at or above this threshold are in milliseconds.
_MIN_MILLISECOND_EPOCH = 10**11
# 9999-12-31 23:59:59.999
MAX_EPOCH_MILLIS = 253_402_300_799_999

_UNIX_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def datetime_to_millis(dt: datetime) -> int:
    """Convert a naive UTC datetime to epoch milliseconds."""
    return (dt - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def epoch_to_millis(epoch: Column | str) -> Column:
    """Normalize epoch seconds or milliseconds to milliseconds; null outside years 1970 to 9999."""
    epoch = _to_column(epoch)
    is_seconds = epoch.between(0, _MIN_MILLISECOND_EPOCH - 1)
    return when(is_seconds, epoch * SECOND_MS).when(
        epoch.between(0, MAX_EPOCH_MILLIS), epoch
    )


def millis_to_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MILLISECOND", _to_column(millis), expr(_UNIX_EPOCH_SQL))


def timestamp_to_micros(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to epoch microseconds."""
    elapsed = _to_column(timestamp) - expr(_UNIX_EPOCH_SQL)
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def period_index(millis: Column | str, period_ms: int) -> Column:
    """Return the number of whole `period_ms` periods between the Unix epoch and `millis`."""
    return floor(_to_column(millis) / period_ms)


def millis_to_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_index(millis, DAY_MS).cast("int"))


def hour_of_day(millis: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return (period_index(millis, HOUR_MS) % 24).cast("int")


def day_of_week(millis: Column | str) -> Column:
    """Return the UTC weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(millis_to_date(millis)) + 1


def week_start_date(millis: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week containing `millis`."""
    date = millis_to_date(millis)
    return date_sub(date, weekday(date))


def duration_text(millis: Column | str) -> Column:
    """A length of time like '1 days 02:00:07.250000', with decimals only where it has any."""
    millis = _to_column(millis)
    whole = format_string(
        "%d days %02d:%02d:%02d",
        period_index(millis, DAY_MS),
        period_index(millis, HOUR_MS) % 24,
        period_index(millis, MINUTE_MS) % 60,
        period_index(millis, SECOND_MS) % 60,
    )
    fraction = millis % SECOND_MS
    return concat_ws(
        ".", whole, when(fraction > 0, format_string("%06d", fraction * 1000))
    )
