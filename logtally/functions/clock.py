"""Column expressions for parsing and bucketing log timestamps.

The *local time* of ``05/Mar/2024:13:22:07 -0700`` is 13:22:07 on 5 March, ignoring the UTC offset.
Calculations use *local seconds*, the local time in seconds since 1970-01-01 00:00:00. As plain
integers, these are unaffected by the session time zone and daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MAX_UTC_OFFSET = 18 * HOUR

# English month abbreviations in calendar order.
MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

_VALID_TIMESTAMP_PATTERN = (
    r"^\d\d/\w\w\w/(?!0000)\d\d\d\d:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)


def parse_log_date(log_time: Column) -> Column:
    """Parse a log timestamp's date; null unless the first 20 characters are a valid datetime."""
    month = F.find_in_set(F.lower(F.substring(log_time, 4, 3)), F.lit(MONTHS)).cast(
        "string"
    )
    iso_date = F.concat_ws(
        "-", F.substring(log_time, 8, 4), month, F.substring(log_time, 1, 2)
    )
    return F.when(log_time.rlike(_VALID_TIMESTAMP_PATTERN), iso_date.try_cast("date"))


def parse_local_seconds(log_time: Column) -> Column:
    """Parse a log timestamp to local seconds since 1970; null where ``parse_log_date`` is null."""
    midnight = F.unix_date(parse_log_date(log_time)).cast("bigint") * DAY
    hours, minutes, seconds = (
        _parse_two_digits(log_time, start) for start in (13, 16, 19)
    )
    return midnight + hours * HOUR + minutes * MINUTE + seconds


def parse_local_timestamp(log_time: Column) -> Column:
    """Parse a log timestamp's local time as a timestamp without time zone."""
    return seconds_to_timestamp(parse_local_seconds(log_time))


def parse_utc_seconds(log_time: Column) -> Column:
    """Parse a log timestamp to UTC epoch seconds; null if the time or offset is invalid."""
    minutes = _parse_two_digits(log_time, 25)
    offset = _parse_two_digits(log_time, 23) * HOUR + minutes * MINUTE
    sign = F.when(F.substring(log_time, 22, 1) == "-", -1).otherwise(1)
    return F.when(
        (minutes < 60) & (offset <= MAX_UTC_OFFSET),
        parse_local_seconds(log_time) - sign * offset,
    )


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert seconds since 1970 to a timestamp without time zone."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * F.expr(
        "INTERVAL 1 SECOND"
    )


def seconds_to_date(seconds: Column) -> Column:
    """Convert seconds since 1970 to a date."""
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))


def floor_to_interval(seconds: Column, interval_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``interval_seconds``."""
    return seconds - F.pmod(seconds, F.lit(interval_seconds))


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing ``date``."""
    return F.trunc(date, "week")


def _parse_two_digits(log_time: Column, start: int) -> Column:
    return F.substring(log_time, start, 2).try_cast("int")
