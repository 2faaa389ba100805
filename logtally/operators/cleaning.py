"""Convert parsed log fields into clean requests.

Every field except the content size is required. Methods and status codes are not validated, and
duplicate rows are kept as separate hits.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logtally.functions.clock import parse_log_date, parse_local_seconds
from logtally.operators.columns import quote_identifier, with_column_once
from logtally.operators.parsing import parse_complete_lines, is_complete


def fill_missing(
    rows: DataFrame, column: str, default: bool | float | str = 0
) -> DataFrame:
    """Replace nulls in ``column`` with ``default``."""
    return rows.fillna({quote_identifier(column): default})


def blank_to_null(rows: DataFrame) -> DataFrame:
    """Replace ``''`` with null in every string column. Whitespace is not trimmed."""
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns(
        {
            name: F.nullif(F.col(quote_identifier(name)), F.lit(""))
            for name in string_cols
        }
    )


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop every row that has a null in any column."""
    return rows.dropna(
        how="any", subset=[quote_identifier(name) for name in rows.columns]
    )


def with_date(rows: DataFrame) -> DataFrame:
    """Replace ``time`` with its local ``date``; null if the timestamp is invalid."""
    return rows.withColumn("date", _date_col()).drop("time")


def with_second(rows: DataFrame) -> DataFrame:
    """Replace ``time`` with ``second``, its local time in seconds; null if it is invalid."""
    return with_column_once(rows, "second", _second_col()).drop("time")


def clean_fields(parsed_df: DataFrame) -> DataFrame:
    """Drop incomplete rows, fill missing sizes with 0 and replace ``time`` with ``date``.

    Rows with a well-formed but invalid timestamp, such as 30 February, are kept with a null date.
    """
    return with_date(fill_missing(parsed_df.filter(is_complete()), "content_size"))


def clean_lines(lines: DataFrame, *, keep_line: bool = False) -> DataFrame:
    """Parse raw log lines into the clean request table."""
    return with_date(
        fill_missing(parse_complete_lines(lines, keep_line=keep_line), "content_size")
    )


def timed_requests(parsed_df: DataFrame) -> DataFrame:
    """Like ``clean_fields``, but replace ``time`` with ``second`` and drop invalid timestamps."""
    complete_df = fill_missing(parsed_df.filter(is_complete()), "content_size")
    return with_second(complete_df).filter("second IS NOT NULL")


def get_dated_requests(requests: DataFrame) -> DataFrame:
    """Return the clean requests with a non-null date."""
    return requests.filter("date IS NOT NULL")


@cache
def _date_col() -> Column:
    return parse_log_date(F.col("time"))


@cache
def _second_col() -> Column:
    return parse_local_seconds(F.col("time"))
