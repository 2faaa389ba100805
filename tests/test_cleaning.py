"""Tests for data cleaning, timestamp parsing and data quality metrics."""

import datetime

import pytest
from pyspark.sql import functions as F

from logtally.functions.clock import (
    parse_local_timestamp,
    parse_log_date,
    seconds_to_timestamp,
    parse_utc_seconds,
)
from logtally.operators import cleaning, quality
from logtally.sources.tables import LOG_FIELDS_SCHEMA, log_fields
from tests.support import to_multiset, day, make_fields_row, make_df, collect_tuples

TIMESTAMP_CASES = {
    "05/Mar/2024:23:59:59 -0800": "2024-03-05 23:59:59",
    "05/mAR/2024:00:00:00": "2024-03-05 00:00:00",
    "29/Feb/2024:12:00:00 junk": "2024-02-29 12:00:00",
    "10/Mar/2024:02:30:00 -0500": "2024-03-10 02:30:00",
    "30/Dec/2011:12:00:00 -1000": "2011-12-30 12:00:00",
    "31/Dec/1969:23:59:59 -0000": "1969-12-31 23:59:59",
    "29/Feb/2023:12:00:00 -0500": None,
    "00/Mar/2024:12:00:00 -0500": None,
    "05/Xyz/2024:12:00:00 -0500": None,
    "05/Mar/2024:24:00:00 -0500": None,
    "05/Mar/2024:12:00:60 -0500": None,
    "05/Mar/0000:12:00:00 -0500": None,
    " 5/Mar/2024:12:00:00 -0500": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_local_timestamp_is_independent_of_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    times_df = make_df(spark, [(time,) for time in TIMESTAMP_CASES], "time string")
    time_col = F.col("time")
    actual = collect_tuples(
        times_df.select(
            parse_local_timestamp(time_col).cast("string"),
            parse_log_date(time_col).cast("string"),
        )
    )
    assert actual == [
        (timestamp, timestamp and timestamp[:10])
        for timestamp in TIMESTAMP_CASES.values()
    ]


def test_utc_conversion_accepts_only_valid_offsets(spark):
    offsets = ["-0500", "+0545", "-1800", "-1801", "+0060"]
    times_df = make_df(
        spark,
        [(f"05/Mar/2024:23:30:00 {offset}",) for offset in offsets],
        "time string",
    )
    assert [
        row[0]
        for row in times_df.select(
            seconds_to_timestamp(parse_utc_seconds(F.col("time")))
        ).collect()
    ] == [
        datetime.datetime(2024, 3, 6, 4, 30),
        datetime.datetime(2024, 3, 5, 17, 45),
        datetime.datetime(2024, 3, 6, 17, 30),
        None,
        None,
    ]


@pytest.fixture
def gaps(spark):
    rows = [("a", 1, 0), ("", None, 2), (None, 3, None), (" ", 4, 5)]
    return make_df(spark, rows, "`the.name` string, `the.size` bigint, other int")


def test_fill_missing_fills_only_the_given_column(gaps):
    filled_df = cleaning.fill_missing(gaps, "the.size", 9)
    assert collect_tuples(filled_df) == [
        ("a", 1, 0),
        ("", 9, 2),
        (None, 3, None),
        (" ", 4, 5),
    ]


def test_blank_to_null_converts_only_empty_strings(gaps):
    result_df = cleaning.blank_to_null(gaps)
    assert result_df.columns == gaps.columns
    assert collect_tuples(result_df) == [
        ("a", 1, 0),
        (None, None, 2),
        (None, 3, None),
        (" ", 4, 5),
    ]


def test_drop_incomplete_drops_rows_with_any_null(gaps):
    assert collect_tuples(cleaning.drop_incomplete(gaps)) == [("a", 1, 0), (" ", 4, 5)]


def test_count_nulls_covers_every_column(gaps):
    assert collect_tuples(quality.count_nulls(gaps)) == [(1, 1, 1)]
    assert collect_tuples(quality.count_nulls(gaps.limit(0))) == [(0, 0, 0)]


def test_clean_fields_matches_chained_steps(spark, odd_data):
    fields_df = log_fields(spark, odd_data)
    expected_df = (
        cleaning.fill_missing(fields_df, "content_size")
        .transform(cleaning.blank_to_null)
        .transform(cleaning.drop_incomplete)
        .transform(cleaning.with_date)
    )
    assert to_multiset(cleaning.clean_fields(fields_df)) == to_multiset(expected_df)


def test_keeps_rows_with_null_size_or_invalid_timestamp(spark):
    invalid_time_row = (
        "b.example",
        "30/Feb/2024:00:00:00 -0500",
        *make_fields_row()[2:],
    )
    rows = [
        make_fields_row(size=None),
        invalid_time_row,
        make_fields_row(host=""),
        make_fields_row(host=None, status=None),
    ]
    fields_df = make_df(spark, rows, LOG_FIELDS_SCHEMA)

    cleaned_df = cleaning.clean_fields(fields_df).select("host", "content_size", "date")
    assert collect_tuples(cleaned_df) == [
        ("a.example", 0, day(0)),
        ("b.example", 10, None),
    ]
    summary = quality.summarize_cleaning(fields_df)
    assert (summary.rows_in, summary.rows_kept, summary.rows_dropped) == (4, 2, 2)
    assert summary.missing == dict.fromkeys(fields_df.columns, 0) | {
        "host": 2,
        "status": 1,
    }
