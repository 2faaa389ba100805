"""Data quality checks on raw log lines with ``file_name`` and ``value`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import digest
from logtally.operators.cleaning import fill_missing, with_date
from logtally.operators.columns import with_column_once
from logtally.operators.overlap import overlapping_sets
from logtally.operators.parsing import parse_lines_with_audit, parse_complete_lines

# A line without a method or endpoint has no protocol either, so these cover every dropped line.
_CAUSES = ("host", "time", "protocol", "status")

# Matches the logged response status and size, directly after the request's closing quote.
_LOGGED_ANSWER = r'" (\d{3} (?:\d{1,18}|-))(?: |\z)'


def summarize_file_quality(lines: DataFrame) -> DataFrame:
    """Summarize each file's valid line count, dropped line counts by reason, and date range.

    If all of a server's lines are dropped, e.g. because of its UTC offset, ``dropped_share`` is 1.
    """
    audited_lines = with_date(parse_lines_with_audit(lines))
    missing_fields = F.col("missing")
    date = F.col("date")
    is_valid = missing_fields == ""
    per_file = audited_lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(is_valid).alias("kept"),
        *[
            F.count_if(missing_fields.contains(field)).alias(f"no_{field}")
            for field in _CAUSES
        ],
        F.count_if(is_valid & date.isNull()).alias("undated"),
        F.min(F.when(is_valid, date)).alias("first_date"),
        F.max(F.when(is_valid, date)).alias("last_date"),
    )
    return per_file.withColumn("dropped_share", F.expr("(lines - kept) / lines"))


def find_overlapping_files(lines: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find file pairs that look like duplicate deliveries of one log, complete or truncated.

    Each file is treated as the set of its valid lines. A pair is reported if the intersection
    covers at least ``min_share`` of the smaller set.
    """
    valid_lines = parse_complete_lines(lines, keep_line=True).withColumn(
        "line", digest(F.col("value"))
    )
    return overlapping_sets(valid_lines, "file_name", "line", min_share).selectExpr(
        "name_a AS file_a",
        "name_b AS file_b",
        "size_a AS lines_a",
        "size_b AS lines_b",
        "shared",
        "shared = size_a AND shared = size_b AS identical",
    )


def find_misparsed_fields(lines: DataFrame) -> DataFrame:
    """Find valid lines, by ``line_id``, whose parsed status or size differs from the logged value.

    Fields are extracted independently, so a three-digit user name is misparsed as the status, and
    trailing text prevents the size from matching.
    """
    requests = fill_missing(parse_complete_lines(lines, keep_line=True), "content_size")
    responses = with_column_once(
        requests, "answer", F.regexp_extract("value", _LOGGED_ANSWER, 1)
    )
    raw_size = F.substring_index("answer", " ", -1)
    return (
        responses.filter("answer <> ''")
        .select(
            "line_id",
            "status",
            F.substring("answer", 1, 3).try_cast("int").alias("logged_status"),
            "content_size",
            F.when(raw_size == "-", 0)
            .otherwise(raw_size.try_cast("bigint"))
            .alias("logged_size"),
        )
        .filter("status <> logged_status OR content_size <> logged_size")
    )
