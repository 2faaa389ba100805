"""Splitting lines into fields, cleaning them, and accounting for the losses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import fields
from logtally.functions.clock import parse_local_timestamp
from logtally.operators import cleaning, quality
from logtally.operators.parsing import FIELDS, parse_lines
from logtally.plans.shared_sql import TIMESTAMP_EXPR, IS_COMPLETE, PARSING_CTES
from logtally.sinks.reports import print_metrics
from logtally.sources.tables import log_fields, log_lines


def extract_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's host."""
    return _select_per_line(
        spark, data_dir, fields.find_host(F.col("value")).alias("host")
    )


EXTRACT_HOST_SQL = f"WITH {PARSING_CTES} SELECT line_id, host FROM fields"


def extract_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's time text."""
    return _select_per_line(
        spark, data_dir, fields.extract_timestamp(F.col("value")).alias("time")
    )


EXTRACT_TIME_SQL = f"WITH {PARSING_CTES} SELECT line_id, time FROM fields"


def extract_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's method, endpoint and protocol."""
    requests = _select_per_line(
        spark, data_dir, fields.find_request(F.col("value")).alias("words")
    )
    return requests.selectExpr(
        "line_id", "words[0] AS method", "words[1] AS endpoint", "words[2] AS protocol"
    )


EXTRACT_REQUEST_SQL = (
    f"WITH {PARSING_CTES} SELECT line_id, method, endpoint, protocol FROM fields"
)


def extract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's status."""
    return _select_per_line(
        spark, data_dir, fields.find_status(F.col("value")).alias("status")
    )


EXTRACT_STATUS_SQL = f"WITH {PARSING_CTES} SELECT line_id, status FROM fields"


def extract_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's response size."""
    return _select_per_line(
        spark,
        data_dir,
        fields.extract_content_size(F.col("value")).alias("content_size"),
    )


EXTRACT_SIZE_SQL = f"WITH {PARSING_CTES} SELECT line_id, content_size FROM fields"


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's seven fields, as far as they can be found."""
    return parse_lines(_select_per_line(spark, data_dir, F.col("value")))


EXTRACT_FIELDS_SQL = (
    f"WITH {PARSING_CTES} SELECT line_id, {', '.join(FIELDS)} FROM fields"
)


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean, dated requests of all raw lines."""
    return cleaning.clean_lines(_select_per_line(spark, data_dir, F.col("value")))


CLEAN_REQUESTS_SQL = f"""
    WITH {PARSING_CTES}
    SELECT line_id, host, method, endpoint, protocol, status, content_size, date FROM requests
"""


def clean_extracted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean, dated requests of the split fields. What cleaning costs is shown."""
    rows = log_fields(spark, data_dir)
    print_metrics(quality.summarize_cleaning(rows))
    return cleaning.clean_fields(rows)


CLEAN_EXTRACTED_FIELDS_SQL = f"""
    SELECT host, method, endpoint, protocol, status, coalesce(content_size, 0) AS content_size,
        ({TIMESTAMP_EXPR})::DATE AS date
    FROM log_fields WHERE {IS_COMPLETE}
"""


def fill_missing_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split fields with 0 for a missing size."""
    return cleaning.fill_missing(log_fields(spark, data_dir), "content_size")


FILL_MISSING_SIZE_SQL = """
    SELECT * REPLACE (coalesce(content_size, 0) AS content_size) FROM log_fields
"""


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split fields with null for empty text."""
    return cleaning.blank_to_null(log_fields(spark, data_dir))


BLANK_TO_NULL_SQL = """
    SELECT nullif(host, '') AS host, nullif(time, '') AS time, nullif(method, '') AS method,
        nullif(endpoint, '') AS endpoint, nullif(protocol, '') AS protocol, status, content_size
    FROM log_fields
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split fields without the rows that hold a null."""
    return cleaning.drop_incomplete(log_fields(spark, data_dir))


DROP_INCOMPLETE_SQL = "SELECT * FROM log_fields WHERE COLUMNS(*) IS NOT NULL"


def parse_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time text with the wall-clock time, as text, and the day that it states."""
    clocks = log_fields(spark, data_dir).select(
        "time", parse_local_timestamp(F.col("time")).alias("clock")
    )
    return clocks.selectExpr("time", "string(clock) AS clock", "date(clock) AS date")


PARSE_LOG_TIME_SQL = f"""
    SELECT time, ({TIMESTAMP_EXPR})::VARCHAR AS clock, ({TIMESTAMP_EXPR})::DATE AS date FROM log_fields
"""


def request_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split fields, complete or not, with ``date`` in place of ``time``."""
    return cleaning.with_date(log_fields(spark, data_dir))


REQUEST_DATE_SQL = (
    f"SELECT * EXCLUDE (time), ({TIMESTAMP_EXPR})::DATE AS date FROM log_fields"
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field, the number of raw lines that lack it once sizes are filled."""
    filled = cleaning.fill_missing(
        extract_fields(spark, data_dir).drop("line_id"), "content_size"
    )
    return quality.count_nulls(cleaning.blank_to_null(filled))


NULL_PROFILE_SQL = f"""
    WITH {PARSING_CTES}
    SELECT count(*) FILTER (host = '') AS host, count(*) FILTER (time = '') AS time,
        count(*) FILTER (method = '') AS method, count(*) FILTER (endpoint = '') AS endpoint,
        count(*) FILTER (protocol = '') AS protocol, count(*) FILTER (status IS NULL) AS status,
        0::BIGINT AS content_size
    FROM fields
"""


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the split rows cleaning keeps and drops."""
    return quality.audit_row_counts(log_fields(spark, data_dir))


ROW_AUDIT_SQL = f"""
    SELECT count(*) AS rows_in, count(*) FILTER ({IS_COMPLETE}) AS rows_kept,
        count(*) FILTER (NOT {IS_COMPLETE}) AS rows_dropped
    FROM log_fields
"""


def _select_per_line(spark: SparkSession, data_dir: str, column: Column) -> DataFrame:
    return log_lines(spark, data_dir).select("line_id", column)
