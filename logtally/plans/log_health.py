"""Data quality queries for the raw logs."""

from pyspark.sql import DataFrame, SparkSession

from logtally.jobs.quarantine import quarantine_lines
from logtally.jobs.repair import repair_lines
from logtally.operators.cleaning import with_second
from logtally.operators.parsing import parse_complete_lines
from logtally.plans.shared_sql import TIMESTAMP_EXPR, IS_COMPLETE, PARSING_CTES
from logtally.reports import incidents, log_health
from logtally.sources.scratch import new_scratch_path
from logtally.sources.tables import log_lines


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped by cleaning per log file, broken down by reason."""
    return log_health.summarize_file_quality(log_lines(spark, data_dir))


FILE_QUALITY_REPORT_SQL = f"""
    WITH {PARSING_CTES},
    judged AS (SELECT *, {IS_COMPLETE} AS is_kept, ({TIMESTAMP_EXPR})::DATE AS date FROM fields)
    SELECT file_name, count(*) AS lines, count(*) FILTER (is_kept) AS kept,
        count(*) FILTER (host = '') AS no_host, count(*) FILTER (time = '') AS no_time,
        count(*) FILTER (protocol = '') AS no_protocol,
        count(*) FILTER (status IS NULL) AS no_status,
        count(*) FILTER (is_kept AND date IS NULL) AS undated,
        min(date) FILTER (is_kept) AS first_date, max(date) FILTER (is_kept) AS last_date,
        (lines - kept) / lines AS dropped_share
    FROM judged GROUP BY file_name
"""


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines rejected by cleaning to a new quarantine table and read them back."""
    lines = log_lines(spark, data_dir).select("line_id", "file_name", "value")
    return quarantine_lines(lines, new_scratch_path(spark, "quarantine")).rejected


QUARANTINE_REJECTED_LINES_SQL = f"""
    WITH {PARSING_CTES}
    SELECT line_id, file_name, value,
        concat_ws(',', if(host = '', 'host', NULL), if(time = '', 'time', NULL),
            if(method = '', 'method', NULL), if(endpoint = '', 'endpoint', NULL),
            if(protocol = '', 'protocol', NULL), if(status IS NULL, 'status', NULL)) AS missing
    FROM fields WHERE NOT {IS_COMPLETE}
"""


def repair_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined lines, write the recovered requests to a new table and read them back."""
    rejected = quarantine_rejected_lines(spark, data_dir)
    return repair_lines(rejected, new_scratch_path(spark, "repair")).requests


REPAIR_REJECTED_LINES_SQL = rf"""
    WITH {PARSING_CTES},
    tokens AS (
        SELECT *, regexp_extract(value, '^([^[:space:]]+)[[:space:]]', 1) AS token,
            regexp_replace(token, '[[:xdigit:]]{{1,4}}', '0', 'g') AS shape
        FROM fields WHERE NOT {IS_COMPLETE}
    ),
    filled AS (
        SELECT * REPLACE (
            if(host = '' AND (shape = '0:0:0:0:0:0:0:0' OR length(replace(shape, ':', '')) < 8
                AND regexp_full_match(shape, '(0(:0)*)?::(0(:0)*)?')), token, host) AS host,
            if(time = '', regexp_extract(
                value, '\[(\d\d/\w\w\w/\d{{4}}(:\d\d){{3}} \+\d{{4}})\]', 1), time) AS time,
            if(protocol = '' AND regexp_full_match(method, '[A-Za-z]+')
                AND endpoint NOT LIKE 'HTTP/%', '(none)', protocol) AS protocol),
            concat_ws(',', if(t.host = '', 'host', NULL), if(t.time = '', 'time', NULL),
                if(t.protocol = '', 'protocol', NULL)) AS repaired
        FROM tokens t
    )
    SELECT line_id, file_name, host, method, endpoint, protocol, status,
        coalesce(content_size, 0) AS content_size, ({TIMESTAMP_EXPR})::DATE AS date, repaired
    FROM filled WHERE {IS_COMPLETE}
"""


def overlapping_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of log files that share at least half of the smaller one's distinct valid lines."""
    return log_health.find_overlapping_files(log_lines(spark, data_dir))


OVERLAPPING_LOG_FILES_SQL = f"""
    WITH {PARSING_CTES},
    contents AS (
        SELECT file_name, value, count(*) OVER (PARTITION BY file_name) AS size
        FROM requests GROUP BY file_name, value
    )
    SELECT a.file_name AS file_a, b.file_name AS file_b, a.size AS lines_a, b.size AS lines_b,
        count(*) AS shared, count(*) = greatest(a.size, b.size) AS identical
    FROM contents a JOIN contents b ON a.value = b.value AND a.file_name < b.file_name
    GROUP BY a.file_name, b.file_name, a.size, b.size
    HAVING 2 * count(*) >= least(a.size, b.size)
"""


def misread_fields_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that pass cleaning with an incorrectly parsed status or size."""
    return log_health.find_misparsed_fields(log_lines(spark, data_dir))


MISREAD_FIELDS_AUDIT_SQL = rf"""
    WITH {PARSING_CTES},
    answers AS (
        SELECT *,
            regexp_extract(value, '" (\d\d\d) (\d{{1,18}}|-)( |$)', ['code', 'size']) AS answer
        FROM requests
    )
    SELECT line_id, status, try_cast(answer.code AS INTEGER) AS logged_status, content_size,
        if(answer.size = '-', 0, try_cast(answer.size AS BIGINT)) AS logged_size
    FROM answers WHERE status <> logged_status OR content_size <> logged_size
"""


def log_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes between logged requests."""
    requests = with_second(parse_complete_lines(log_lines(spark, data_dir)))
    return incidents.find_coverage_gaps(requests.filter("second IS NOT NULL"))


LOG_COVERAGE_GAPS_SQL = f"""
    WITH {PARSING_CTES},
    neighbours AS (
        SELECT lag(clock) OVER (ORDER BY clock) AS gap_start, clock AS gap_end
        FROM requests WHERE clock IS NOT NULL
    )
    SELECT *, date_diff('second', gap_start, gap_end) AS seconds
    FROM neighbours WHERE date_diff('second', gap_start, gap_end) > 900
"""
