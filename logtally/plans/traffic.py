"""Queries for traffic totals, server load and incidents."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.cleaning import clean_lines, timed_requests
from logtally.plans.shared_sql import PARSING_CTES, TIMED_CTE
from logtally.reports import caching, incidents, load, traffic
from logtally.sources.tables import log_fields, log_lines, request_archive


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily traffic summary from raw log lines."""
    return traffic.compute_daily_summary(clean_lines(log_lines(spark, data_dir)))


DAILY_TRAFFIC_SUMMARY_SQL = f"""
    WITH {PARSING_CTES}
    SELECT date, count(*) AS hits, count(DISTINCT host) AS hosts,
        count(DISTINCT endpoint) AS endpoints, sum(content_size)::BIGINT AS bytes,
        count(*) FILTER (status // 100 = 3 AND status <> 304) AS redirects,
        count(*) FILTER (status = 304) AS not_modified,
        count(*) FILTER (status // 100 = 4) AS client_errors,
        count(*) FILTER (status // 100 = 5) AS server_errors,
        (client_errors + server_errors) / hits AS error_share
    FROM requests GROUP BY date
"""


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic over a cube of date, method and status, including every subtotal."""
    return traffic.compute_subtotals(request_archive(spark, data_dir))


TRAFFIC_SUBTOTALS_SQL = """
    SELECT ['date,method,status', 'date,method', 'date,status', 'date', 'method,status', 'method',
            'status', 'total'][grouping(date, method, status) + 1] AS grouped_by,
        date, method, status, count(*) AS hits, count(DISTINCT host) AS hosts,
        sum(content_size)::BIGINT AS bytes
    FROM request_archive GROUP BY CUBE (date, method, status) HAVING count(*) > 0
"""


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by site directory, including all subdirectories."""
    return traffic.compute_directory_totals(request_archive(spark, data_dir))


DIRECTORY_ROLLUP_SQL = """
    WITH paths AS (
        SELECT *, string_split(split_part(endpoint, '?', 1), '/') AS parts
        FROM request_archive WHERE starts_with(endpoint, '/')
    ),
    levels AS (SELECT *, unnest(range(1, len(parts))) AS slashes FROM paths)
    SELECT array_to_string(parts[1:slashes], '/') || '/' AS directory,
        (slashes - 1)::INTEGER AS depth, count(*) AS hits, count(DISTINCT host) AS hosts,
        sum(content_size)::BIGINT AS bytes
    FROM levels GROUP BY ALL
"""


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact size percentiles of successful responses per file type."""
    return traffic.compute_size_percentiles(request_archive(spark, data_dir))


RESPONSE_SIZE_PERCENTILES_SQL = r"""
    WITH typed AS (
        SELECT content_size,
            regexp_extract(split_part(endpoint, '?', 1), '\.([[:alnum:]]{1,5})$', 1) AS extension
        FROM request_archive WHERE status = 200
    ),
    sorted AS (
        SELECT if(extension = '', '(none)', lower(extension)) AS file_type, count(*) AS hits,
            sum(content_size)::BIGINT AS bytes, list(content_size ORDER BY content_size) AS sizes
        FROM typed GROUP BY ALL
    )
    SELECT file_type, hits, bytes, sizes[(50 * hits + 99) // 100] AS p50,
        sizes[(95 * hits + 99) // 100] AS p95, sizes[(99 * hits + 99) // 100] AS p99,
        sizes[hits] AS max_size
    FROM sorted
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by date and hour, including hours with no requests."""
    return load.compute_hourly_traffic(timed_requests(log_fields(spark, data_dir)))


HOURLY_TRAFFIC_SQL = f"""
    WITH {TIMED_CTE},
    grid AS (SELECT date, unnest(range(24))::INTEGER AS hour FROM (SELECT DISTINCT date FROM timed))
    SELECT grid.date, grid.hour, count(host) AS hits, count(DISTINCT host) AS hosts,
        coalesce(sum(content_size), 0)::BIGINT AS bytes
    FROM grid LEFT JOIN timed ON timed.date = grid.date AND hour(clock) = grid.hour
    GROUP BY ALL
"""


def peak_load_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak request rates and 95th-percentile bandwidth per day."""
    return load.compute_daily_peaks(timed_requests(log_fields(spark, data_dir)))


PEAK_LOAD_PER_DAY_SQL = f"""
    WITH {TIMED_CTE},
    per_minute AS (
        SELECT date, date_trunc('minute', clock) AS start, count(*) AS hits FROM timed GROUP BY ALL
    ),
    per_second AS (SELECT date, clock, count(*) AS hits FROM timed GROUP BY ALL),
    per_slot AS (
        SELECT date, floor(tick / 300), sum(content_size)::BIGINT AS bytes FROM timed GROUP BY ALL
    )
    SELECT date, first(start ORDER BY hits DESC, start) AS peak_minute,
        max(hits) AS peak_minute_hits,
        (SELECT max(s.hits) FROM per_second s WHERE s.date = m.date) AS peak_second_hits,
        (SELECT list_sort(list_resize(list(bytes), 288, 0))[274] FROM per_slot s
            WHERE s.date = m.date) AS p95_slot_bytes
    FROM per_minute m GROUP BY date
"""


def host_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that sent more than 20 requests within a 60-second sliding window."""
    return load.find_rate_limit_breaches(timed_requests(log_fields(spark, data_dir)))


HOST_REQUEST_BURSTS_SQL = f"""
    WITH {TIMED_CTE},
    loads AS (
        SELECT *, count(*) OVER (PARTITION BY host ORDER BY tick RANGE 59 PRECEDING) AS recent
        FROM timed
    )
    SELECT date, host, count(*) AS over_limit, max(recent) AS peak_load, min(clock) AS first_breach
    FROM loads WHERE recent > 20 GROUP BY ALL
"""


def server_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time intervals with a server error (5xx) rate of at least 25%."""
    return incidents.find_error_episodes(timed_requests(log_fields(spark, data_dir)))


SERVER_ERROR_EPISODES_SQL = f"""
    WITH {TIMED_CTE},
    slotted AS (
        SELECT host, time_bucket(INTERVAL 10 MINUTE, clock) AS slot,
            status BETWEEN 500 AND 599 AS failed
        FROM timed
    ),
    bad AS (
        SELECT slot, slot - to_minutes(10 * row_number() OVER (ORDER BY slot)) AS episode
        FROM slotted GROUP BY slot HAVING 4 * count(*) FILTER (failed) >= count(*)
    )
    SELECT min(slot) AS episode_start, max(slot) + INTERVAL 10 MINUTE AS episode_end,
        count(*) AS hits, count(*) FILTER (failed) AS errors,
        count(DISTINCT host) FILTER (failed) AS hosts_affected
    FROM slotted JOIN bad USING (slot) GROUP BY episode
"""


def edge_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requests and bytes a cache would save with a TTL of one minute, hour or day."""
    return caching.compute_cache_savings(timed_requests(log_fields(spark, data_dir)))
