"""Queries for daily hit counts, ranks and top-K reports."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.ranking import (
    count_daily_hits,
    with_dense_rank,
    report_sort_order,
)
from logtally.plans.shared_sql import PARSING_CTES, build_parsing_ctes, build_top_k_sql
from logtally.reports import leaders, networks
from logtally.sources.tables import log_lines, network_blocks, request_archive

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def daily_url_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per day and endpoint."""
    return count_daily_hits(request_archive(spark, data_dir), "endpoint")


DAILY_URL_HITS_SQL = (
    "SELECT date, endpoint, count(*) AS hits FROM request_archive GROUP BY ALL"
)


def daily_host_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per day and host."""
    return count_daily_hits(request_archive(spark, data_dir), "host")


DAILY_HOST_HITS_SQL = (
    "SELECT date, host, count(*) AS hits FROM request_archive GROUP BY ALL"
)


def daily_url_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's hit count and dense rank per day."""
    return with_dense_rank(daily_url_hits(spark, data_dir), ["date"])


DAILY_URL_RANKS_SQL = f"""
    SELECT *, (dense_rank() OVER (PARTITION BY date ORDER BY hits DESC))::INTEGER AS rank
    FROM ({DAILY_URL_HITS_SQL})
"""


def daily_host_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's hit count and dense rank per day."""
    return with_dense_rank(daily_host_hits(spark, data_dir), ["date"])


DAILY_HOST_RANKS_SQL = f"""
    SELECT *, (dense_rank() OVER (PARTITION BY date ORDER BY hits DESC))::INTEGER AS rank
    FROM ({DAILY_HOST_HITS_SQL})
"""


def ordered_host_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily hits per host in report order: by date, then hits descending."""
    return daily_host_hits(spark, data_dir).orderBy(report_sort_order("host"))


ORDERED_HOST_HITS_SQL = (
    f"{DAILY_HOST_HITS_SQL} ORDER BY date NULLS FIRST, hits DESC, host"
)


def top_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hosts per day, in report order."""
    return leaders.top_hosts(request_archive(spark, data_dir))


TOP_HOSTS_PER_DAY_SQL = build_top_k_sql("request_archive", "host", 3)


def top_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three endpoints per day, in report order."""
    return leaders.top_urls(request_archive(spark, data_dir))


TOP_URLS_PER_DAY_SQL = build_top_k_sql("request_archive", "endpoint", 3)


def top_hosts_per_utc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hosts per UTC day, from raw lines with positive or negative offsets."""
    return leaders.get_top_hosts_by_utc_day(log_lines(spark, data_dir))


TOP_HOSTS_PER_UTC_DAY_SQL = f"""
    WITH {build_parsing_ctes(signs="-+")},
    offsets AS (
        SELECT *, try_cast(time[23:24] AS INTEGER) * 60 + try_cast(time[25:26] AS INTEGER) AS span
        FROM requests WHERE clock IS NOT NULL AND time[25:26] <= '59'
    ),
    shifted AS (
        SELECT host, (clock + to_minutes(if(time[22] = '-', span, -span)))::DATE AS utc_date
        FROM offsets WHERE span <= 18 * 60
    )
    {build_top_k_sql("shifted", "host", 3, within="utc_date")}
"""


def top_referrers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten referring sites per day, from the lines that log a referrer."""
    return leaders.get_top_referrers(log_lines(spark, data_dir))


TOP_REFERRERS_PER_DAY_SQL = rf"""
    WITH {PARSING_CTES},
    referred AS (
        SELECT date, host,
            regexp_extract(value, '" \d\d\d [^[:space:]]+ "(?i:https?)://([^/?#"[:space:]]*@)?'
                || '([^/?#"@[:space:]]*?)\.*(:\d*)?[/?#"]', 2) AS written,
            translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site
        FROM requests WHERE site <> ''
    )
    {build_top_k_sql("referred", "site", 10, "count(DISTINCT host) AS hosts")}
"""


def top_urls_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten endpoints per week, per month and overall."""
    return leaders.get_top_urls_by_period(request_archive(spark, data_dir))


TOP_URLS_PER_PERIOD_SQL = """
    WITH dated AS (FROM request_archive WHERE date IS NOT NULL),
    periods (period, period_start, endpoint) AS (
        SELECT 'week', date_trunc('week', date)::DATE, endpoint FROM dated
        UNION ALL SELECT 'month', date_trunc('month', date)::DATE, endpoint FROM dated
        UNION ALL SELECT 'all', NULL, endpoint FROM request_archive
    ),
    counts AS (SELECT *, count(*) AS hits FROM periods GROUP BY ALL)
    SELECT *,
        (dense_rank() OVER (PARTITION BY period, period_start ORDER BY hits DESC))::INTEGER AS rank
    FROM counts QUALIFY rank <= 10
"""


def rolling_week_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten endpoints over the rolling seven-day window ending on each day."""
    return leaders.get_rolling_top_urls(request_archive(spark, data_dir))


ROLLING_WEEK_TOP_URLS_SQL = """
    WITH counts AS (
        SELECT days.date, endpoint, count(*) AS hits
        FROM (SELECT DISTINCT date FROM request_archive) days
        JOIN request_archive r ON r.date BETWEEN days.date - 6 AND days.date
        GROUP BY ALL
    )
    SELECT *, (dense_rank() OVER (PARTITION BY date ORDER BY hits DESC))::INTEGER AS rank
    FROM counts QUALIFY rank <= 10
"""


def top_missing_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three endpoints per day by number of 404 responses."""
    return leaders.get_top_missing_urls(request_archive(spark, data_dir))


TOP_MISSING_URLS_PER_DAY_SQL = build_top_k_sql(
    "request_archive WHERE status = 404", "endpoint", 3, "count(DISTINCT host) AS hosts"
)


def top_hosts_by_bytes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hosts per day by total response bytes."""
    return leaders.get_top_hosts_by_bytes(request_archive(spark, data_dir))


TOP_HOSTS_BY_BYTES_PER_DAY_SQL = """
    WITH usage AS (
        SELECT date, host, sum(content_size)::BIGINT AS bytes, count(*) AS hits
        FROM request_archive GROUP BY ALL
    )
    SELECT *, bytes / nullif(sum(bytes) OVER (PARTITION BY date), 0) AS share
    FROM usage QUALIFY dense_rank() OVER (PARTITION BY date ORDER BY bytes DESC) <= 3
"""


def top_paths_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten normalized URL paths per day."""
    return leaders.get_top_paths(request_archive(spark, data_dir))


TOP_PATHS_PER_DAY_SQL = rf"""
    WITH folded AS (
        SELECT date, endpoint,
            regexp_extract(endpoint, '^[^?#]*')
                .translate({_ASCII_LOWER})
                .regexp_replace('/+', '/', 'g')
                .regexp_replace('/index\.html$', '')
                .regexp_replace('/$', '') AS rest,
            if(rest = '', '/', rest) AS path
        FROM request_archive
    )
    {build_top_k_sql("folded", "path", 10, "count(DISTINCT endpoint) AS spellings")}
"""


def top_domains_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten client domains per day."""
    return leaders.get_top_domains(request_archive(spark, data_dir))


TOP_DOMAINS_PER_DAY_SQL = rf"""
    WITH named AS (
        SELECT date, rtrim(translate(host, {_ASCII_LOWER}), '.') AS name,
            if(regexp_matches(name, '^[0-9.]*$|:'), '(unresolved)',
                regexp_extract(name, '([^.]*\.)?[^.]*$')) AS domain
        FROM request_archive
    )
    {build_top_k_sql("named", "domain", 10, "count(DISTINCT name) AS hosts")}
"""


def top_networks_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten networks per day among hosts logged as IPv4 addresses."""
    return networks.get_top_networks(
        request_archive(spark, data_dir), network_blocks(spark, data_dir)
    )


TOP_NETWORKS_PER_DAY_SQL = rf"""
    WITH texts (address) AS (
        SELECT host FROM request_archive UNION SELECT split_part(cidr, '/', 1) FROM network_blocks
    ),
    addresses AS (
        SELECT address, ((n[1] * 256 + n[2]) * 256 + n[3]) * 256 + n[4] AS number
        FROM (SELECT address, try_cast(string_split(address, '.') AS BIGINT[]) AS n FROM texts)
        WHERE regexp_full_match(address || '.', '((0|[1-9]\d?\d?)\.){{4}}') AND list_max(n) < 256
    ),
    blocks AS (
        SELECT network, number, bits
        FROM network_blocks, addresses, range(33) lengths (bits)
        WHERE address = split_part(cidr, '/', 1) AND cidr = address || '/' || bits
            AND network IS NOT NULL
    ),
    owners AS (
        SELECT address AS host,
            coalesce(first(network ORDER BY bits DESC, network), '(unknown)') AS network
        FROM addresses a LEFT JOIN blocks b ON xor(a.number, b.number) >> (32 - bits) = 0
        GROUP BY address
    ),
    attributed AS (FROM request_archive JOIN owners USING (host))
    {build_top_k_sql("attributed", "network", 10, "count(DISTINCT host) AS hosts")}
"""


def top_urls_of_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three endpoints for each of the top three hosts per day."""
    return leaders.get_top_urls_of_top_hosts(request_archive(spark, data_dir))


TOP_URLS_OF_TOP_HOSTS_SQL = f"""
    WITH theirs AS (
        SELECT r.*, leaders.hits AS host_hits
        FROM request_archive r JOIN ({TOP_HOSTS_PER_DAY_SQL}) leaders
            ON r.host = leaders.host AND r.date IS NOT DISTINCT FROM leaders.date
    )
    {build_top_k_sql("theirs", "endpoint", 3, within="date, host, host_hits")}
"""
