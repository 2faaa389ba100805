"""Query plans for daily and weekly trends."""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.rankings import (
    DAILY_URL_HITS_SQL,
    DAILY_URL_RANKS_SQL,
    TOP_HOSTS_PER_DAY_SQL,
)
from logtally.reports import audience, trends
from logtally.sources.tables import request_archive


def url_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints that entered, stayed in or left the daily top ten."""
    return trends.find_rank_changes(request_archive(spark, data_dir))


URL_RANK_MOVERS_SQL = f"""
    WITH today AS (FROM ({DAILY_URL_RANKS_SQL}) WHERE date IS NOT NULL),
    yesterday AS (
        SELECT date + 1 AS date, endpoint, hits AS previous_hits, rank AS previous_rank FROM today
    ),
    compared AS (FROM today FULL JOIN yesterday USING (date, endpoint))
    SELECT date, endpoint, coalesce(hits, 0) AS hits, rank,
        coalesce(previous_hits, 0) AS previous_hits, previous_rank,
        CASE WHEN coalesce(previous_rank, 11) > 10 THEN 'entered'
            WHEN coalesce(rank, 11) > 10 THEN 'left' ELSE 'stayed' END AS movement
    FROM compared
    WHERE least(rank, previous_rank) <= 10
        AND date IN (SELECT date FROM today INTERSECT SELECT date FROM yesterday)
"""


def top_host_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's streaks of consecutive days in the daily top three."""
    return trends.find_top_host_streaks(request_archive(spark, data_dir))


TOP_HOST_STREAKS_SQL = f"""
    WITH leaders AS (FROM ({TOP_HOSTS_PER_DAY_SQL}) WHERE date IS NOT NULL),
    starts AS (SELECT host, date FROM leaders EXCEPT SELECT host, date + 1 FROM leaders)
    SELECT l.host, s.date AS first_date, max(l.date) AS last_date, count(*)::INTEGER AS days,
        sum(hits)::BIGINT AS hits
    FROM leaders l ASOF JOIN starts s ON l.host = s.host AND l.date >= s.date
    GROUP BY ALL
"""


def url_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when an endpoint had at least five times its prior 7-day average hits."""
    return trends.find_traffic_spikes(request_archive(spark, data_dir))


URL_TRAFFIC_SPIKES_SQL = f"""
    WITH daily AS ({DAILY_URL_HITS_SQL}),
    compared AS (
        SELECT d.date, d.endpoint, d.hits, coalesce(sum(p.hits), 0)::BIGINT AS previous_hits
        FROM daily d
        LEFT JOIN daily p ON p.endpoint = d.endpoint AND p.date BETWEEN d.date - 7 AND d.date - 1
        GROUP BY ALL
    )
    SELECT *, 7 * hits / nullif(previous_hits, 0) AS factor FROM compared
    WHERE date >= (SELECT min(date) + 7 FROM daily) AND hits >= 5 AND 7 * hits >= 5 * previous_hits
"""


def new_and_returning_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning hosts per day."""
    return audience.count_new_and_returning_hosts(request_archive(spark, data_dir))


NEW_AND_RETURNING_HOSTS_SQL = """
    WITH firsts AS (SELECT host, min(date) AS first_date FROM request_archive GROUP BY host)
    SELECT date, count(DISTINCT host) AS hosts,
        count(DISTINCT host) FILTER (date = first_date) AS new_hosts,
        count(DISTINCT host) FILTER (date > first_date) AS returning_hosts,
        (SELECT count(*) FROM firsts f WHERE f.first_date <= date) AS hosts_so_far
    FROM request_archive JOIN firsts USING (host) WHERE date IS NOT NULL GROUP BY date
"""


def weekly_host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for each weekly cohort of new hosts."""
    return audience.compute_weekly_retention(request_archive(spark, data_dir))


WEEKLY_HOST_RETENTION_SQL = """
    WITH cohorts AS (
        SELECT host, date_trunc('week', min(date))::DATE AS cohort_week
        FROM request_archive GROUP BY host
    ),
    sizes AS (SELECT cohort_week, count(*) AS cohort_hosts FROM cohorts GROUP BY ALL),
    active AS (
        SELECT cohort_week, ((date - cohort_week) // 7)::INTEGER AS weeks_later,
            count(DISTINCT host) AS hosts
        FROM request_archive JOIN cohorts USING (host) WHERE date IS NOT NULL GROUP BY ALL
    )
    SELECT *, hosts / cohort_hosts AS retention FROM active JOIN sizes USING (cohort_week)
"""
