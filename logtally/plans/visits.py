"""Query plans for visitor behaviour: sessions, navigation, browsing patterns and scanning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.requests import is_page_view
from logtally.functions.urls import extract_url_path
from logtally.operators.cleaning import timed_requests
from logtally.plans.shared_sql import IS_PAGE_VIEW, SESSION_CTES, TIMED_CTE
from logtally.reports import funnels, navigation, reading, scanners, searches, sessions
from logtally.sources.tables import log_fields, request_archive

# CTEs for `views` (page views with the previous page and visit boundaries) and `moves` (transitions).
VIEW_TABLES = f"""{TIMED_CTE},
    views AS (
        SELECT *, lag(page) OVER visit AS previous_page,
            coalesce(tick - lag(tick) OVER visit > 1800, true) AS opens,
            coalesce(lead(tick) OVER visit - tick > 1800, true) AS closes
        FROM (SELECT *, split_part(endpoint, '?', 1) AS page FROM timed WHERE {IS_PAGE_VIEW})
        WINDOW visit AS (PARTITION BY host ORDER BY tick, page)
    ),
    moves AS (
        SELECT host, date, previous_page AS from_page, page AS to_page
        FROM views WHERE NOT opens AND previous_page <> page
    )"""


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's requests using a 30-minute inactivity timeout."""
    return sessions.sessionize_requests(_requests(spark, data_dir))


HOST_SESSIONS_SQL = f"WITH {SESSION_CTES} FROM sessions"


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily session funnel from home page to content page to download."""
    page = extract_url_path(F.col("endpoint"))
    is_download = F.expr(
        "method = 'GET' AND status IN (200, 206) AND startswith(endpoint, '/files/')"
    )
    steps = [
        is_page_view() & (page == "/"),
        is_page_view() & page.endswith(".html"),
        is_download,
    ]
    return funnels.compute_session_funnel(_requests(spark, data_dir), steps)


VISIT_FUNNEL_SQL = f"""
    WITH {SESSION_CTES},
    moments AS (
        SELECT min(date) AS date,
            min(tick) FILTER ({IS_PAGE_VIEW} AND split_part(endpoint, '?', 1) = '/') AS home,
            list(tick) FILTER ({IS_PAGE_VIEW} AND split_part(endpoint, '?', 1) LIKE '%.html') AS pages,
            max(tick) FILTER (method = 'GET' AND status IN (200, 206) AND endpoint LIKE '/files/%')
                AS download
        FROM timed JOIN numbered USING (host, tick) GROUP BY host, session_number
    ),
    counts AS (
        SELECT date, [count(*), count(home), count(page), count(*) FILTER (download > page)] AS n
        FROM (SELECT *, list_min(list_filter(pages, lambda t: t > home)) AS page FROM moments)
        GROUP BY date
    )
    SELECT date, step, n[step + 1] AS sessions, n[step + 1] / nullif(n[step], 0) AS conversion
    FROM (SELECT *, unnest([1, 2, 3]) AS step FROM counts)
"""


def site_search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize site search phrases and how often a page view follows within a minute."""
    return searches.summarize_search_phrases(_requests(spark, data_dir))


SITE_SEARCH_PHRASES_SQL = f"""
    WITH {VIEW_TABLES},
    searched AS (
        SELECT host, tick,
            replace(regexp_extract(split_part(endpoint[9:], '#', 1), '(^|&)q=([^&]*)', 2), '+', ' ')
                AS written,
            if(contains(regexp_replace(written, '%[[:xdigit:]]{{2}}', '', 'g'), '%'), written,
                coalesce(try(url_decode(written)), written)) AS decoded,
            trim(regexp_replace(translate(decoded, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'), ' ') AS phrase
        FROM timed WHERE starts_with(endpoint, '/search?')
    )
    SELECT phrase, count(*) AS searches, count(DISTINCT s.host) AS hosts,
        count(*) FILTER (v.tick - s.tick <= 60) AS followed
    FROM searched s ASOF LEFT JOIN views v ON s.host = v.host AND s.tick < v.tick
    WHERE phrase <> '' GROUP BY phrase
"""


def entry_and_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, exits and bounces per page."""
    return navigation.count_entries_and_exits(_requests(spark, data_dir))


ENTRY_AND_EXIT_PAGES_SQL = f"""
    WITH {VIEW_TABLES}
    SELECT page, count(*) AS views, count(*) FILTER (opens) AS entries,
        count(*) FILTER (closes) AS exits, count(*) FILTER (opens AND closes) AS bounces,
        bounces / nullif(entries, 0) AS bounce_rate
    FROM views GROUP BY page
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of pages."""
    return navigation.aggregate_transitions(_requests(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
    WITH {VIEW_TABLES}
    SELECT from_page, to_page, count(*) AS moves, count(DISTINCT host) AS hosts,
        count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
    FROM moves GROUP BY from_page, to_page
"""


def broken_link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that hosts last viewed in the minute before a 404."""
    return navigation.find_broken_link_sources(_requests(spark, data_dir))


BROKEN_LINK_SOURCES_SQL = f"""
    WITH {VIEW_TABLES},
    traced AS (
        SELECT endpoint, host,
            (SELECT first(page ORDER BY v.tick DESC, page) FROM views v
                WHERE v.host = t.host AND v.tick BETWEEN t.tick - 60 AND t.tick - 1) AS source_page
        FROM timed t WHERE status = 404
    )
    SELECT endpoint, source_page, count(*) AS hits, count(DISTINCT host) AS hosts
    FROM traced GROUP BY ALL
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph using 20 iterations."""
    return navigation.compute_page_importance(_requests(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the home page."""
    return navigation.compute_click_depths(_requests(spark, data_dir))


PAGE_CLICK_DEPTH_SQL = f"""
    WITH RECURSIVE {VIEW_TABLES},
    reached (page, depth) USING KEY (page) AS (
        SELECT '/', 0
        UNION ALL
        SELECT DISTINCT to_page, depth + 1 FROM reached JOIN moves ON from_page = page
        WHERE to_page NOT IN (SELECT page FROM recurring.reached)
    )
    SELECT page, count(*) AS views, depth FROM views LEFT JOIN reached USING (page) GROUP BY ALL
"""


def frequent_page_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page pairs and triples frequently viewed by the same host on the same day."""
    return reading.find_frequent_page_sets(request_archive(spark, data_dir))


FREQUENT_PAGE_SETS_SQL = f"""
    WITH viewed AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY date, host) AS basket,
            split_part(endpoint, '?', 1) AS page
        FROM request_archive WHERE date IS NOT NULL AND {IS_PAGE_VIEW}
    ),
    total AS (
        SELECT max(basket) AS n, greatest(2, (max(basket) + 199) // 200) AS needed FROM viewed
    ),
    common AS (
        FROM viewed QUALIFY count(*) OVER (PARTITION BY page) >= (SELECT needed FROM total)
    ),
    pairs AS (
        SELECT a.basket, a.page AS page_1, b.page AS page_2
        FROM common a JOIN common b ON a.basket = b.basket AND a.page < b.page
    ),
    found AS (
        SELECT page_1, page_2, c.page AS page_3
        FROM pairs JOIN common c ON c.basket = pairs.basket AND page_2 < c.page
        UNION ALL SELECT page_1, page_2, NULL FROM pairs
    )
    SELECT page_1, page_2, page_3, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
    FROM found GROUP BY page_1, page_2, page_3 HAVING count(*) >= (SELECT needed FROM total)
"""


def scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scanners into connected components by the rare 404 URLs they share."""
    return scanners.group_scanners(request_archive(spark, data_dir))


SCANNER_GROUPS_SQL = """
    WITH RECURSIVE scanners AS (
        SELECT host, count(DISTINCT endpoint) FILTER (status = 404) AS probes
        FROM request_archive GROUP BY host
        HAVING probes >= 3 AND 2 * count(*) FILTER (status = 404) >= count(*)
    ),
    rare AS (
        SELECT host, endpoint FROM request_archive JOIN scanners USING (host) WHERE status = 404
        GROUP BY host, endpoint QUALIFY count(*) OVER (PARTITION BY endpoint) <= 10
    ),
    links AS (SELECT DISTINCT a.host AS a, b.host AS b FROM rare a JOIN rare b USING (endpoint)),
    connected (host, other) AS (
        SELECT host, host FROM scanners UNION SELECT host, b FROM connected JOIN links ON other = a
    )
    SELECT host, probes, min(other) AS group_host, count(*) AS group_size
    FROM scanners JOIN connected USING (host) GROUP BY ALL
"""


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_requests(log_fields(spark, data_dir))
