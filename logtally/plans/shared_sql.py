"""DuckDB CTEs and expressions shared by the ``*_SQL`` reference queries."""

_WHITESPACE = "[[:space:]]"
_NON_WHITESPACE = "[^[:space:]]"
_REQUEST_PATTERN = f'"({_NON_WHITESPACE}+){_WHITESPACE}({_NON_WHITESPACE}+){_WHITESPACE}*({_NON_WHITESPACE}*)"'

IS_COMPLETE = """coalesce(host <> '' AND time <> '' AND method <> '' AND endpoint <> ''
    AND protocol <> '' AND status IS NOT NULL, false)"""

TIMESTAMP_EXPR = r"""CASE WHEN regexp_matches(time, '^\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2}')
        AND time[8:11] <> '0000'
    THEN try_strptime(time[1:20], '%d/%b/%Y:%H:%M:%S') END"""

IS_PAGE_VIEW = r"""method = 'GET' AND status IN (200, 304)
    AND regexp_matches(split_part(endpoint, '?', 1), '(/|\.html)$')"""


def build_parsing_ctes(source: str = "log_lines", signs: str = "-") -> str:
    """Build the CTEs ``fields`` (all lines of ``source``, parsed) and ``requests`` (valid rows)."""
    return rf"""
    fields AS (
        SELECT *,
            regexp_extract(value, '^({_NON_WHITESPACE}+\.{_NON_WHITESPACE}{{2,}}){_WHITESPACE}', 1) AS host,
            regexp_extract(
                value, '\[(\d\d/\w\w\w/\d{{4}}(:\d\d){{3}} [{signs}]\d{{4}})\]', 1) AS time,
            regexp_extract(value, '{_REQUEST_PATTERN}', 1) AS method,
            regexp_extract(value, '{_REQUEST_PATTERN}', 2) AS endpoint,
            regexp_extract(value, '{_REQUEST_PATTERN}', 3) AS protocol,
            try_cast(regexp_extract(value, '{_WHITESPACE}(\d\d\d){_WHITESPACE}', 1) AS INTEGER) AS status,
            try_cast(regexp_extract(value, '{_WHITESPACE}(\d+)$', 1) AS BIGINT) AS content_size
        FROM {source}
    ),
    requests AS (
        SELECT * REPLACE (coalesce(content_size, 0) AS content_size),
            {TIMESTAMP_EXPR} AS clock, ({TIMESTAMP_EXPR})::DATE AS date
        FROM fields WHERE {IS_COMPLETE}
    )"""


def build_top_k_sql(
    source: str, key: str, k: int, extra_aggs: str = "", within: str = "date"
) -> str:
    """Build a query for the ``k`` highest distinct hit counts by ``key``, plus ``extra_aggs``."""
    return f"""
    SELECT {within}, {key}, count(*) AS hits, {extra_aggs} FROM {source} GROUP BY {within}, {key}
    QUALIFY dense_rank() OVER (PARTITION BY {within} ORDER BY count(*) DESC) <= {k}"""


PARSING_CTES = build_parsing_ctes()

# Defines `timed`: the complete rows of log_fields that have a valid timestamp.
TIMED_CTE = f"""
    timed AS (
        SELECT *, clock::DATE AS date, epoch(clock)::BIGINT AS tick
        FROM (
            SELECT * REPLACE (coalesce(content_size, 0) AS content_size), {TIMESTAMP_EXPR} AS clock
            FROM log_fields WHERE {IS_COMPLETE}
        )
        WHERE clock IS NOT NULL
    )"""

# Defines `sessions`: `timed` sessionized by host with a 30-minute inactivity timeout.
SESSION_CTES = f"""{TIMED_CTE},
    silences AS (
        SELECT host, tick, tick - lag(tick) OVER (PARTITION BY host ORDER BY tick) AS silence
        FROM timed GROUP BY host, tick
    ),
    numbered AS (
        SELECT host, tick, sum(if(silence <= 1800, 0, 1))
            OVER (PARTITION BY host ORDER BY tick ROWS UNBOUNDED PRECEDING) AS session_number
        FROM silences
    ),
    sessions AS (
        SELECT host, min(clock) AS session_start, max(clock) AS session_end,
            session_number::INTEGER AS session_number, count(*) AS hits,
            count(DISTINCT endpoint) AS endpoints, sum(content_size)::BIGINT AS bytes
        FROM timed JOIN numbered USING (host, tick) GROUP BY host, session_number
    )"""
