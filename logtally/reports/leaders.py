"""Top-k reports over cleaned requests.

"Top ``k``" always uses dense ranking: the ``k`` highest distinct counts, including ties. Every
request counts as a hit regardless of method or status, and strings are compared exactly. Unless
noted otherwise, requests with a null date are grouped as a separate day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.clock import seconds_to_date, parse_utc_seconds, week_start
from logtally.functions.fields import extract_referrer_host
from logtally.functions.hosts import extract_domain, normalize_host
from logtally.functions.requests import is_not_found
from logtally.functions.urls import normalize_path
from logtally.operators.cleaning import clean_lines, get_dated_requests
from logtally.operators.columns import add_optimizer_barrier, with_column_once
from logtally.operators.joins import lookup_join
from logtally.operators.parsing import parse_complete_lines
from logtally.operators.ranking import (
    count_hits,
    count_daily_hits,
    roll_up_hits,
    sum_hits,
    get_top_k_per_day,
    filter_top_k,
    top_rows,
)
from logtally.sources.scratch import materialize


def top_hosts(requests: DataFrame, k: int = 3) -> DataFrame:
    """Return each day's top hosts by hits, in report order."""
    return get_top_k_per_day(requests, "host", k)


def top_urls(requests: DataFrame, k: int = 3) -> DataFrame:
    """Return each day's top endpoints by hits, in report order."""
    return get_top_k_per_day(requests, "endpoint", k)


def get_top_hosts_by_utc_day(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return the top hosts per UTC day from raw lines logged in different time zones.

    Unlike the other reports, this applies each line's UTC offset, positive or negative. Lines
    with an invalid timestamp or offset have no UTC date and are excluded.
    """
    requests = parse_complete_lines(lines, any_offset=True)
    dated_requests = with_column_once(
        requests, "utc_date", seconds_to_date(parse_utc_seconds(F.col("time")))
    )
    counts = count_hits(
        dated_requests.filter("utc_date IS NOT NULL"), "utc_date", "host"
    )
    return top_rows(counts, ["utc_date"], k)


def get_top_referrers(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top referring sites by hits, from raw lines that include a referrer."""
    line = F.col("value")
    requests = clean_lines(lines.filter(line.contains("://")), keep_line=True)
    referrals = with_column_once(requests, "site", extract_referrer_host(line)).filter(
        "site <> ''"
    )
    per_host = count_hits(referrals, "date", "site", "host")
    return top_rows(roll_up_hits(per_host, ["date", "site"], "hosts"), ["date"], k)


def get_top_urls_by_period(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the top endpoints and their ranks per ``week``, per ``month`` and for ``all`` time.

    Requests with a null date count only towards ``all``, whose ``period_start`` is null.
    """
    daily_hits = _count_daily_endpoint_hits(requests).withColumns(
        {
            "week": week_start(F.col("date")),
            "month": F.trunc("date", "month"),
            "all": F.lit(None).cast("date"),
        }
    )
    period_hits = daily_hits.unpivot(
        ["endpoint", "hits"], ["week", "month", "all"], "period", "period_start"
    ).filter("period_start IS NOT NULL OR period = 'all'")
    counts = sum_hits(period_hits, "period", "period_start", "endpoint")
    return filter_top_k(counts, ["period", "period_start"], k)


def get_rolling_top_urls(
    requests: DataFrame, window_days: int = 7, k: int = 10
) -> DataFrame:
    """Return the top endpoints over the ``window_days`` calendar days ending on each input date."""
    dated_requests = get_dated_requests(requests)
    exploded = _count_daily_endpoint_hits(dated_requests).withColumn(
        "age", F.explode(F.lit(list(range(window_days))))
    )
    counts = sum_hits(exploded, F.date_add("date", "age").alias("date"), "endpoint")
    distinct_dates = dated_requests.select("date").distinct()
    return lookup_join(filter_top_k(counts, ["date"], k), distinct_dates, ["date"])


def get_top_missing_urls(requests: DataFrame, k: int = 3) -> DataFrame:
    """Return each day's top endpoints by 404 responses, with the number of affected hosts."""
    per_host = count_hits(requests.filter(is_not_found()), "date", "endpoint", "host")
    return top_rows(roll_up_hits(per_host, ["date", "endpoint"], "hosts"), ["date"], k)


def get_top_hosts_by_bytes(requests: DataFrame, k: int = 3) -> DataFrame:
    """Return each day's top hosts by bytes and their share of the total (null if it is zero)."""
    aggs = F.sum("content_size").alias("bytes"), F.count("*").alias("hits")
    usage = add_optimizer_barrier(requests.groupBy("date", "host").agg(*aggs))
    daily_totals = usage.groupBy("date").agg(F.sum("bytes").alias("day_bytes"))
    daily_top_hosts = lookup_join(
        top_rows(usage, ["date"], k, by="bytes"), daily_totals, ["date"]
    )
    return daily_top_hosts.withColumn("share", F.try_divide("bytes", "day_bytes")).drop(
        "day_bytes"
    )


def get_top_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top normalized paths. ``spellings`` counts the URL variants per ``path``."""
    paths = count_daily_hits(requests, "endpoint").withColumn(
        "path", normalize_path(F.col("endpoint"))
    )
    return top_rows(roll_up_hits(paths, ["date", "path"], "spellings"), ["date"], k)


def get_top_domains(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top client domains. IP addresses are grouped as ``(unresolved)``."""
    per_host = count_hits(requests, "date", normalize_host(F.col("host")).alias("name"))
    domains = per_host.withColumn("domain", extract_domain(F.col("name")))
    return top_rows(roll_up_hits(domains, ["date", "domain"], "hosts"), ["date"], k)


def get_top_urls_of_top_hosts(
    requests: DataFrame, hosts: int = 3, urls: int = 3
) -> DataFrame:
    """For each day's top ``hosts``, return the top ``urls`` that each requested that day."""
    # Materialize the small top-hosts table first so that it filters requests before the shuffle.
    daily_top_hosts = materialize(
        top_rows(count_daily_hits(requests, "host"), ["date"], hosts), "top-hosts"
    )
    top_host_requests = lookup_join(
        requests,
        daily_top_hosts.withColumnRenamed("hits", "host_hits"),
        ["date", "host"],
    )
    counts = count_hits(top_host_requests, "date", "host", "host_hits", "endpoint")
    return top_rows(counts, ["date", "host"], urls)


def _count_daily_endpoint_hits(requests: DataFrame) -> DataFrame:
    """Count daily hits, partitioned by endpoint so rollups to longer periods avoid a shuffle.

    After aggregation an endpoint has at most one row per day, so partitions are not skewed.
    """
    return count_daily_hits(requests, "endpoint").repartition("endpoint")
