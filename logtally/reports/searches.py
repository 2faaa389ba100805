"""Site search metrics computed from ``timed_requests``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import MINUTE
from logtally.functions.requests import is_page_view
from logtally.functions.text import ascii_lower
from logtally.functions.urls import extract_query_param
from logtally.operators.columns import with_column_once
from logtally.operators.ranking import count_hits
from logtally.operators.timeline import assign_time_blocks


def summarize_search_phrases(
    requests: DataFrame,
    path: str = "/search",
    query_param: str = "q",
    max_delay: int = MINUTE,
) -> DataFrame:
    """Count searches, distinct hosts and searches ``followed`` by a page view per ``phrase``.

    The view must come from the same host, 1 to ``max_delay`` seconds later, and may count for
    several searches. A low click-through rate suggests content that visitors cannot find.
    """
    with_phrase = with_column_once(
        requests, "phrase", _extract_search_phrase(F.col("endpoint"), path, query_param)
    )
    searches_and_views = with_phrase.withColumn("is_view", is_page_view()).filter(
        "is_view OR phrase <> ''"
    )
    # Time blocks only support lookback, so negate the timestamp to look ahead from each search.
    events = count_hits(
        searches_and_views,
        "host",
        (-F.col("second")).alias("second"),
        "phrase",
        "is_view",
    )
    reverse_time_window = Window.partitionBy("host", "block").orderBy("second")
    next_view = F.expr("max(if(is_view, second, NULL))").over(
        reverse_time_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        assign_time_blocks(events, 10 * max_delay, lookback=max_delay)
        .withColumn("is_followed", F.col("second") - next_view <= max_delay)
        .filter("phrase <> '' AND NOT borrowed")
        .groupBy("phrase")
        .agg(
            F.sum("hits").alias("searches"),
            F.count_distinct("host").alias("hosts"),
            F.expr("sum(if(is_followed, hits, 0)) AS followed"),
        )
    )


def _extract_search_phrase(endpoint: Column, path: str, query_param: str) -> Column:
    phrase = ascii_lower(extract_query_param(endpoint, query_param))
    return F.when(
        endpoint.startswith(f"{path}?"), F.trim(F.regexp_replace(phrase, " +", " "))
    )
