"""Site navigation reports over ``timed_requests``.

A *view* is a successful GET of a page. A host's views are ordered by timestamp, then by page, and
split into *visits* by a 30-minute inactivity timeout. A *transition* is a pair of consecutive
views of different pages within the same visit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import MINUTE
from logtally.functions.requests import is_not_found, is_page_view
from logtally.functions.urls import extract_url_path
from logtally.graph.distances import compute_hop_distances
from logtally.graph.pagerank import page_rank
from logtally.operators.joins import lookup_join
from logtally.operators.ranking import count_hits
from logtally.operators.timeline import assign_time_blocks, with_neighbours
from logtally.reports.sessions import SESSION_GAP_SECONDS
from logtally.sources.scratch import materialize

HOME_PAGE = "/"


def get_page_views(requests: DataFrame) -> DataFrame:
    """Return ``host``, ``second`` and ``page`` for each page view."""
    page = extract_url_path(F.col("endpoint")).alias("page")
    return requests.filter(is_page_view()).select("host", "second", page)


def get_page_transitions(requests: DataFrame) -> DataFrame:
    """Return ``host``, ``from_page``, ``to_page`` and arrival ``second`` for each transition."""
    transitions = _get_views_with_neighbours(requests).filter("previous.page <> page")
    return transitions.selectExpr(
        "host", "second", "previous.page AS from_page", "page AS to_page"
    )


def count_entries_and_exits(requests: DataFrame) -> DataFrame:
    """Count views, entries, exits and bounces (single-view visits) per page."""
    per_page = (
        _get_views_with_neighbours(requests)
        .groupBy("page")
        .agg(
            F.sum("hits").alias("views"),
            F.expr("count_if(previous IS NULL) AS entries"),
            F.expr("count_if(next IS NULL) AS exits"),
            F.expr(
                "count_if(previous IS NULL AND next IS NULL AND hits = 1) AS bounces"
            ),
        )
    )
    return per_page.withColumn("bounce_rate", F.try_divide("bounces", "entries"))


def aggregate_transitions(requests: DataFrame) -> DataFrame:
    """Count transitions and hosts per page pair, with each pair's share of its ``from_page`` total."""
    per_host = count_hits(
        get_page_transitions(requests), "from_page", "to_page", "host"
    )
    edges = per_host.groupBy("from_page", "to_page").agg(
        F.sum("hits").alias("moves"), F.count("*").alias("hosts")
    )
    # Use a join instead of a window to avoid skew: the home page can lead to most other pages.
    outgoing_totals = per_host.groupBy("from_page").agg(F.sum("hits").alias("leaving"))
    edge_shares = lookup_join(edges, outgoing_totals, ["from_page"]).withColumn(
        "share", F.expr("moves / leaving")
    )
    return edge_shares.drop("leaving")


def compute_page_importance(requests: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank ``score`` of each page in the transition graph. Scores sum to 1."""
    edges = (
        _get_transition_edges(requests)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "page")


def compute_click_depths(requests: DataFrame, start_page: str = HOME_PAGE) -> DataFrame:
    """Return each page's views and shortest-path depth from ``start_page`` (null if unreachable)."""
    view_counts = (
        get_page_views(requests).groupBy("page").agg(F.count("*").alias("views"))
    )
    pages = materialize(view_counts, "pages")
    start_nodes = pages.filter(F.col("page") == start_page).selectExpr("page AS node")
    depths = compute_hop_distances(
        _get_transition_edges(requests), start_nodes
    ).withColumnRenamed("node", "page")
    return pages.join(depths, "page", "left")


def find_broken_link_sources(requests: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """For each 404 endpoint, find the pages that hosts viewed just before requesting it.

    ``source_page`` is the host's latest view 1 to ``seconds`` seconds before the 404, or null if
    there is none. Ties are broken by page in ascending order.
    """
    # Per host and second: one row for page views (null `endpoint`) and one per 404 endpoint.
    events = (
        requests.filter(is_page_view() | is_not_found())
        .withColumn(
            "page", F.when(~is_not_found(), extract_url_path(F.col("endpoint")))
        )
        .groupBy(
            "host",
            "second",
            F.when(is_not_found(), F.col("endpoint")).alias("endpoint"),
        )
        .agg(F.count("*").alias("hits"), F.min("page").alias("page"))
    )
    # Sort 404s first within each second so they cannot match a view from the same second.
    preceding_window = (
        Window.partitionBy("host", "block")
        .orderBy("second", F.col("endpoint").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    view = F.when(F.col("endpoint").isNull(), F.struct("second", "page"))
    is_recent = F.col("second") - F.col("latest.second") <= seconds
    return (
        assign_time_blocks(events, width=10 * seconds, lookback=seconds)
        .withColumn("latest", F.last(view, ignorenulls=True).over(preceding_window))
        .filter("endpoint IS NOT NULL AND NOT borrowed")
        .groupBy(
            "endpoint", F.when(is_recent, F.col("latest.page")).alias("source_page")
        )
        .agg(F.sum("hits").alias("hits"), F.count_distinct("host").alias("hosts"))
    )


def _get_views_with_neighbours(requests: DataFrame) -> DataFrame:
    """Return distinct views with their ``hits`` and the previous and next view in the visit."""
    views = count_hits(get_page_views(requests), "host", "second", "page")
    return with_neighbours(views, "host", ["second", "page"], SESSION_GAP_SECONDS)


def _get_transition_edges(requests: DataFrame) -> DataFrame:
    return get_page_transitions(requests).selectExpr(
        "from_page AS source", "to_page AS target"
    )
