"""Day-over-day trends for hosts and URLs. Requests with a null date are excluded.

Requests are pre-aggregated by day, so each host or URL window partition has one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.cleaning import get_dated_requests
from logtally.operators.joins import lookup_join
from logtally.operators.ranking import (
    validate_top_k,
    count_daily_hits,
    with_dense_rank,
    top_rows,
)


def find_rank_changes(requests: DataFrame, k: int = 10) -> DataFrame:
    """Find endpoints that ``entered``, ``stayed`` in or ``left`` the top ``k`` day over day.

    Only dates whose previous calendar day has requests are compared. Ranks beyond ``k`` are also
    reported; an endpoint with no requests on a day has 0 hits and a null rank.
    """
    validate_top_k(k)
    dated_requests = get_dated_requests(requests)
    candidate_dates = (
        dated_requests.select("date")
        .distinct()
        .selectExpr("explode(array(date, date + 1)) AS date")
    )
    comparable_dates = (
        candidate_dates.groupBy("date").count().filter("count = 2").select("date")
    )
    stacked_ranks = with_dense_rank(
        count_daily_hits(dated_requests, "endpoint"), ["date"]
    ).selectExpr(
        "endpoint",
        "hits",
        "rank",
        "stack(2, date, true, date + 1, false) AS (date, today)",
    )
    day_over_day = stacked_ranks.groupBy("date", "endpoint").agg(
        F.expr("sum(if(today, hits, 0)) AS hits"),
        F.expr("min(if(today, rank, NULL)) AS rank"),
        F.expr("sum(if(today, 0, hits)) AS previous_hits"),
        F.expr("min(if(today, NULL, rank)) AS previous_rank"),
    )
    is_top = F.col("rank") <= k
    was_top = F.col("previous_rank") <= k
    movement = (
        F.when(is_top & was_top, "stayed").when(is_top, "entered").otherwise("left")
    )
    rank_changes = day_over_day.filter(is_top | was_top).withColumn(
        "movement", movement
    )
    return lookup_join(rank_changes, comparable_dates, ["date"])


def find_top_host_streaks(requests: DataFrame, k: int = 3) -> DataFrame:
    """Find each streak of consecutive calendar days on which a host ranked in the top ``k``."""
    top_hosts = top_rows(
        count_daily_hits(get_dated_requests(requests), "host"), ["date"], k
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("host").orderBy("date"))
    return (
        top_hosts.withColumn("run", F.date_sub("date", row_number))
        .groupBy("host", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.sum("hits").alias("hits"),
        )
        .drop("run")
    )


def find_traffic_spikes(
    requests: DataFrame, lookback_days: int = 7, min_hits: int = 5, min_factor: int = 5
) -> DataFrame:
    """Find days on which an endpoint's hits were at least ``min_factor`` times its trailing mean.

    The mean covers the preceding ``lookback_days``. The first ``lookback_days`` of the table lack
    a full history and are skipped. ``factor`` is null if the lookback window has no hits.
    """
    dated_requests = get_dated_requests(requests)
    min_date = dated_requests.agg(F.min("date")).scalar()
    lookback_window = (
        Window.partitionBy("endpoint")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    scaled_hits = F.col("hits") * lookback_days
    return (
        count_daily_hits(dated_requests, "endpoint")
        .withColumn(
            "previous_hits", F.coalesce(F.sum("hits").over(lookback_window), F.lit(0))
        )
        .filter(F.datediff("date", min_date) >= lookback_days)
        .filter(
            (F.col("hits") >= min_hits)
            & (scaled_hits >= F.col("previous_hits") * min_factor)
        )
        .withColumn("factor", F.try_divide(scaled_hits, "previous_hits"))
    )
