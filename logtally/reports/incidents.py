"""Detect server error episodes and log coverage gaps in ``timed_requests``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.clock import (
    DAY,
    MINUTE,
    floor_to_interval,
    seconds_to_timestamp,
)
from logtally.functions.requests import is_server_error
from logtally.operators.columns import add_optimizer_barrier
from logtally.operators.joins import lookup_join
from logtally.operators.ranking import count_hits
from logtally.operators.timeline import with_run_number, span_bounds_aggs


def find_error_episodes(
    requests: DataFrame, slot: int = 10 * MINUTE, min_share: float = 0.25
) -> DataFrame:
    """Find runs of consecutive time slots with a 5xx error rate of at least ``min_share``.

    A slot without requests ends an episode. ``hosts_affected`` counts the hosts with an error.
    """
    # Non-5xx requests are aggregated into one row per slot, with a null `failed_host`.
    slot_start = floor_to_interval(F.col("second"), slot).alias("first")
    failed_host = F.when(is_server_error(), F.col("host")).alias("failed_host")
    counts = add_optimizer_barrier(count_hits(requests, slot_start, failed_host))
    high_error_slots = (
        counts.groupBy("first")
        .agg(
            F.sum("hits").alias("hits"),
            F.expr("sum(if(failed_host IS NULL, 0, hits)) AS errors"),
        )
        .filter(F.col("errors") / F.col("hits") >= min_share)
        .withColumn("last", F.col("first") + slot)
    )
    # The time range bounds the number of slots, so sorting them in a single task is safe.
    episode_window = Window.partitionBy("run")
    episodes = with_run_number(high_error_slots, [], max_gap=0).select(
        "first",
        seconds_to_timestamp(F.min("first").over(episode_window)).alias(
            "episode_start"
        ),
        seconds_to_timestamp(F.max("last").over(episode_window)).alias("episode_end"),
        F.sum("hits").over(episode_window).alias("hits"),
        F.sum("errors").over(episode_window).alias("errors"),
    )
    return (
        lookup_join(
            counts.filter("failed_host IS NOT NULL").drop("hits"), episodes, ["first"]
        )
        .groupBy("episode_start", "episode_end", "hits", "errors")
        .agg(F.count_distinct("failed_host").alias("hosts_affected"))
    )


def find_coverage_gaps(
    requests: DataFrame, threshold_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive requests across all hosts.

    Such a gap cannot fit inside a slot of that length, so only each slot's first and last
    timestamps are needed. Gaps are computed between slots within a day, then between days.
    """
    slots = requests.groupBy(
        floor_to_interval(F.col("second"), threshold_seconds).alias("slot")
    ).agg(F.min("second").alias("first"), F.max("second").alias("last"))
    day = floor_to_interval(F.col("slot"), DAY)
    gaps = _find_gaps_between_spans(slots, day).unionByName(
        _find_gaps_between_spans(slots.groupBy(day).agg(*span_bounds_aggs()))
    )
    return gaps.filter(F.col("until") - F.col("since") > threshold_seconds).select(
        seconds_to_timestamp(F.col("since")).alias("gap_start"),
        seconds_to_timestamp(F.col("until")).alias("gap_end"),
        (F.col("until") - F.col("since")).alias("seconds"),
    )


def _find_gaps_between_spans(spans: DataFrame, *partition_cols: Column) -> DataFrame:
    previous_end = F.lag("last").over(
        Window.partitionBy(*partition_cols).orderBy("first")
    )
    return spans.select(previous_end.alias("since"), F.col("first").alias("until"))
